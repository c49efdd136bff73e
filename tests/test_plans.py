"""Physical-plan properties of the scoring jobs."""

from __future__ import annotations

import re

import pytest

from lexiscore.functions.profiles import BING, ORDINAL
from lexiscore.plans import jobs
from lexiscore.sources.tables import ReviewTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.accuracy_bing, jobs.accuracy_nrc, jobs.profile_comparison])
def test_scoring_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastHashJoin" in plan, plan
    assert "Window" not in plan
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)
    # The token rows are aggregated per record before the only shuffle of the record key.
    assert "partial_sum" in plan or "partial_count" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(record", plan)) == 1


def test_crawl_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.accuracy_bing(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    crawl = [s for s in schemas if "review" in s]
    # The row's place in its file, part of the row key, comes from the reader and not from a column.
    assert crawl == ["struct<review:string,rating:int,_tmp_metadata_row_index:bigint>"]


def test_latest_versions_combines_before_shuffle(spark, sf001):
    plan = _plan(jobs.latest_reviews(spark, sf001))
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "job", [lambda tables: jobs.scoring_job(tables, BING), lambda tables: jobs.scoring_job(tables, ORDINAL), jobs.score_current]
)
def test_text_is_not_moved_to_number_or_pick_versions(spark, sf001, job):
    plan = _plan(job(ReviewTables.from_folder(spark, sf001)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    text_scans = [s for s in schemas if "review:string" in s]
    assert text_scans and all("crawl_file" not in s for s in text_scans)
    assert "rangepartitioning" not in plan.lower()


def test_results_ignore_shuffle_partition_count(spark, sf001):
    from tests.frames import spark_rows

    cols = ["profile", "scored", "hits", "misses", "accuracy", "mean_abs_error"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(spark_rows(jobs.profile_comparison(spark, sf001), cols))
            results.append(spark_rows(jobs.sentiment_nrc(spark, sf001), ["id", "score", "prediction"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]


def test_the_preview_of_tokens_moves_no_text_and_skips_files(spark, sf001):
    plan = _plan(jobs.preview_valued_tokens(spark, sf001))
    exchanges = re.findall(r"Exchange [^\n]*", plan)
    assert exchanges and not any("review#" in line for line in exchanges)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(crawl_file", plan)


def test_the_column_summary_sorts_and_joins_no_records(spark, sf001):
    tables = ReviewTables.from_folder(spark, sf001)
    plan = _plan(jobs.summarize_records(tables))
    assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan.lower() and "crawl_file" not in plan


def test_text_moves_once_for_token_values_and_tokens_never(spark, sf001):
    plan = _plan(jobs.valued_tokens(spark, sf001))
    # The numbering's own shuffles of partition sizes and those of the word lists are below the join.
    above_the_join = plan[: plan.index("SortMergeJoin")]
    assert "Window" in above_the_join and "Exchange hashpartitioning" not in above_the_join
