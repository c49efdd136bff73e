"""Jobs over tables of many files, over files that land late, and over word lists that change."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from lexiscore.plans import jobs, streams
from lexiscore.streaming import scoring as stream_scoring
from lexiscore.streaming.landing import landed_records
from lexiscore.sources.tables import ReviewTables

TABLES = ("polarity_lexicon", "graded_lexicon", "emotion_lexicon", "stop_words")


@pytest.fixture(scope="module")
def split_folder(spark, sf0001, tmp_path_factory):
    """The small tables, with the crawl as a folder of twelve files."""
    folder = str(tmp_path_factory.mktemp("split"))
    spark.read.parquet(f"{sf0001}/review_crawl.parquet").repartition(12).write.parquet(f"{folder}/review_crawl.parquet")
    for table in TABLES:
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", ["sentiment_bing", "polarity_counts", "review_word_counts", "preview_reviews", "score_current_reviews"])
def test_results_survive_a_change_of_cores(spark, sf0001, split_folder, job):
    """Numbers written under one parallelism still fit the records read under another."""
    want = rows(getattr(jobs, job)(spark, sf0001))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", 4)
    try:
        built = getattr(jobs, job)(spark, split_folder)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 16)
        assert rows(built) == want
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.mark.parametrize("job", ["stream_score_rows", "daily_accuracy_stream"])
def test_streams_read_a_folder_of_files(spark, sf0001, split_folder, job):
    assert rows(getattr(streams, job)(spark, split_folder)) == rows(getattr(streams, job)(spark, sf0001))


def test_late_files_and_a_new_checkpoint_add_rows(spark, split_folder, tmp_path):
    files = sorted(f for f in os.listdir(f"{split_folder}/review_crawl.parquet") if f.endswith(".parquet"))
    tables, sink = ReviewTables.from_folder(spark, split_folder), str(tmp_path / "rows")

    def land(folder: str, names: list[str], checkpoint: str, age_days: int = 0) -> int:
        os.makedirs(tmp_path / folder, exist_ok=True)
        for name in names:
            path = shutil.copyfile(f"{split_folder}/review_crawl.parquet/{name}", tmp_path / folder / name)
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        stream = landed_records(spark, str(tmp_path / folder))
        stream_scoring.start_row_scoring(stream, tables, sink, str(tmp_path / checkpoint)).awaitTermination()
        return stream_scoring.read_scored_rows(spark, sink).count()

    first = land("a", files[:4], "c1")
    second = land("a", files[4:8], "c1", age_days=10)
    third = land("b", files[8:], "c2")
    assert first < second < third == jobs.sentiment_bing(spark, split_folder).count()


def test_a_new_checkpoint_adds_to_the_current_scores(spark, split_folder, tmp_path):
    files = sorted(f for f in os.listdir(f"{split_folder}/review_crawl.parquet") if f.endswith(".parquet"))
    tables, sink = ReviewTables.from_folder(spark, split_folder), str(tmp_path / "versions")
    for part in (0, 1):
        os.makedirs(tmp_path / f"landed{part}")
        for name in files[part::2]:
            shutil.copyfile(f"{split_folder}/review_crawl.parquet/{name}", tmp_path / f"landed{part}" / name)
        stream = landed_records(spark, str(tmp_path / f"landed{part}"))
        stream_scoring.start_current_scoring(stream, tables, sink, str(tmp_path / f"checkpoint{part}")).awaitTermination()
    want = jobs.score_current_reviews(spark, split_folder)
    assert rows(stream_scoring.read_current_scores(spark, sink)) == rows(want)


def test_a_changed_word_list_counts_at_once(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for table in ("review_crawl", *TABLES):
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{folder}/{table}.parquet")
    before = jobs.accuracy_bing(spark, folder).first()
    swapped = F.when(F.col("sentiment") == "positive", "negative").otherwise("positive")
    words = spark.read.parquet(f"{sf0001}/polarity_lexicon.parquet").withColumn("sentiment", swapped).toPandas()
    words.to_parquet(f"{folder}/polarity_lexicon.parquet")
    assert jobs.accuracy_bing(spark, folder).first() != before
