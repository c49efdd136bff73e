"""Word lists above the broadcast bound are joined with a shuffle and give the same scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscore import session
from lexiscore.functions.profiles import ALL_PROFILES
from lexiscore.functions.text import word_tokens
from lexiscore.operators.membership import bloom_filter
from lexiscore.operators.scoring import token_stats
from lexiscore.operators.vocabulary import Vocabulary, build_vocabulary, scoring_vocabulary
from lexiscore.plans import jobs
from lexiscore.sources.tables import ReviewTables
from tests.frames import spark_rows


@pytest.fixture
def shuffle_joins(spark, monkeypatch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda bound: monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", bound)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_shuffle_join_path_gives_same_scores(spark, sf001, shuffle_joins):
    columns = ["profile", "scored", "hits", "misses", "accuracy"]
    expected = spark_rows(jobs.profile_comparison(spark, sf001), columns)
    shuffle_joins(10)
    df = jobs.profile_comparison(spark, sf001)
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(df, columns) == expected


def test_a_filter_holds_every_key_and_few_other_values(spark):
    words = spark.range(200_000).select(F.concat(F.lit("wörd"), "id").alias("word"))
    may_hold = bloom_filter(words.where("id < 100000"), 100_000)
    passed = words.withColumn("id", F.substring("word", 5, 9).cast("long")).where(may_hold(F.col("word")))
    inside, outside = passed.agg(F.count_if(F.col("id") < 100_000), F.count_if(F.col("id") >= 100_000)).first()
    assert inside == 100_000 and outside < 3_000


def test_an_empty_filter_holds_nothing(spark):
    keys = spark.createDataFrame([], "word string")
    assert spark.range(5).where(bloom_filter(keys, 0)(F.col("id").cast("string"))).count() == 0


def test_a_list_of_a_million_words_moves_only_tokens_it_may_hold(spark, sf001, shuffle_joins):
    tables = ReviewTables.from_folder(spark, sf001)
    # Made-up entries that no review uses.
    more = spark.range(1_000_000).select(F.concat(F.lit("zz"), F.hex("id")).alias("word"), F.lit("positive").alias("sentiment"))
    lexicons = {kind: tables.lexicon(kind) for kind in ("polarity", "graded", "emotion")}
    expected = Vocabulary(build_vocabulary(lexicons, ALL_PROFILES, tables.stop_words))
    lexicons["polarity"] = lexicons["polarity"].select("word", "sentiment").unionByName(more)
    large = scoring_vocabulary(lexicons, ALL_PROFILES, tables.stop_words)
    assert large.may_hold is not None

    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 7.5 qqxx"), (-4, "the the"), (-5, "good " * 50_000)], "id long, review string")
    records = tables.crawl.select(F.xxhash64("review_id", "crawl_file", "line_no").alias("id"), "review").distinct().unionByName(odd)
    for keep_all in (True, False):
        results = [token_stats(records, ["id"], v, ALL_PROFILES, keep_all_records=keep_all) for v in (large, expected)]
        assert spark_rows(results[0], results[1].columns) == spark_rows(results[1], results[1].columns)

    tokens = records.select(F.explode(word_tokens(F.col("review"))).alias("word"))
    moved, held = tokens.where(large.may_hold(F.col("word"))).count(), tokens.join(expected.words, "word", "left_semi").count()
    assert held <= moved <= held + 0.03 * tokens.count()
