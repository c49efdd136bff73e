"""A polarity list that changes under stored scores, with answers worked out by hand.

All reviews and words here are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from lexiscore.plans.word_list_change import ScoredReviews
from lexiscore.sources.tables import REVIEW_CRAWL_SCHEMA, ReviewTables

REVIEWS = {
    1: ("Lovely room, dirty pool", 4),
    2: ("Dirty, noisy", 1),
    3: ("Superb!", 5),
    4: ("the room", 2),
    5: ("lovely dirty superb noisy", 3),
    6: (None, 3),
    7: ("the", 1),
}
OLD = [("lovely", "positive"), ("dirty", "negative")]
NEW = [*OLD, ("superb", "positive"), ("noisy", "negative")]


@pytest.fixture()
def tables(spark, tmp_path):
    day = datetime(2025, 5, 1)
    rows = [(i, 1, text, stars, day, "a.csv", i) for i, (text, stars) in REVIEWS.items()]
    rows.append((3, 1, "dirty", 5, datetime(2025, 4, 1), "a.csv", 99))  # an older version
    spark.createDataFrame(rows, REVIEW_CRAWL_SCHEMA).write.parquet(str(tmp_path / "crawl"))
    words = "word string, sentiment string"
    return ReviewTables(
        spark.read.schema(REVIEW_CRAWL_SCHEMA).parquet(str(tmp_path / "crawl")), spark.createDataFrame(OLD, words),
        spark.createDataFrame([], "word string, value int"), spark.createDataFrame([], words), spark.createDataFrame([("the", "core")], "word string, lexicon string"),
    )


def moved(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_moved_reviews_return_and_a_second_time_none(spark, tables, tmp_path):
    store = ScoredReviews.create(tables, str(tmp_path / "store"))
    assert {r.review_id: r.score for r in store.scores().collect()} == {1: 0.5, 2: 0.0, 3: 0.5, 4: 0.5, 5: 0.5}
    new = spark.createDataFrame(NEW, tables.polarity.schema)
    # Review 2 stays at 0 with two words, review 5 at one half with four.
    assert moved(store.apply(new)) == [(3, 5, 0.5, 1.0, 0, 1)]
    assert {r.word_list: (r.hits, r.misses, r.total) for r in store.accuracy().collect()} == {"old": (2, 3, 5), "new": (3, 2, 5)}
    assert moved(store.apply(new)) == []
    assert moved(ScoredReviews(spark, store.root).apply(tables.polarity)) == [(3, 5, 1.0, 0.5, 1, 0)]


def test_a_change_stopped_midway_is_made_again(spark, tables, tmp_path, monkeypatch):
    store = ScoredReviews.create(tables, str(tmp_path / "store"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("lexiscore.plans.word_list_change.write_batch_once", stop)
        with pytest.raises(RuntimeError):
            store.apply(spark.createDataFrame([("room", "positive")], tables.polarity.schema))
    assert moved(store.apply(spark.createDataFrame(NEW, tables.polarity.schema))) == [(3, 5, 0.5, 1.0, 0, 1)]


def test_corrected_scores_equal_scoring_afresh(spark, sf0001, tmp_path):
    tables = ReviewTables.from_folder(spark, sf0001)
    other = tables.polarity.where("word < 'm'").unionByName(tables.emotion.where("sentiment IN ('positive', 'negative')"))
    store = ScoredReviews.create(tables, str(tmp_path / "a"))
    changed = store.apply(other)
    assert 0 < changed.count() < store.scores().count()
    afresh = ScoredReviews.create(ReviewTables(tables.crawl, other, tables.graded, tables.emotion, tables.stop_words), str(tmp_path / "b"))
    columns = ["review_id", "word_count", "score", "prediction"]
    assert moved(store.scores().select(columns)) == moved(afresh.scores().select(columns))
