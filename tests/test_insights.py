"""Jobs about hotels, words and edits, and the job from plain files, on small made-up reviews with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from lexiscore.plans import insights
from lexiscore.plans.exports import score_review_export
from lexiscore.sources import tables as t

LISTS = {
    "polarity_lexicon": (t.POLARITY_SCHEMA, [("good", "positive"), ("bad", "negative")]),
    "graded_lexicon": (t.GRADED_SCHEMA, [("good", 5), ("bad", -5)]),
    "emotion_lexicon": (t.EMOTION_SCHEMA, [("good", "joy"), ("good", "trust"), ("bad", "anger"), ("party", "joy"), ("bad", "negative")]),
    "stop_words": (t.STOP_WORDS_SCHEMA, [("the", "x"), ("the", "y")]),
}
# review_id, hotel_id, review, rating, month captured, line
CRAWL = [
    (1, 10, "The good pool", 5, 1, 1),
    (1, 10, "The good pool. UPDATE: bad", 2, 3, 2),
    (1, 10, "The good pool. UPDATE: bad", 2, 3, 2),
    (2, 10, "good party GOOD", 4, 1, 3),
    (3, 20, "bad bed", 1, 2, 4),
    (4, 20, None, None, 2, 5),
    (4, 20, "the 12", 3, 2, 6),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reviews"))
    rows = [(r, h, text, stars, datetime(2026, month, 5, 0, 0, line), "f", line) for r, h, text, stars, month, line in CRAWL]
    spark.createDataFrame(rows, t.REVIEW_CRAWL_SCHEMA).write.parquet(f"{path}/review_crawl.parquet")
    for name, (schema, words) in LISTS.items():
        spark.createDataFrame(words, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_emotions(spark, folder):
    found = {r.review_id: (r.joy, r.trust, r.anger, r.emotion) for r in insights.review_emotions(spark, folder).collect()}
    assert found == {1: (1, 1, 1, None), 2: (3, 2, 0, "joy"), 3: (0, 0, 1, "anger")}


def test_key_words(spark, folder):
    found = [tuple(r) for r in insights.hotel_key_words(spark, folder).orderBy("hotel_id", "rank").collect()]
    assert found[:5] == [(10, 1, "good", 2, 1.0, 0.0), (10, 2, "party", 1, 0.5, 0.0), (10, 3, "pool", 1, 0.5, 0.0), (10, 4, "update", 1, 0.5, 0.0), (10, 5, "bad", 1, 0.5, 1.0)]
    assert found[5:] == [(20, 1, "bed", 1, 1.0, 0.0), (20, 2, "bad", 1, 1.0, 0.5)]


def test_monthly_sentiment_follows_new_versions(spark, folder):
    found = {(r.hotel_id, r.month.month): tuple(r)[2:] for r in insights.hotel_sentiment_monthly_current(spark, folder).collect()}
    assert found == {
        (10, 1): (2, 2, 4.5, 1.0, 1.0, 1.0),
        (10, 2): (2, 2, 4.5, 1.0, 1.0, 1.0),
        (10, 3): (2, 2, 3.0, 0.75, 0.5, 1.0),
        (20, 2): (2, 2, 2.0, 0.25, 0.0, 0.5),
        (20, 3): (2, 2, 2.0, 0.25, 0.0, 0.5),
    }


def test_edits_are_scored_alone(spark, folder):
    (edit,) = insights.review_edit_effect(spark, folder).collect()
    assert (edit.review_id, edit.line_no, edit.edit, edit.edit_words, edit.edit_matches, edit.edit_score, edit.rating_change) == (1, 2, ". UPDATE: bad", 2, 1, 0.0, -3)
    assert [tuple(r) for r in insights.edit_effect_by_rating_change(spark, folder).collect()] == [(-3, 1, 0.0)]


def test_learned_words(spark, folder, tmp_path):
    rows = [(i, 1, "fine stay" if i % 2 else "awful stay", 5 if i % 2 else 1, datetime(2026, 1, 1), "f", i) for i in range(60)]
    for name in LISTS:
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame(rows, t.REVIEW_CRAWL_SCHEMA).write.parquet(str(tmp_path / "review_crawl.parquet"))
    found = {r.word: (r.sentiment, r.n_positive, r.n_negative) for r in insights.learn_word_list(spark, str(tmp_path)).collect()}
    assert found == {"fine": ("positive", 30, 0), "awful": ("negative", 0, 30)}


def test_scoring_plain_files_by_header_name(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text('Rating,Review\n5,"The good\npool"\n1,bad bed\n4,NA\n2,good\n')
    for name, (schema, words) in LISTS.items():
        lines = ["\t".join(reversed(schema.names)), *["\t".join(map(str, reversed(row))) for row in words]]
        (tmp_path / f"{name}.tsv").write_text("\n".join(lines) + "\n")
    lists = {kind: str(tmp_path / f"{kind}_lexicon.tsv") for kind in ("polarity", "graded", "emotion")}
    output = str(tmp_path / "result")
    scored = score_review_export(spark, [str(tmp_path / "missing.csv"), str(tmp_path / "reviews.csv")], lists, str(tmp_path / "stop_words.tsv"), output)
    bing = {r.id: (r.rating, r.label, r.word_count, r.score, r.prediction, r.residual) for r in scored.where("profile = 'bing'").collect()}
    assert bing == {1: (5, 1, 2, 1.0, 1, 0), 2: (1, 0, 2, 0.0, 0, 0), 4: (2, 0, 1, 1.0, 1, 1)}
    accuracy = {r.profile: (r.hits, r.misses) for r in spark.read.csv(f"{output}/accuracy", header=True).collect()}
    assert accuracy == {name: ("2", "1") for name in ("bing", "afinn", "nrc")}
    assert spark.read.csv(f"{output}/star_error_by_rating", header=True).count() == 3
    (tmp_path / "wrong.csv").write_text("Stars,Review\n5,x\n")
    with pytest.raises(ValueError, match="Rating"):
        score_review_export(spark, [str(tmp_path / "wrong.csv")], lists, str(tmp_path / "stop_words.tsv"), output + "2")
