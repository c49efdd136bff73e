"""The four scoring profiles on a small hand-made table with known answers.

All reviews and word lists here are made up for the test.
"""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lexiscore.functions.profiles import AFINN, ALL_PROFILES, BING, NRC, ORDINAL
from lexiscore.functions.recode import binary_label
from lexiscore.operators import evaluation, scoring
from lexiscore.operators.vocabulary import Vocabulary, build_vocabulary

REVIEWS = [
    (1, "Lovely room, friendly staff!", 5),
    (2, "The room was dirty and the staff RUDE.", 1),
    (3, "Lovely view, dirty pool", 3),
    (4, "Lobby elevator parking", 4),
    (5, "the and was", 2),
    (6, "101 2021", 3),
    (7, "Superb superb breakfast, terrible wifi; 4.5 stars, didn't mind", 4),
    (8, "not friendly", 2),
    (9, "Envious of the superb suite", 5),
    (10, "Filthy but lovely friendly", 2),
    (11, None, 1),
    (12, "lovely", None),
]
STOP = ["the", "and", "was", "not", "of", "but", "didn't", "the"]
POLARITY = [(w, "positive") for w in ("lovely", "friendly", "superb", "envious")] + [
    (w, "negative") for w in ("dirty", "rude", "terrible", "filthy", "envious")
]
GRADED = [
    ("superb", 5), ("stunning", 4), ("lovely", 3), ("friendly", 2), ("view", 1), ("mind", 0),
    ("envious", -1), ("dirty", -2), ("rude", -2), ("terrible", -3), ("filthy", -4), ("vile", -5),
    ("not friendly", -2),
]
EMOTION = [
    ("lovely", "joy"), ("lovely", "positive"), ("friendly", "trust"), ("superb", "positive"),
    ("superb", "surprise"), ("superb", "anticipation"), ("dirty", "disgust"), ("dirty", "negative"),
    ("rude", "anger"), ("terrible", "fear"), ("terrible", "sadness"), ("filthy", "anger"),
    ("filthy", "disgust"), ("filthy", "fear"), ("filthy", "negative"),
]

F_ = Fraction
EXPECTED = {
    "bing": {1: (1, 1), 2: (0, 0), 3: (F_(1, 2), 0), 4: (F_(1, 2), 0), 6: (F_(1, 2), 0), 7: (F_(2, 3), 1),
             8: (1, 1), 9: (F_(2, 3), 1), 10: (F_(2, 3), 1), 12: (1, 1)},
    "afinn": {1: (1, 1), 2: (0, 0), 3: (F_(2, 3), 1), 4: (F_(1, 2), 0), 7: (F_(1, 2), 0), 8: (1, 1),
              9: (F_(1, 2), 0), 10: (F_(2, 3), 1), 12: (1, 1)},
    "nrc": {1: (1, 1), 2: (0, 0), 3: (F_(1, 2), 0), 4: (F_(1, 2), 0), 7: (F_(3, 4), 1), 8: (1, 1),
            9: (1, 1), 10: (F_(3, 7), 0), 12: (1, 1)},
    "ordinal": {1: (4, 4), 2: (2, 2), 3: (3, 3), 4: (F_(5, 2), 3), 7: (F_(11, 4), 3), 8: (4, 4),
                9: (F_(7, 2), 4), 10: (F_(8, 3), 3), 12: (4, 4)},
}
WORD_COUNTS = {1: 4, 2: 4, 3: 4, 4: 3, 6: 2, 7: 8, 8: 1, 9: 3, 10: 3, 12: 1}
ACCURACY = {"bing": (4, 5, 10), "afinn": (3, 5, 9), "nrc": (5, 3, 9), "ordinal": (1, 7, 9)}


@pytest.fixture(scope="module")
def stats(spark):
    records = spark.createDataFrame(REVIEWS, "id long, review string, rating int").withColumn(
        "label", binary_label(F.col("rating"))
    ).repartition(3)
    lexicons = {
        "polarity": spark.createDataFrame(POLARITY, "word string, sentiment string"),
        "graded": spark.createDataFrame(GRADED, "word string, value int"),
        "emotion": spark.createDataFrame(EMOTION, "word string, sentiment string"),
    }
    stop = spark.createDataFrame([(w, "core") for w in STOP], "word string, lexicon string")
    vocab = Vocabulary(build_vocabulary(lexicons, ALL_PROFILES, stop))
    return scoring.token_stats(records, ["id", "rating", "label"], vocab, ALL_PROFILES).cache()


@pytest.mark.parametrize("profile", ALL_PROFILES, ids=lambda p: p.name)
def test_scores_and_predictions(stats, profile):
    rows = scoring.scored_rows(stats, profile, ["id", "rating", "label"]).collect()
    got = {r.id: (r.score, r.prediction) for r in rows}
    want = EXPECTED[profile.name]
    assert set(got) == set(want)
    for key, (score, prediction) in want.items():
        assert got[key][0] == pytest.approx(float(score), abs=1e-12), key
        assert got[key][1] == prediction, key
    if profile is BING:
        assert {r.id: r.word_count for r in rows} == WORD_COUNTS


@pytest.mark.parametrize("profile", ALL_PROFILES, ids=lambda p: p.name)
def test_accuracy(stats, profile):
    rows = scoring.scored_rows(stats, profile, ["id", "rating", "label"])
    result = evaluation.accuracy(rows).first()
    assert (result.hits, result.misses, result.total) == ACCURACY[profile.name]


def test_binary_scores_lie_in_unit_interval(stats):
    for profile in (BING, AFINN, NRC):
        rows = scoring.scored_rows(stats, profile, ["id"]).collect()
        assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_ordinal_error_tables(stats):
    rows = scoring.scored_rows(stats, ORDINAL, ["id", "rating", "label"])
    mae = {r.rating: r.mean_abs_error for r in evaluation.mae_by_rating(rows).collect()}
    assert mae == {1: 1.0, 2: 1.5, 3: 0.0, 4: 1.0, 5: 1.0, None: None}
    shares = {r.residual: r.share for r in evaluation.error_share(rows).collect()}
    assert shares == pytest.approx({-1: 4 / 9, 0: 1 / 9, 1: 2 / 9, 2: 1 / 9, None: 1 / 9})


def test_misclassified_afinn(stats):
    rows = scoring.scored_rows(stats, AFINN, ["id", "rating", "label"])
    got = {(r.rating, r.label, r.prediction): r.n_reviews for r in evaluation.misclassified(rows).collect()}
    assert got == {(2, 0, 1): 2, (4, 1, 0): 2, (5, 1, 0): 1}


def test_stacked_rows_equal_single_profile_rows(stats):
    stacked = scoring.stacked_rows(stats, ALL_PROFILES, ["id"]).collect()
    for profile in ALL_PROFILES:
        single = {(r.id, r.score, r.prediction) for r in scoring.scored_rows(stats, profile, ["id"]).collect()}
        assert {(r.id, r.score, r.prediction) for r in stacked if r.profile == profile.name} == single


def test_cutoff_tuning_matches_brute_force(stats):
    stacked = scoring.stacked_rows(stats, [BING, AFINN, NRC], ["id", "label"])
    got = {r.profile: r for r in evaluation.cutoff_tuning(stacked).collect()}
    rows = [r for r in stacked.collect() if r.label is not None]
    for profile in ("bing", "afinn", "nrc"):
        mine = [r for r in rows if r.profile == profile]
        candidates = sorted({-1.0} | {r.score for r in mine})
        hits = {c: sum((1 if r.score > c else 0) == r.label for r in mine) for c in candidates}
        best = max(hits.values())
        cutoff = min(c for c in candidates if hits[c] == best)
        assert got[profile].cutoff == cutoff
        assert got[profile].hits == best
        assert got[profile].fixed_rule_hits == hits.get(0.5, sum((1 if r.score > 0.5 else 0) == r.label for r in mine))
        assert got[profile].n_labeled == len(mine)
