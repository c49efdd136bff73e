"""Properties of the fused scorer against a direct step-by-step model.

The model tokenizes with the same pattern in Python, joins each token with
every word-list row it matches, fills unmatched tokens with the review's mean
matched value (or the fallback) and averages - the long way the score is
defined.  Reviews and word lists are random and made up for the test.
"""

from __future__ import annotations

import math

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiscore.functions.profiles import ALL_PROFILES
from lexiscore.functions.recode import GRADED_TO_STARS, NEGATIVE_EMOTION_TAGS, binary_label
from lexiscore.functions.text import WORD_PATTERN
from lexiscore.operators import scoring
from lexiscore.operators.vocabulary import Vocabulary, build_vocabulary

WORDS = ["good", "bad", "nice", "awful", "room", "the", "and", "not", "it's", "café", "42", "4.5", "x_y", "ok"]
PIECES = WORDS + [" ", " ", ", ", ". ", "!", "'", "-", "\n", "  "]
TAGS = ["positive", "negative", "joy", "anger", "trust", "fear"]

texts = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join)), min_size=1, max_size=8)
ratings = st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=8, max_size=8)
polarity = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(["positive", "negative"])), max_size=8)
graded = st.lists(st.tuples(st.sampled_from(WORDS), st.integers(-5, 5)), max_size=8)
emotion = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(TAGS)), max_size=10)
stops = st.lists(st.sampled_from(WORDS), max_size=4)


def _value(profile, row):
    if profile.name == "bing":
        return 0 if row[1] == "negative" else 1
    if profile.name == "afinn":
        return 1 if row[1] > 0 else 0
    if profile.name == "nrc":
        return 0 if row[1] in NEGATIVE_EMOTION_TAGS else 1
    return GRADED_TO_STARS.get(row[1], row[1])


def model(reviews, lexicons, stop_words, profile):
    out = {}
    for rid, text, rating in reviews:
        if text is None:
            continue
        tokens = [t for t in regex.findall(WORD_PATTERN, text.lower()) if t not in stop_words]
        if profile.drop_digits:
            tokens = [t for t in tokens if not regex.fullmatch(r"\p{Nd}+", t)]
        if not tokens:
            continue
        rows = []
        for t in tokens:
            matches = [_value(profile, r) for r in lexicons[profile.lexicon] if r[0] == t]
            rows.extend(matches if matches else [None])
        known = [v for v in rows if v is not None]
        fill = sum(known) / len(known) if known else profile.fallback
        score = sum(fill if v is None else v for v in rows) / len(rows)
        out[rid] = (len(tokens), score)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=texts, ratings=ratings, polarity=polarity, graded=graded, emotion=emotion, stops=stops,
       parts=st.integers(1, 4))
def test_fused_scores_equal_step_by_step_model(spark, texts, ratings, polarity, graded, emotion, stops, parts):
    reviews = [(i + 1, t, ratings[i % len(ratings)]) for i, t in enumerate(texts)]
    records = spark.createDataFrame(reviews, "id long, review string, rating int").withColumn(
        "label", binary_label(F.col("rating"))
    ).repartition(parts)
    lexicons = {"polarity": polarity, "graded": graded, "emotion": emotion}
    frames = {
        "polarity": spark.createDataFrame(polarity, "word string, sentiment string"),
        "graded": spark.createDataFrame(graded, "word string, value int"),
        "emotion": spark.createDataFrame(emotion, "word string, sentiment string"),
    }
    stop_df = spark.createDataFrame([(w, "core") for w in stops], "word string, lexicon string")
    vocab = Vocabulary(build_vocabulary(frames, ALL_PROFILES, stop_df))
    stats = scoring.token_stats(records, ["id", "rating", "label"], vocab, ALL_PROFILES).cache()
    for profile in ALL_PROFILES:
        got = {r.id: (r.word_count, r.score) for r in scoring.scored_rows(stats, profile, ["id"]).collect()}
        want = model(reviews, lexicons, set(stops), profile)
        assert set(got) == set(want), profile.name
        for key, (count, score) in want.items():
            assert got[key][0] == count
            assert abs(got[key][1] - score) < 1e-9, (profile.name, key, got[key], score)
    stats.unpersist()


def _brute_force_bins(values, bins=30):
    lo, hi = min(values), max(values)
    w = 0.1 if hi == lo else (hi - lo) / (bins - 1)
    k_lo = math.floor(lo / w - 0.5 + 1e-8) + 1
    counts = {}
    for x in values:
        # the bin k with k*w - w/2 < x <= k*w + w/2, edges within 1e-8*w count as on the edge
        k = k_lo
        while not (x / w - 0.5 - 1e-8 <= k):
            k += 1
        counts[k] = counts.get(k, 0) + 1
    k_hi = max(counts)
    return {k: counts.get(k, 0) for k in range(k_lo, k_hi + 1)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(
    st.integers(-5, 5).map(float),
    st.fractions(min_value=0, max_value=1, max_denominator=12).map(float),
), min_size=1, max_size=40))
def test_histogram_matches_brute_force(spark, values):
    from lexiscore.operators.histogram import histogram

    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = {r.bin: r.n_reviews for r in histogram(df, "x").collect()}
    assert got == _brute_force_bins(values)
