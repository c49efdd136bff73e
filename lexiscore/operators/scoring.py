"""Lexicon scoring of review records.

The straightforward plan - explode tokens, left-join the word list (which
multiplies rows), fill unmatched tokens with their record's mean, average per
record - is rewritten into one that gives the same numbers:

* filling a gap with its group's mean leaves that mean unchanged, so the score
  is ``sum(matched values) / count(matched rows)``, or the fallback when no
  token matched; no window over tokens is needed;
* the word list is pre-aggregated per word (``vocabulary``), so the join adds
  no rows and the stop-word filter rides on the same join;
* per-record counts come out of the same aggregation.

The physical plan is scan -> generate -> broadcast hash join -> partial
aggregate -> one shuffle of about one row per record -> final aggregate, with
no Python on the token path.

With a vocabulary too large to broadcast, tokens must be shuffled to their
word.  Those that its filter rules out are counted within their record instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.functions.profiles import Profile
from lexiscore.functions.text import is_digits, word_tokens
from lexiscore.operators.vocabulary import Vocabulary, value_columns
from lexiscore.session import broadcast_if_small


def with_listed_values(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with the columns of the vocabulary, NULL for words it lacks.

    Where the join needs a shuffle, tokens that the vocabulary's filter rules
    out stay where they are; reading the text a second time costs less than moving them.
    """
    if vocabulary.may_hold is None:
        return tokens.join(vocabulary.words, "word", "left")
    possible = F.col("word").isNotNull() & vocabulary.may_hold(F.col("word"))
    found = tokens.where(possible).join(vocabulary.words, "word", "left")
    return found.unionByName(tokens.where(~possible), allowMissingColumns=True)


def token_stats(
    records: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    profiles: Sequence[Profile],
    text_col: str = "review",
    keep_all_records: bool = False,
) -> DataFrame:
    """Per record: content-token counts and, per profile, matched value sums.

    Output columns: ``keys``, ``word_count`` (tokens that are not stop words),
    ``word_count_no_digits`` (the same without digit-only tokens) and, per
    profile, ``<p>_sum``, ``<p>_rows`` (matched word-list rows) and
    ``<p>_matched`` (matched tokens).  Digit-only tokens are left out of a
    profile's sums when the profile drops them.

    Records without any token are absent unless ``keep_all_records`` is set,
    in which case they appear with zero counts.
    """
    generate = F.explode_outer if keep_all_records else F.explode
    tokens = records.select(*keys, generate(word_tokens(F.col(text_col))).alias("word"))
    joined = with_listed_values(tokens, vocabulary)
    content = F.col("word").isNotNull() & F.col("is_stop").isNull()
    no_digits = content & ~is_digits(F.col("word"))
    aggs = [
        F.count_if(content).alias("word_count"),
        F.count_if(no_digits).alias("word_count_no_digits"),
    ]
    for profile in profiles:
        total, rows = value_columns(profile)
        usable = no_digits if profile.drop_digits else content
        aggs += [
            F.sum(F.when(usable, F.col(total))).alias(total),
            F.sum(F.when(usable, F.col(rows))).alias(rows),
            F.count_if(usable & F.col(rows).isNotNull()).alias(f"{profile.name}_matched"),
        ]
    return joined.groupBy(*keys).agg(*aggs)


def content_count(profile: Profile) -> Column:
    """The profile's content-token count column of ``token_stats`` output."""
    return F.col("word_count_no_digits" if profile.drop_digits else "word_count")


def profile_score(profile: Profile) -> Column:
    """Mean matched value, the fallback when nothing matched, NULL without content tokens."""
    total, rows = value_columns(profile)
    mean = F.try_divide(F.col(total).cast("double"), F.col(rows).cast("double"))
    return F.when(content_count(profile) > 0, F.coalesce(mean, F.lit(float(profile.fallback))))


def profile_result(profile: Profile, rating: str = "rating", label: str = "label") -> dict[str, Column]:
    """word_count, score, prediction and residual of one profile as named columns."""
    score = profile_score(profile)
    prediction = profile.predict(score)
    residual = (prediction - profile.truth(F.col(rating), F.col(label))).cast("int")
    return {
        "word_count": F.when(content_count(profile) > 0, content_count(profile)),
        "score": score,
        "prediction": prediction,
        "residual": residual,
    }


def scored_rows(stats: DataFrame, profile: Profile, keys: Sequence[str]) -> DataFrame:
    """The rows of one scoring job: records with content tokens, with score and decision."""
    cols = profile_result(profile)
    return stats.where(content_count(profile) > 0).select(
        *keys, *[cols[name].alias(name) for name in ("word_count", "score", "prediction", "residual")]
    )


def stacked_rows(stats: DataFrame, profiles: Sequence[Profile], keys: Sequence[str]) -> DataFrame:
    """The rows of several scoring jobs at once, tagged with ``profile``.

    One pass over the per-record statistics: each record row is expanded into
    one row per profile under which it has content tokens.
    """
    structs = []
    for profile in profiles:
        cols = profile_result(profile)
        structs.append(
            F.struct(
                F.lit(profile.name).alias("profile"),
                *[cols[name].alias(name) for name in ("word_count", "score", "prediction", "residual")],
            )
        )
    return (
        stats.select(*keys, F.explode(F.array(*structs)).alias("_lx_p"))
        .select(*keys, "_lx_p.*")
        .where(F.col("word_count").isNotNull())
    )


def polarity_counts(stats: DataFrame, profile: Profile, key: str = "id") -> DataFrame:
    """Positive and negative word-list matches per record and the positive proportion."""
    total, rows = value_columns(profile)
    positive = F.coalesce(F.col(total), F.lit(0)).cast("long")
    matches = F.coalesce(F.col(rows), F.lit(0)).cast("long")
    return stats.where(content_count(profile) > 0).select(
        key,
        positive.alias("n_positive"),
        (matches - positive).alias("n_negative"),
        F.try_divide(positive.cast("double"), F.nullif(matches, F.lit(0)).cast("double")).alias("positive_share"),
    )


def valued_tokens(
    content: DataFrame, lexicon: DataFrame, profile: Profile, key: str = "id"
) -> DataFrame:
    """Token-level values as the report shows them.

    Each content token matching k word-list rows gives k rows with the row's
    recoded value; an unmatched token gives one row whose value is its
    record's mean matched value, or the fallback when the record has none.
    ``content`` must hold one row per content token with ``key`` and ``word``.
    The record mean is a window over the record's own tokens, which stay
    small; when ``content`` is already partitioned by ``key`` no extra shuffle
    is planned.
    """
    values = broadcast_if_small(lexicon.select("word", profile.value().cast("double").alias("value")))
    joined = content.join(values, "word", "left")
    per_record = Window.partitionBy(key)
    filled = F.coalesce(F.col("value"), F.avg("value").over(per_record), F.lit(float(profile.fallback)))
    return joined.withColumn("value", filled)

