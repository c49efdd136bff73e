"""Exploratory tables: distributions, review length, word-list profiles and column summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.profiles import Profile
from lexiscore.functions.recode import emotion_binary, graded_scale, graded_sign, polarity_binary
from lexiscore.operators.quantiles import exact_quantiles
from lexiscore.operators.scoring import content_count, profile_score
from lexiscore.operators.vocabulary import value_columns
from lexiscore.session import broadcast_if_small

QUARTILES = (0.25, 0.5, 0.75)


def distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (NULL is its own value) as ``n_reviews``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_reviews"))


def word_counts(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per record: content tokens with and without digit-only tokens, NULL when none remain."""
    return stats.select(
        *keys,
        F.nullif(F.col("word_count"), F.lit(0)).alias("word_count"),
        F.nullif(F.col("word_count_no_digits"), F.lit(0)).alias("word_count_no_digits"),
    )


def mean_word_count(counts: DataFrame, key: str) -> DataFrame:
    """Mean content-token count per ``key`` and digit rule, strict and over known counts.

    ``mean_word_count`` is NULL when any record of the group has no count (a
    missing value propagates into the mean); ``mean_known_word_count`` skips them.
    """
    rules = F.array(
        F.struct(F.lit(True).alias("digits_kept"), F.col("word_count").alias("wc")),
        F.struct(F.lit(False).alias("digits_kept"), F.col("word_count_no_digits").alias("wc")),
    )
    long = counts.select(key, F.explode(rules).alias("_lx_r")).select(key, "_lx_r.*")
    return long.groupBy("digits_kept", key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("wc").isNull()).alias("n_missing"),
        F.when(F.count("wc") == F.count(F.lit(1)), F.avg("wc")).alias("mean_word_count"),
        F.avg("wc").alias("mean_known_word_count"),
    )


def mean_length_errors(counts: DataFrame, key: str) -> DataFrame:
    """Per ``key``, mean content-token count without digits and its standard error (NULL for a single count)."""
    wc = F.col("word_count_no_digits")
    error = F.try_divide(F.stddev_samp(wc), F.sqrt(F.count(wc)))
    return counts.groupBy(key).agg(F.avg(wc).alias("mean_word_count"), error.alias("standard_error"))


def lexicon_profile(polarity: DataFrame, graded: DataFrame, emotion: DataFrame) -> DataFrame:
    """Word-list rows per class, before ('raw') and after each recode the scoring jobs apply."""
    stages = [
        ("polarity", "raw", polarity, F.col("sentiment")),
        ("polarity", "binary", polarity, polarity_binary(F.col("sentiment")).cast("string")),
        ("graded", "raw", graded, F.col("value").cast("string")),
        ("graded", "binary", graded, graded_sign(F.col("value")).cast("string")),
        ("graded", "scale", graded, graded_scale(F.col("value")).cast("string")),
        ("emotion", "raw", emotion, F.col("sentiment")),
        ("emotion", "binary", emotion, emotion_binary(F.col("sentiment")).cast("string")),
    ]
    parts = [
        table.groupBy(F.lit(lexicon).alias("lexicon"), F.lit(stage).alias("stage"), cls.alias("class")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        for lexicon, stage, table, cls in stages
    ]
    return reduce(DataFrame.unionByName, parts)


def lexicon_conflicts(polarity: DataFrame, graded: DataFrame, emotion: DataFrame) -> DataFrame:
    """Words with several rows in a word list, and whether their rows disagree on the binary recode."""
    lists = [
        ("polarity", polarity, F.col("sentiment"), polarity_binary(F.col("sentiment"))),
        ("graded", graded, F.col("value").cast("string"), graded_sign(F.col("value"))),
        ("emotion", emotion, F.col("sentiment"), emotion_binary(F.col("sentiment"))),
    ]
    parts = [
        table.groupBy(F.lit(name).alias("lexicon"), "word")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.coalesce(attribute, F.lit("\u0000null"))).alias("n_distinct"),
            (F.min(binary) != F.max(binary)).alias("conflicting"),
        )
        .where(F.col("n_rows") > 1)
        for name, table, attribute, binary in lists
    ]
    return reduce(DataFrame.unionByName, parts)


def stop_word_overlap(stop_words: DataFrame, lexicons: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct stop words that are also words of a word list, with a flag per list."""
    flags = [
        table.select("word").distinct().select("word", F.lit(True).alias(f"in_{name}"))
        for name, table in lexicons.items()
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flags)
    in_any = merged.groupBy("word").agg(*[F.max(f"in_{name}").alias(f"in_{name}") for name in lexicons])
    stops = stop_words.select("word").distinct()
    return stops.join(in_any, "word").select(
        "word", *[F.coalesce(F.col(f"in_{name}"), F.lit(False)).alias(f"in_{name}") for name in lexicons]
    )


_SUMMARY_TYPES = {"bigint": "BIGINT", "int": "INT", "string": "STRING", "double": "DOUBLE"}


def column_summary(df: DataFrame, columns: Sequence[str], approximate: bool = False) -> DataFrame:
    """One row per column: type, rows, NULLs and, for numeric columns, min, quartiles, mean, max.

    Quartiles interpolate between order statistics; ``approximate`` uses
    ``percentile_approx`` sketches instead (rank error at most 1/10000 of the rows).
    """
    types = dict(df.dtypes)
    numeric = [c for c in columns if types[c] != "string"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__missing"))
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.avg(x).alias(f"{c}__mean"), F.max(x).alias(f"{c}__max")]
        if approximate:
            aggs.append(F.percentile_approx(x, list(QUARTILES), 10000).alias(f"{c}__q"))
    totals = df.agg(*aggs)
    rows = []
    for c in columns:
        if c in numeric:
            stats = [F.col(f"{c}__{s}") for s in ("min", "mean", "max")]
            quarts = (
                [F.element_at(f"{c}__q", i + 1) for i in range(3)]
                if approximate
                else [F.lit(None).cast("double")] * 3
            )
        else:
            stats = [F.lit(None).cast("double")] * 3
            quarts = [F.lit(None).cast("double")] * 3
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(_SUMMARY_TYPES.get(types[c], types[c].upper())).alias("data_type"),
                F.col("n_rows"),
                F.col(f"{c}__missing").alias("n_missing"),
                stats[0].alias("min"),
                quarts[0].alias("q1"),
                quarts[1].alias("median"),
                stats[1].alias("mean"),
                quarts[2].alias("q3"),
                stats[2].alias("max"),
            )
        )
    summary = totals.select(F.explode(F.array(*rows)).alias("_lx_r")).select("_lx_r.*")
    if approximate or not numeric:
        return summary
    q = exact_quantiles(df, numeric, QUARTILES)
    wide = q.groupBy("column").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in zip(QUARTILES, ("q1", "median", "q3"))]
    )
    # One row per column.
    return summary.drop("q1", "median", "q3").join(F.broadcast(wide), "column", "left").select(
        "column", "data_type", "n_rows", "n_missing", "min", "q1", "median", "mean", "q3", "max"
    )


def approx_quantiles_by(df: DataFrame, key: str, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact group sizes and sketch-based quantiles of ``value`` per ``key`` (NULL values skipped)."""
    known = df.where(F.col(value).isNotNull())
    grouped = known.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.percentile_approx(F.col(value), list(probs), 10000).alias("_lx_q"),
    )
    return grouped.select(
        key, "n_reviews", *[F.element_at("_lx_q", i + 1).alias(n) for i, n in enumerate(names)]
    )


def value_by_rating(tokens: DataFrame, lexicon: DataFrame, profile: Profile, ratings: Sequence[int]) -> DataFrame:
    """Token counts per recoded word-list value ('none' when unmatched) and star rating.

    A token matching k rows counts k times.  The word list is pre-counted per
    (word, value), so the join adds at most one row per distinct value of a
    word instead of one per word-list row.
    """
    per_value = lexicon.groupBy("word", profile.value().alias("_lx_v")).agg(F.count(F.lit(1)).alias("_lx_k"))
    joined = tokens.join(broadcast_if_small(per_value), "word", "left")
    klass = F.coalesce(F.col("_lx_v").cast("string"), F.lit("none"))
    weight = F.coalesce(F.col("_lx_k"), F.lit(1))
    cells = [F.sum(F.when(F.col("rating") == r, weight)).alias(f"rating_{r}") for r in ratings]
    cells.append(F.sum(F.when(F.col("rating").isNull(), weight)).alias("rating_null"))
    return joined.groupBy(klass.alias("value")).agg(*cells)


def lexicon_coverage(stats: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Per profile: records, scored records, content tokens, matched tokens, lookup rows, fallbacks and ties.

    One aggregate over the per-record statistics computes every profile's
    figures; the single result row is then unpivoted to one row per profile.
    """
    aggs = [F.count(F.lit(1)).alias("records")]
    for p in profiles:
        total, rows = value_columns(p)
        scored = content_count(p) > 0
        matched = F.col(rows).isNotNull()
        tie = F.lit(None).cast("long") if p.ordinal else F.count_if(scored & matched & (profile_score(p) == 0.5))
        aggs += [
            F.count_if(scored).alias(f"{p.name}__scored"),
            F.coalesce(F.sum(F.when(scored, content_count(p))), F.lit(0)).cast("long").alias(f"{p.name}__content"),
            F.coalesce(F.sum(F.col(f"{p.name}_matched")), F.lit(0)).cast("long").alias(f"{p.name}__matched"),
            F.coalesce(F.sum(F.col(rows)), F.lit(0)).cast("long").alias(f"{p.name}__lookup"),
            F.count_if(scored & ~matched).alias(f"{p.name}__no_match"),
            tie.alias(f"{p.name}__ties"),
        ]
    totals = stats.agg(*aggs)
    rows_per_profile = [
        F.struct(
            F.lit(p.name).alias("profile"),
            F.col("records"),
            F.col(f"{p.name}__scored").alias("scored"),
            F.col(f"{p.name}__content").alias("content_tokens"),
            F.col(f"{p.name}__matched").alias("matched_tokens"),
            F.col(f"{p.name}__lookup").alias("lookup_rows"),
            F.col(f"{p.name}__no_match").alias("no_match"),
            F.col(f"{p.name}__ties").alias("ties"),
        )
        for p in profiles
    ]
    return totals.select(F.explode(F.array(*rows_per_profile)).alias("_lx_r")).select("_lx_r.*")
