"""The scoring vocabulary: stop words and word lists folded into one lookup table.

Scoring needs, for every token, whether it is a stop word and, per profile,
how many word-list rows it matches and the sum of their recoded values.  One
row per word carries all of that, so tokens are matched with a single
broadcast hash join and the join never multiplies token rows: a token that
matches k rows contributes its k values through the pre-aggregated sum and
row count.  Integer sums keep the score independent of the partitioning.

A vocabulary too large to broadcast is joined with a shuffle.  It comes with a
Bloom filter of its words, so that only tokens it may hold are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore import session
from lexiscore.functions.profiles import Profile
from lexiscore.operators.membership import bloom_filter


@dataclass(frozen=True)
class Vocabulary:
    """One row per word (see ``build_vocabulary``) and, for a large one, a test that rules out words it lacks."""

    words: DataFrame
    may_hold: Callable[[Column], Column] | None = None


def value_columns(profile: Profile) -> tuple[str, str]:
    return f"{profile.name}_sum", f"{profile.name}_rows"


def build_vocabulary(
    lexicons: Mapping[str, DataFrame],
    profiles: Iterable[Profile],
    stop_words: DataFrame | None,
) -> DataFrame:
    """One row per word: ``is_stop`` (TRUE or NULL) and ``<profile>_sum``/``<profile>_rows``.

    ``lexicons`` maps a word-list kind ('polarity', 'graded', 'emotion') to its
    table.  Every word-list row counts, repeated rows included.
    """
    parts = []
    if stop_words is not None:
        parts.append(stop_words.select("word", F.lit(True).alias("is_stop")))
    sums = []
    by_list: dict[str, list[Profile]] = {}
    for profile in profiles:
        by_list.setdefault(profile.lexicon, []).append(profile)
    # One aggregation per word list, covering every profile that reads it.
    for kind, readers in by_list.items():
        aggs = []
        for profile in readers:
            total, rows = value_columns(profile)
            sums += [total, rows]
            aggs += [F.sum(profile.value()).cast("long").alias(total), F.count(F.lit(1)).alias(rows)]
        parts.append(lexicons[kind].groupBy("word").agg(*aggs))
    if not parts:
        raise ValueError("a vocabulary needs stop words or at least one profile")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    aggs = [F.max("is_stop").alias("is_stop")] if stop_words is not None else [F.lit(None).cast("boolean").alias("is_stop")]
    return merged.where(F.col("word").isNotNull()).groupBy("word").agg(*aggs, *[F.sum(c).alias(c) for c in sums])


def scoring_vocabulary(
    lexicons: Mapping[str, DataFrame],
    profiles: Iterable[Profile],
    stop_words: DataFrame | None,
) -> Vocabulary:
    """The vocabulary, hinted for broadcast when its row count is small, else with a filter of its words.

    It is built from the word lists anew for every job, so a changed list counts at once.
    """
    words = build_vocabulary(lexicons, list(profiles), stop_words)
    n_words = words.count()
    if n_words <= session.BROADCAST_MAX_ROWS:
        return Vocabulary(F.broadcast(words))
    return Vocabulary(words, bloom_filter(words.select("word"), n_words))
