"""Token tables: tokenizing, stop-word removal, the regex tokenizer and text scrubbing.

All of them are generators or filters that run in the same stage as the scan;
the stop-word list is a small, size-checked broadcast side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.text import scrub, split_words, word_tokens
from lexiscore.session import broadcast_if_small


def tokenize(
    records: DataFrame, key: str = "id", text_col: str = "review", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per token occurrence: ``key``, ``pos`` (1-based), ``word`` and ``carry`` columns.

    NULL text and text without word characters give no rows.
    """
    return records.select(
        key, *carry, F.posexplode(word_tokens(F.col(text_col))).alias("_lx_pos", "word")
    ).select(key, (F.col("_lx_pos") + 1).cast("int").alias("pos"), "word", *carry)


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words over every list, with the number of lists naming each word."""
    return stop_words.groupBy("word").agg(F.count_distinct("lexicon").alias("n_lists"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens equal to any stop word (exact match); gaps in ``pos`` remain."""
    stops = broadcast_if_small(stop_words.select("word").distinct())
    return tokens.join(stops, "word", "left_anti")


def tokenize_regex(
    records: DataFrame, separator: str, key: str = "id", text_col: str = "review"
) -> DataFrame:
    """Split lower-cased text at ``separator`` matches and strip one leading apostrophe per piece.

    Empty pieces are dropped before numbering; a piece that was only an
    apostrophe stays as an empty string.
    """
    return records.select(
        key, F.posexplode(split_words(F.col(text_col), separator)).alias("_lx_pos", "_lx_piece")
    ).select(
        key,
        (F.col("_lx_pos") + 1).cast("int").alias("pos"),
        F.regexp_replace(F.col("_lx_piece"), "^'", "").alias("word"),
    )


def scrub_text(records: DataFrame, key: str = "id", text_col: str = "review") -> DataFrame:
    """Remove short links and ``&amp;`` from the text; nothing else changes."""
    return records.select(key, scrub(F.col(text_col)).alias(text_col))
