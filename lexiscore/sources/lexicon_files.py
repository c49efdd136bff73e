"""Word-list files: tab-separated text with a header, one word-list row per line.

Polarity and emotion lists have columns ``word, sentiment``; graded lists have
``word, value``.  Words are kept exactly as written (phrases, hyphens, case and
spaces), and repeated rows are kept, because a word listed twice counts twice
when reviews are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.sources.headers import read_by_header
from lexiscore.sources.tables import LEXICON_SCHEMAS, STOP_WORDS_SCHEMA


_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def load_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read stop words and the list each is from: ``(word, lexicon)``."""
    return read_by_header(spark, path, STOP_WORDS_SCHEMA, _OPTIONS)


def load_lexicon_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a word-list file of ``kind`` ('polarity', 'graded' or 'emotion').

    Returns ``(lexicon, word, sentiment, value)`` with ``sentiment`` NULL for
    graded lists and ``value`` NULL for the others.
    """
    if kind not in LEXICON_SCHEMAS:
        raise ValueError(f"unknown word-list kind {kind!r}; expected one of {sorted(LEXICON_SCHEMAS)}")
    raw = read_by_header(spark, path, LEXICON_SCHEMAS[kind], _OPTIONS)
    sentiment = F.col("sentiment") if kind != "graded" else F.lit(None).cast("string")
    value = F.col("value") if kind == "graded" else F.lit(None).cast("int")
    return raw.select(
        F.lit(kind).alias("lexicon"), F.col("word"), sentiment.alias("sentiment"), value.alias("value")
    )
