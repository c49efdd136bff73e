"""Word tokenizer and text expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscore.functions.text import is_digits, scrub, split_words, word_tokens

CASES = [
    ("Didn't LIKE check-in, did n't", ["didn't", "like", "check", "in", "did", "n't"]),
    ("4.5 stars $1,200 2nd 4* 10:30", ["4.5", "stars", "1,200", "2nd", "4", "10", "30"]),
    ("room.great view,nice", ["room.great", "view", "nice"]),
    ("floor.2 3.rooms", ["floor", "2", "3", "rooms"]),
    ("'quoted' guests' café", ["quoted", "guests", "café"]),
    ("wait...what u.s.a.", ["wait", "what", "u.s.a"]),
    ("!!! ...", []),
    ("word’s naïve ١٢٣ ＡＢ 東京タワー", ["word’s", "naïve", "١٢٣", "ａｂ", "東京タワー"]),
    ("tab\there\r\nnew&amp;line", ["tab", "here", "new", "amp", "line"]),
    ("snake_case _ x", ["snake_case", "_", "x"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_word_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(word_tokens(F.col("t")).alias("w")).first()
    assert row.w == expected


def test_null_text_gives_null(spark):
    row = spark.createDataFrame([(None,)], "t string").select(word_tokens(F.col("t")).alias("w")).first()
    assert row.w is None


def test_very_long_token_is_one_token(spark):
    text = "ab0" * 50_000
    row = spark.createDataFrame([(text,)], "t string").select(word_tokens(F.col("t")).alias("w")).first()
    assert row.w == [text]


def test_digit_tokens_any_script(spark):
    words = ["123", "١٢٣", "１２", "4.5", "1,200", "2nd", "x"]
    df = spark.createDataFrame([(w,) for w in words], "w string").select("w", is_digits(F.col("w")).alias("d"))
    assert {r.w: r.d for r in df.collect()} == {
        "123": True, "١٢٣": True, "１２": True, "4.5": False, "1,200": False, "2nd": False, "x": False,
    }


def test_scrub_removes_short_links_and_amp(spark):
    # Made-up review text with links for the test.
    text = "Great &amp; clean https://t.co/AbC123x, see https://t.co/ and HTTPS://t.co/zz &amp;amp;"
    row = spark.createDataFrame([(text,)], "t string").select(scrub(F.col("t")).alias("s")).first()
    assert row.s == "Great  clean , see https://t.co/ and HTTPS://t.co/zz amp;"


def test_split_words_drops_empty_pieces(spark):
    row = spark.createDataFrame([("  A  b\tC ",)], "t string").select(split_words(F.col("t"), r"\s+").alias("w")).first()
    assert row.w == ["a", "b", "c"]


def _icu_words(spark, text: str) -> list[str]:
    """Word segments of ``text`` from the ICU4J word iterator that ships with Spark."""
    jvm = spark.sparkContext._jvm
    iterator = jvm.com.ibm.icu.text.BreakIterator.getWordInstance(jvm.com.ibm.icu.util.ULocale.ROOT)
    iterator.setText(text)
    units = text.encode("utf-16-le")
    words, start, end = [], iterator.first(), iterator.next()
    while end != -1:
        if iterator.getRuleStatus() != 0:
            words.append(units[2 * start : 2 * end].decode("utf-16-le"))
        start, end = end, iterator.next()
    return words


def test_tokens_agree_with_icu_word_iterator(spark, sf0001):
    """Same tokens as ICU's word boundaries, except two deliberate differences:
    runs of Han/kana stay one token (ICU splits them by dictionary) and a lone
    underscore is a token."""
    import re as _re

    texts = (
        spark.read.parquet(f"{sf0001}/review_crawl.parquet")
        .where(F.col("review").isNotNull() & (F.length("review") < 4000))
        .select(F.lower("review").alias("low"), word_tokens(F.col("review")).alias("w"))
        .collect()
    )
    gaps = _re.compile(r"[぀-ヿ㐀-鿿]|(?<![\w])_(?![\w])")
    checked = 0
    for row in texts:
        if gaps.search(row.low):
            continue
        assert list(row.w) == _icu_words(spark, row.low)
        checked += 1
    assert checked > 50
