"""Quality rules: repetition counts and the divergence of a text from its language.

Every text gets counts of words, symbols, repeated lines and repeated word
triples, and two histograms: character classes and common words.  The mean
histograms of the corpus, one pair per language, are the references; a text
whose Jensen-Shannon distance to the nearest reference is too large is
rejected.  Texts too short for a steady histogram are not judged by it, nor are
texts in a language without a reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.words import split_words

# Frequent function words per language, the bins of the word histogram.
COMMON_WORDS = {
    "de": "der die das und ist von zu mit den für auf ein eine nicht im dem des es sich auch",
    "en": "the of and to in a is that it for was on with as be at by this are or from",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un une du est que dans qui par pour sur au pas avec",
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A text needs this many characters or words before the histogram over them is compared.
MIN_HISTOGRAM_CHARS = 300
MIN_HISTOGRAM_WORDS = 100
# Largest distance accepted: a share for real differences and a sampling error that shrinks with length.
CHAR_LIMIT = (0.11, 3.2)
WORD_LIMIT = (0.12, 2.1)

_WORD_BINS = {w.encode(): i for i, w in enumerate(sorted({w for ws in COMMON_WORDS.values() for w in ws.split()}))}
_SYMBOLS = "#*$%&|<>"


def _character_classes() -> np.ndarray:
    """Class of each code point below 0x250; the entry after them stands for all others."""
    classes = []
    for c in map(chr, range(0x250)):
        if c in _SYMBOLS:
            classes.append(0)
        elif c.isspace():
            classes.append(1)
        elif c.isdigit():
            classes.append(2)
        elif not c.isalpha():
            classes.append(3)
        else:
            classes.append(4 + 2 * (c > "\x7f") + c.isupper())
    return np.array([*classes, 8])


_CLASSES = _character_classes()
_CHAR_BINS = 9


def histograms(text: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts per character class, and per common word with all other words in the last bin."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.bincount(_CLASSES[np.minimum(codes, len(_CLASSES) - 1)], minlength=_CHAR_BINS)
    other = len(_WORD_BINS)
    bins = np.fromiter((_WORD_BINS.get(w.lower(), other) for w in words), np.int64, len(words))
    return chars, np.bincount(bins, minlength=other + 1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    repeated = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def divergence(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution."""
    p, q = counts / counts.sum(), reference
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(parts.sum() / 2, 0.0)))


def language_references(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean character and word distributions of every text long enough, per known language.

    All texts count, each with the same weight.  One row per language and bin
    reaches the driver.  A language without such texts gets no reference.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = split_words(text)
                if len(words) >= MIN_HISTOGRAM_WORDS:
                    both = np.concatenate([h / h.sum() for h in histograms(text, words)])
                    totals[lang] = totals.get(lang, 0) + both
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "bin": np.arange(len(total)), "total": total})

    known = documents.where(F.col(lang_col).isin(*COMMON_WORDS)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    rows = known.mapInPandas(sums, "lang string, bin int, total double").groupBy("lang", "bin").agg(F.sum("total")).collect()
    references = {}
    for lang in sorted({row[0] for row in rows}):
        values = np.array([total for _, _, total in sorted(row for row in rows if row[0] == lang)])
        chars, words = values[:_CHAR_BINS], values[_CHAR_BINS:]
        references[lang] = (chars / chars.sum(), words / words.sum())
    return references


def judge(text: str | None, lang: str | None, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple:
    """The counts, distances and verdict of one text, in the order of ``RULE_COLUMNS``."""
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    char_distance = word_distance = None
    if references and (lang is None or lang in references):
        chars, common = histograms(text, words)
        if len(text) >= MIN_HISTOGRAM_CHARS:
            char_distance = min(divergence(chars, r[0]) for r in references.values())
        if len(words) >= MIN_HISTOGRAM_WORDS:
            word_distance = min(divergence(common, r[1]) for r in references.values())
    kept = (
        not failed
        and (char_distance is None or char_distance <= CHAR_LIMIT[0] + CHAR_LIMIT[1] / len(text) ** 0.5)
        and (word_distance is None or word_distance <= WORD_LIMIT[0] + WORD_LIMIT[1] / len(words) ** 0.5)
    )
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        char_distance,
        word_distance,
        kept,
    )


RULE_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, char_distance double, word_distance double, kept boolean"
)


def with_rule_verdict(
    documents: DataFrame,
    references: dict[str, tuple[np.ndarray, np.ndarray]],
    output: str = "rules",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add the struct ``output`` with ``RULE_COLUMNS``; NULL texts count as empty and are rejected."""

    @F.pandas_udf(RULE_COLUMNS)
    def rules(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        names = [column.split()[0] for column in RULE_COLUMNS.split(", ")]
        return pd.DataFrame([judge(t, l, references) for t, l in zip(texts, langs)], columns=names)

    return documents.withColumn(output, rules(F.col(text_col), F.col(lang_col)))
