"""License scan: winnowed fingerprints find candidate templates, banded alignment measures the match."""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.license_notices import LICENSE_NOTICES
from lexiscore.llm.words import WordHashes, shingles

GRAM_WORDS = 3
WINDOW = 2
BAND = 4
MIN_COVERAGE = 0.8

_WORD = re.compile(r"\w+")


def winnow(grams: np.ndarray, window: int = WINDOW) -> set[int]:
    """Positions of the smallest hash of every window (the last of equal ones)."""
    window = min(window, len(grams))
    return {start + window - 1 - int(np.argmin(grams[start : start + window][::-1])) for start in range(len(grams) - window + 1)}


def align(template: np.ndarray, text: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order, and the first and last text position matched.

    ``text`` begins ``band`` words before the template's expected start; only
    cells within ``band`` of that diagonal are filled.
    """
    width = 2 * band + 1
    # Best (matches, -first position, -last position) that ends at or before each cell of the row above.
    above = [(0, 0, 0)] * (width + 1)
    for i, word in enumerate(template):
        row = []
        for offset in range(width):
            j = i + offset
            best = max(above[offset + 1], row[-1]) if row else above[offset + 1]
            if j < len(text) and text[j] == word:
                count, first, _ = above[offset]
                best = max(best, (count + 1, first if count else -j, -j))
            row.append(best)
        above = [*row, row[-1]]
    count, first, last = max(above)
    return count, -first, -last


class LicenseIndex:
    def __init__(self, templates: Mapping[str, str]):
        hashes = WordHashes()
        self.names = sorted(templates)
        self.words = [hashes.of(_WORD.findall(templates[name].lower())) for name in self.names]
        # A license of another version is another license.
        self.versions = [hashes.of({w for w in _WORD.findall(templates[name].lower()) if w.isdigit()}) for name in self.names]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            grams = shingles(words, GRAM_WORDS)
            for position in winnow(grams):
                self.places.setdefault(int(grams[position]), []).append((number, position))
        self.known = np.array(sorted(self.places), np.uint64)

    def scan(self, text: str | None, hashes: WordHashes, min_coverage: float = MIN_COVERAGE) -> list[dict]:
        """Matches as license, coverage, and character span, in text order; of those that overlap, the best."""
        words = hashes.of(_WORD.findall(text.lower())) if text else np.zeros(0, np.uint64)
        grams = shingles(words, GRAM_WORDS)
        hits = np.flatnonzero(np.isin(grams, self.known))
        if not len(hits):
            return []
        starts = {(number, int(hit) - at) for hit in hits for number, at in self.places[int(grams[hit])]}
        spans, found, ends = [m.span() for m in _WORD.finditer(text)], [], {}
        for number, start in sorted(starts):
            if start < ends.get(number, -BAND - 1):
                continue
            template, begin = self.words[number], max(start - BAND, 0)
            padded = np.concatenate([np.zeros(begin - (start - BAND), np.uint64), words[begin : start + len(template) + BAND]])
            count, first, last = align(template, padded)
            inserted = last - first + 1 - count
            if count >= min_coverage * (len(template) + inserted):
                first, last = first + start - BAND, last + start - BAND
                if np.isin(self.versions[number], words[first : last + 1]).all():
                    ends[number] = last + 1
                    # Words that agree less those missing or put in.
                    found.append((2 * count - len(template) - inserted, first, last, number, count / (len(template) + inserted)))
        best: list[tuple] = []
        for match in sorted(found, key=lambda match: (-match[0], match[1:])):
            if all(match[2] < first or last < match[1] for _, first, last, _, _ in best):
                best.append(match)
        return [
            {"license": self.names[number], "coverage": coverage, "start": spans[first][0], "stop": spans[last][1]}
            for _, first, last, number, coverage in sorted(best, key=lambda match: match[1])
        ]


def with_licenses(documents: DataFrame, output: str = "licenses", text_col: str = "text", templates: Mapping[str, str] = LICENSE_NOTICES) -> DataFrame:
    """Add ``output``: every license notice in the text with matched share and character span.

    Case and punctuation don't matter; words that are missing or put in lower the
    share, and a version number must be the notice's own.  NULL and empty texts get an empty array.
    """
    index = LicenseIndex(templates)

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,stop:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([index.scan(text, hashes) for text in texts])

    return documents.withColumn(output, scan(F.col(text_col)))
