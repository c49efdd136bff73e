"""Benchmark decontamination by greedy string tiling.

A text that holds a benchmark item is found even when the item's parts were
reordered: windows of shared words seed the matches, the longest matches are
laid first as tiles that never overlap, and the item counts as leaked when the
tiles cover enough of it.  Words are compared in lower case and without
punctuation.
"""

from __future__ import annotations

import heapq
import math
import re

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.words import WordHashes, shingles

_WORD = re.compile(r"\w+")

# Shortest tile in words; items shorter than this are not searched.
MIN_TILE = 5
MIN_COVERAGE = 0.6
# Items are shipped to the executors in blocks of about this many characters.
BLOCK_CHARS = 30_000_000


def greedy_tiles(item_at: np.ndarray, text_at: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Longest-first, non-overlapping tiles ``(item start, text start, length)``.

    ``item_at`` and ``text_at`` are the start positions of windows of
    ``min_tile`` words that agree; windows that follow each other on both sides
    join into one longer match.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(item_at) != 1) | (np.diff(text_at) != 1)])
    lengths = np.diff(np.r_[starts, len(item_at)]) + min_tile - 1
    heap = [(-int(n), int(item_at[s]), int(text_at[s])) for s, n in zip(starts, lengths)]
    heapq.heapify(heap)
    item_used, text_used, tiles = set(), set(), []
    while heap:
        length, i, t = heapq.heappop(heap)
        free = [k for k in range(-length) if i + k not in item_used and t + k not in text_used]
        if len(free) == -length:
            tiles.append((i, t, -length))
            item_used.update(range(i, i - length))
            text_used.update(range(t, t - length))
            continue
        for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else []:
            if len(run) >= min_tile:
                heapq.heappush(heap, (-len(run), i + int(run[0]), t + int(run[0])))
    return tiles


class BenchmarkIndex:
    """Hashed word windows of benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple], min_tile: int = MIN_TILE):
        hashes, windows, owners, starts = WordHashes(), [], [], []
        self.ids, self.lengths, self.min_tile = [], [], min_tile
        for item_id, text in items:
            words = hashes.of(_WORD.findall((text or "").lower()))
            if len(words) < min_tile:
                continue
            windows.append(shingles(words, min_tile))
            owners.append(np.full(len(windows[-1]), len(self.ids), np.int32))
            starts.append(np.arange(len(windows[-1]), dtype=np.int32))
            self.ids.append(item_id)
            self.lengths.append(len(words))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        order = np.argsort(join(windows, np.uint64), kind="stable")
        self.windows, self.owners, self.starts = (
            join(p, k)[order] for p, k in ((windows, np.uint64), (owners, np.int32), (starts, np.int32))
        )

    def leaks(self, text: str | None, hashes: WordHashes, min_coverage: float = MIN_COVERAGE) -> list[tuple]:
        """``(item id, coverage, [(first word, words)])`` of every item that ``text`` covers enough."""
        words = hashes.of(_WORD.findall(text.lower())) if text else ()
        if len(words) < self.min_tile or not len(self.windows):
            return []
        found = shingles(words, self.min_tile)
        first = np.searchsorted(self.windows, found, "left")
        hits = np.flatnonzero(self.windows[np.minimum(first, len(self.windows) - 1)] == found)
        if not len(hits):
            return []
        counts = np.searchsorted(self.windows, found[hits], "right") - first[hits]
        text_at = np.repeat(hits, counts)
        entry = np.repeat(first[hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners, item_at = self.owners[entry], self.starts[entry]
        out = []
        for owner in np.unique(owners):
            mine, length = owners == owner, self.lengths[owner]
            if self.min_tile * len(np.unique(item_at[mine])) < min_coverage * length:
                continue
            tiles = greedy_tiles(item_at[mine], text_at[mine], self.min_tile)
            coverage = sum(n for _, _, n in tiles) / length
            if coverage >= min_coverage:
                out.append((self.ids[owner], coverage, sorted((t, n) for _, t, n in tiles)))
        return out


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str = "leaks",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``output``: the benchmark items each text leaks, with coverage and tiles (first word, words).

    Texts without a leak, and NULL texts, get an empty array.  Benchmark items
    are sent out in blocks of bounded size, every block against all documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    kind = f"array<struct<item_id:{items.schema['id'].dataType.simpleString()},coverage:double,tiles:array<array<int>>>>"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(BenchmarkIndex([tuple(row) for row in rows]))
        found.append(F.pandas_udf(_leaks_of(shared, min_coverage), kind)(F.col(text_col)))
    return documents.withColumn(output, F.concat(*found))


def _leaks_of(shared: Broadcast, min_coverage: float):
    def leaks(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        found = (shared.value.leaks(text, hashes, min_coverage) for text in texts)
        return pd.Series(
            [[{"item_id": i, "coverage": c, "tiles": [list(map(int, t)) for t in tiles]} for i, c, tiles in leaks] for leaks in found]
        )

    return leaks
