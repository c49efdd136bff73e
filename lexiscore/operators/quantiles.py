"""Exact interpolated quantiles by selection: counting values in ranges that narrow.

For sorted values x_1..x_m and h = 1 + (m - 1) p, the quantile is
``x_j + (h - j)(x_{j+1} - x_j)`` with j = floor(h).  To find the value at a
rank, the range of all values is cut into equal bins and the values in each are
counted; the rank lies in one bin, whose own smallest and largest value are the
next range.  When both are equal, that is the value.  Every pass is one aggregate
of at most ``BINS`` rows per range, so no column is ever sorted or gathered; a
billion evenly spread values take four passes, a few distinct ones a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``column, p, value`` for each numeric column with a value and each probability.

    NULL, NaN and infinite values don't count.
    """
    finite = {c: F.when(F.abs(F.col(c).cast("double")) < math.inf, F.col(c).cast("double")) for c in columns}
    values = df.select(*[value.alias(c) for c, value in finite.items()])
    ends = values.agg(*[f(c).alias(f"{f.__name__} {c}") for c in columns for f in (F.count, F.min, F.max)]).first()

    places = {(c, p): 1 + (ends[f"count {c}"] - 1) * p for c in columns for p in probs if ends[f"count {c}"]}
    ranks = {(c, rank) for (c, _), h in places.items() for rank in (math.floor(h), math.ceil(h))}
    found: dict[tuple[str, int], float] = {}
    # Column, smallest and largest value, and number of smaller values -> the ranks wanted there.
    ranges = {(c, ends[f"min {c}"], ends[f"max {c}"], 0): sorted(r for name, r in ranks if name == c) for c, _ in places}
    while ranges:
        wanted, ranges = ranges, {}
        bins = _count_bins(values, list(wanted))
        for number, ((column, _, _, below), inside) in enumerate(wanted.items()):
            for _, count, low, high in bins[number]:
                here = [rank for rank in inside if below < rank <= below + count]
                if low == high:
                    found |= {(column, rank): low for rank in here}
                elif here:
                    ranges[column, low, high, below] = here
                below += count

    def between(column: str, h: float) -> float:
        low, high = found[column, math.floor(h)], found[column, math.ceil(h)]
        return low + (h - math.floor(h)) * (high - low)

    rows = [(c, float(p), between(c, h)) for (c, p), h in places.items()]
    return df.sparkSession.createDataFrame(rows, "column string, p double, value double")


def _count_bins(values: DataFrame, ranges: Sequence[tuple[str, float, float, int]]) -> list[list[tuple[int, int, float, float]]]:
    """Per range, its non-empty bins in order: number, count, smallest and largest value."""
    hits = []
    for number, (column, low, high, _) in enumerate(ranges):
        value = F.col(column)
        # Halves, as the width itself may exceed the largest double.
        share = (value / 2 - low / 2) / ((high / 2 - low / 2) or 1.0)
        place = F.least(F.floor(share * BINS), F.lit(BINS - 1)).cast("int")
        hits.append(F.when(value.between(low, high), F.struct(F.lit(number).alias("range"), place.alias("bin"), value.alias("value"))))
    inside = values.select(F.explode(F.array_compact(F.array(*hits))).alias("hit")).select("hit.*")
    counted = inside.groupBy("range", "bin").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    found: list[list] = [[] for _ in ranges]
    for row in sorted(counted.collect()):
        found[row["range"]].append(tuple(row)[1:])
    return found
