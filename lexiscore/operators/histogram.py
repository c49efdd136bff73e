"""Fixed-count histograms with the bin layout of a default 30-bin chart.

Per group, over its non-NULL values: width ``w = (max - min) / (bins - 1)``
(0.1 when all values are equal); bin ``k`` covers ``(k*w - w/2, k*w + w/2]``
with centre ``k*w``; a value on the lowest edge belongs to the lowest bin, and a
value within ``1e-8 * w`` of an edge counts as on it.  Every bin between the
lowest and highest occupied one is returned, empty bins with 0.

The values are first counted per distinct value - a combinable aggregate
whose size is bounded by the number of distinct values, not of rows - and
that small table is stored once; the bounds and the bin counts are both
computed from it, so the (expensive) input plan runs a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.session import broadcast_if_small, materialize

EDGE_TOLERANCE = 1e-8
_ALL = "_lx_group"


def histogram(df: DataFrame, value_col: str, groups: Sequence[str] = (), bins: int = 30) -> DataFrame:
    """Counts of ``value_col`` per bin (and per ``groups``): ``groups``, bin, center, n_reviews."""
    keys = list(groups) or [_ALL]
    values = df.where(F.col(value_col).isNotNull()).select(
        *(groups or [F.lit(0).alias(_ALL)]), F.col(value_col).cast("double").alias("_lx_x")
    )
    per_value = materialize(values.groupBy(*keys, "_lx_x").agg(F.count(F.lit(1)).alias("_lx_c")), "histogram-values")
    stats = per_value.groupBy(*keys).agg(F.min("_lx_x").alias("_lx_min"), F.max("_lx_x").alias("_lx_max"))
    width = F.when(F.col("_lx_max") == F.col("_lx_min"), F.lit(0.1)).otherwise(
        (F.col("_lx_max") - F.col("_lx_min")) / F.lit(float(bins - 1))
    )
    bounds = stats.withColumn("_lx_w", width)
    low = F.floor(F.col("_lx_min") / F.col("_lx_w") - 0.5 + EDGE_TOLERANCE) + 1
    high = F.ceil(F.col("_lx_max") / F.col("_lx_w") - 0.5 - EDGE_TOLERANCE)
    bounds = broadcast_if_small(
        bounds.select(*keys, "_lx_w", low.cast("int").alias("_lx_klo"), F.greatest(high, low).cast("int").alias("_lx_khi"))
    )
    bin_of = F.greatest(F.ceil(F.col("_lx_x") / F.col("_lx_w") - 0.5 - EDGE_TOLERANCE), F.col("_lx_klo")).cast("int")
    counts = (
        per_value.join(bounds, keys)
        .select(*keys, bin_of.alias("bin"), "_lx_c")
        .groupBy(*keys, "bin")
        .agg(F.sum("_lx_c").alias("_lx_n"))
    )
    grid = bounds.select(*keys, "_lx_w", F.explode(F.sequence("_lx_klo", "_lx_khi")).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *groups,
        "bin",
        (F.col("bin") * F.col("_lx_w")).alias("center"),
        F.coalesce(F.col("_lx_n"), F.lit(0)).cast("long").alias("n_reviews"),
    )
