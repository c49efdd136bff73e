"""Local quadratic regression (LOESS-style) with a confidence band.

At a grid point x0 with n points, q = floor(span * n) and h is the distance to
the q-th nearest point.  Point j gets the tricube weight
``max(0, 1 - (|x_j - x0| / h)^3)^3`` and the fit is the intercept of the
weighted least-squares quadratic in ``u = x - x0``, i.e. ``sum_j l_j(x0) * y_j``
with linear weights ``l(x0)``.  Fewer than three positively weighted points
give NULL.

Points are aggregates (a mean length, a count) that carry their own standard
error, and the band is ``fit -/+ z * sqrt(sum_j l_j(x0)^2 * error_j^2)``: the
sampling error of the points carried through the fit.  It also exists where the
curve passes through every point.

Fit and band need only sums over the points, so any number of points is summed
in parallel; the q nearest points of x0 are neighbours in x order, which gives h
without sorting per grid point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.operators.ids import with_dense_ids
from lexiscore.session import materialize

# Two-sided 97.5% standard normal quantile, for the default 95% band.
Z_975 = 1.959963984540054


def smooth(points: DataFrame, x: str, y: str, error: str, span: float = 0.75, grid: int = 80, z: float = Z_975) -> DataFrame:
    """Fitted curve and band on ``grid`` evenly spaced x values: ``x, fit, lower, upper``.

    Points with a NULL x or y are skipped; a NULL ``error`` counts as none.  An
    empty table gives no rows.
    """
    known = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), F.coalesce(F.col(error).cast("double"), F.lit(0.0)).alias("error")
    )
    ranked = materialize(with_dense_ids(known, ["x"], "rank", rebalance=False), "smoothing-points")
    n, low, high = ranked.agg(F.count("x"), F.min("x"), F.max("x")).first()
    nearest = int(span * n)
    at = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("g")
    x0 = F.lit(low) + (F.lit(high) - F.lit(low)) * F.col("g") / max(grid - 1, 1)

    # The q nearest points are a window of q neighbours: the one whose farther end is closest.
    ends = ranked.select((F.col("rank") - (nearest - 1)).alias("rank"), F.col("x").alias("last"))
    windows = ranked.select("rank", F.col("x").alias("first")).join(ends, "rank")
    reach = windows.select("first", "last", at).groupBy("g").agg(F.min(F.greatest(x0 - F.col("first"), F.col("last") - x0)).alias("h"))

    # One row per grid point.
    u = F.col("x") - x0
    w = F.when(F.col("h") > 0, F.pow(F.greatest(F.lit(0.0), 1 - F.pow(F.abs(u) / F.col("h"), 3)), 3)).otherwise(0.0)
    weighted = ranked.select("x", "y", "error", at).join(F.broadcast(reach), "g", "left").select("g", "y", "error", u.alias("u"), w.alias("w"))
    sums = weighted.groupBy("g").agg(
        F.count_if(F.col("w") > 0).alias("weighted"),
        *[F.sum(F.col("w") * F.pow("u", F.lit(k))).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.pow("u", F.lit(k)) * F.col("y")).alias(f"t{k}") for k in range(3)],
        *[F.sum(F.pow(F.col("w") * F.col("error"), F.lit(2)) * F.pow("u", F.lit(k))).alias(f"v{k}") for k in range(5)],
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    # First row of the inverse normal matrix: l_j = w_j * (a0 + a1 u_j + a2 u_j^2).
    minors = s2 * s4 - s3 * s3, s2 * s3 - s1 * s4, s1 * s3 - s2 * s2
    determinant = s0 * minors[0] + s1 * minors[1] + s2 * minors[2]
    enough = (F.col("weighted") >= 3) & (determinant != 0)
    a0, a1, a2 = (F.when(enough, F.try_divide(minor, determinant)) for minor in minors)
    v0, v1, v2, v3, v4 = (F.col(f"v{k}") for k in range(5))
    variance = a0 * a0 * v0 + 2 * a0 * a1 * v1 + (a1 * a1 + 2 * a0 * a2) * v2 + 2 * a1 * a2 * v3 + a2 * a2 * v4
    half = F.lit(z) * F.sqrt(F.greatest(variance, F.lit(0.0)))
    fitted = sums.select(x0.alias("x"), (a0 * F.col("t0") + a1 * F.col("t1") + a2 * F.col("t2")).alias("fit"), half.alias("half"))
    curve = fitted.select("x", "fit", (F.col("fit") - F.col("half")).alias("lower"), (F.col("fit") + F.col("half")).alias("upper"))
    return curve.repartition(1).sortWithinPartitions("x")
