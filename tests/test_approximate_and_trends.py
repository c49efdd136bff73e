"""Queries whose output is approximate or fitted, checked against exact or independent results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscore.operators.smoothing import smooth
from lexiscore.plans import equivalent_sql as q
from lexiscore.plans import jobs
from tests.frames import duckdb_frame


def _rank_ok(sorted_values, value, p) -> bool:
    """``value`` occurs with a 1-based rank within 1% of m of ceil(p * m)."""
    m = len(sorted_values)
    target = math.ceil(p * m)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= 0.01 * m for r in ranks)


def test_approx_column_summary_within_rank_bound(spark, sf001):
    got = {r.column: r for r in jobs.approx_column_summary(spark, sf001).collect()}
    exact = {r.column: r for r in jobs.column_summary(spark, sf001).collect()}
    prepared = duckdb_frame(sf001, q.PREPARED_REVIEWS_SQL)
    for column in ("id", "rating", "label"):
        values = sorted(v for v in prepared[column].dropna().tolist())
        row = got[column]
        for p, value in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert _rank_ok(values, value, p), (column, p, value)
        assert (row.min, row.max, row.n_rows, row.n_missing) == (
            exact[column].min, exact[column].max, exact[column].n_rows, exact[column].n_missing
        )
        assert row.mean == pytest.approx(exact[column].mean)
        assert row.min <= row.q1 <= row.median <= row.q3 <= row.max
    assert got["review"].q1 is None and got["review"].data_type == "STRING"


def test_approx_length_quantiles_within_rank_bound(spark, sf001):
    counts = duckdb_frame(sf001, q.REVIEW_WORD_COUNTS_SQL)
    got = jobs.approx_length_quantiles(spark, sf001).collect()
    assert got
    for row in got:
        group = counts[counts["rating"].isna()] if row.rating is None else counts[counts["rating"] == row.rating]
        values = sorted(group["word_count"].dropna().astype(int).tolist())
        assert row.n_reviews == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)
        assert row.p50 <= row.p90


def _weights(xs, x0, span=0.75):
    """Linear weights l(x0) of the local quadratic fit, or None where it is undefined."""
    n = len(xs)
    q = int(math.floor(span * n))
    if q < 1:
        return None
    d = np.abs(xs - x0)
    h = np.sort(d)[q - 1]
    if h <= 0:
        return None
    w = np.clip(1 - (d / h) ** 3, 0, None) ** 3
    if (w > 0).sum() < 3:
        return None
    u = xs - x0
    design = np.vstack([np.ones_like(u), u, u * u]).T
    return np.linalg.solve(design.T @ (w[:, None] * design), (design * w[:, None]).T)[0]


def _numpy_fit(xs, ys, x0, span=0.75):
    weights = _weights(xs, x0, span)
    return None if weights is None else float(weights @ ys)


@pytest.mark.parametrize("job,points_sql", [
    (jobs.length_trend, "length"),
    (jobs.count_trend, "count"),
])
def test_trend_fit_matches_numpy(spark, sf001, job, points_sql):
    if points_sql == "length":
        frame = duckdb_frame(sf001, q.MEAN_WORD_COUNT_BY_RATING_SQL)
        frame = frame[(~frame["digits_kept"]) & frame["rating"].notna() & frame["mean_known_word_count"].notna()]
        xs, ys = frame["rating"].astype(float).to_numpy(), frame["mean_known_word_count"].astype(float).to_numpy()
    else:
        frame = duckdb_frame(sf001, q.ORDINAL_CONFUSION_SQL)
        frame = frame[frame["rating"].notna()].groupby("rating")["n_reviews"].sum().reset_index()
        xs, ys = frame["rating"].astype(float).to_numpy(), frame["n_reviews"].astype(float).to_numpy()
    order = np.argsort(xs)
    xs, ys = xs[order], ys[order]
    rows = job(spark, sf001).collect()
    assert len(rows) == 80
    assert rows[0].x == pytest.approx(xs.min()) and rows[-1].x == pytest.approx(xs.max())
    for row in rows:
        want = _numpy_fit(xs, ys, row.x)
        if want is None:
            assert row.fit is None
        else:
            assert row.fit == pytest.approx(want, rel=1e-9, abs=1e-9)
            assert row.lower < row.fit < row.upper


def test_curve_and_band_on_ten_points(spark):
    xs = np.arange(1.0, 11.0)
    ys = np.array([3, 5, 4, 8, 9, 12, 11, 15, 18, 17], dtype=float)
    errors = np.sqrt(ys)
    points = spark.createDataFrame(list(zip(xs.tolist(), ys.tolist(), errors.tolist())), "x double, y double, e double")
    rows = {row.x: row for row in smooth(points, "x", "y", "e", grid=19).collect()}
    assert len(rows) == 19
    assert [round(rows[x].fit, 6) for x in (1.0, 5.5, 10.0)] == [3.272379, 10.342142, 17.735118]
    for x, row in rows.items():
        half = 1.959963984540054 * math.sqrt(float(np.sum((_weights(xs, x) * errors) ** 2)))
        assert row.upper - row.fit == pytest.approx(half, rel=1e-9)
        assert row.fit - row.lower == pytest.approx(half, rel=1e-9)


def test_curve_through_many_points(spark):
    """A parabola is fitted exactly, however many points lie on it."""
    points = spark.range(12_000).select(F.col("id").alias("x"), (F.col("id") * F.col("id") / 1e6).alias("y"), F.lit(1.0).alias("e"))
    for row in smooth(points, "x", "y", "e", grid=5).collect():
        assert row.fit == pytest.approx(row.x**2 / 1e6, rel=1e-6, abs=1e-6)
        assert row.lower < row.fit < row.upper
