"""Histogram bins, exact quartiles, smoothing, dense ids and running totals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscore.operators.histogram import histogram
from lexiscore.operators.ids import with_dense_ids, with_running_totals
from lexiscore.operators.profiling import column_summary
from lexiscore.operators.quantiles import exact_quantiles
from lexiscore.operators.reviews import latest_versions
from lexiscore.operators.smoothing import smooth


def _bins(df):
    return {r.bin: r.n_reviews for r in df.collect()}


def test_histogram_bin_edges(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.25, 0.5, 0.75, 1.0)], "x double")
    bins = _bins(histogram(df, "x"))
    assert sorted(b for b, n in bins.items() if n) == [0, 7, 14, 22, 29]
    assert sorted(bins) == list(range(0, 30)) and sum(bins.values()) == 5


def test_histogram_lowest_edge_and_groups(spark):
    rows = [("a", -1.0), ("a", 0.0), ("a", 1.0), ("b", 2.0), ("b", 2.0), ("b", None)]
    out = histogram(spark.createDataFrame(rows, "g string, x double"), "x", ["g"]).collect()
    a = {r.bin: r.n_reviews for r in out if r.g == "a"}
    assert {b: n for b, n in a.items() if n} == {-14: 1, 0: 1, 14: 1}
    assert sorted(a) == list(range(-14, 15))
    b = [(r.bin, r.center, r.n_reviews) for r in out if r.g == "b"]
    assert b == [(20, pytest.approx(2.0), 2)]


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v int")
    got = {r.p: r.value for r in exact_quantiles(df, ["v"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


# A public sample dataset: stopping distances of cars by speed.
SPEED = [4, 4, 7, 7, 8, 9, 10, 10, 10, 11, 11, 12, 12, 12, 12, 13, 13, 13, 13, 14, 14, 14, 14, 15, 15,
         15, 16, 16, 17, 17, 17, 18, 18, 18, 18, 19, 19, 19, 20, 20, 20, 20, 20, 22, 23, 24, 24, 24, 24, 25]
DIST = [2, 10, 4, 22, 16, 10, 18, 26, 34, 17, 28, 14, 20, 24, 28, 26, 34, 34, 46, 26, 36, 60, 80, 20, 26,
        54, 32, 40, 32, 40, 50, 42, 56, 76, 84, 36, 46, 68, 32, 48, 52, 56, 64, 66, 54, 70, 92, 93, 120, 85]


def test_column_summary_matches_published_summary(spark):
    df = spark.createDataFrame(list(zip(SPEED, DIST)), "speed int, dist int").repartition(4)
    got = {r.column: r for r in column_summary(df, ["speed", "dist"]).collect()}
    speed, dist = got["speed"], got["dist"]
    assert (speed.min, speed.q1, speed.median, speed.mean, speed.q3, speed.max) == (4, 12, 15, 15.4, 19, 25)
    assert (dist.min, dist.q1, dist.median, dist.q3, dist.max) == (2, 26, 36, 56, 120)
    assert dist.mean == pytest.approx(42.98)
    assert speed.data_type == "INT" and speed.n_missing == 0 and speed.n_rows == 50


def test_column_summary_matches_numpy_on_many_values(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(-500, 500, size=4000)
    df = spark.createDataFrame([(int(v),) for v in values], "v int").repartition(6)
    row = column_summary(df, ["v"]).first()
    want = np.quantile(values, [0.25, 0.5, 0.75])  # linear interpolation between order statistics
    assert [row.q1, row.median, row.q3] == pytest.approx(list(want))


@pytest.mark.parametrize("bins", [2, 7, 1024])
def test_quantiles_are_exact_for_any_number_of_bins(spark, monkeypatch, bins):
    monkeypatch.setattr("lexiscore.operators.quantiles.BINS", bins)
    draw = np.random.default_rng(bins)
    columns = {
        "spread": draw.normal(size=501) * 10.0 ** draw.integers(-5, 5, 501), "few": draw.integers(0, 3, 501).astype(float),
        "huge": draw.choice([-1.7e308, 0.0, 1.7e308], 501), "one": np.full(501, 0.1),
    }
    df = spark.createDataFrame(list(zip(*(map(float, v) for v in columns.values()))), ", ".join(f"{c} double" for c in columns))
    df = df.withColumn("none", F.lit(None).cast("double")).unionByName(spark.sql("SELECT double('NaN') AS spread, double('inf') AS few"), allowMissingColumns=True)
    got = {(r.column, r.p): r.value for r in exact_quantiles(df, df.columns, [0.0, 0.25, 0.5, 1.0]).collect()}
    want = {(c, p): np.quantile(v, p) for c, v in columns.items() for p in (0.0, 0.25, 0.5, 1.0)}
    assert got == pytest.approx(want)


def test_approximate_summary_stays_within_rank_bound(spark):
    values = list(range(1, 2001))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    row = column_summary(df, ["v"], approximate=True).first()
    for p, got in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
        assert abs(got - np.ceil(p * len(values))) <= 0.01 * len(values)


def test_smooth_matches_local_quadratic_fit(spark):
    y = [3, 5, 4, 8, 9, 12, 11, 15, 18, 17]
    points = spark.createDataFrame([(float(i + 1), float(v), 0.5) for i, v in enumerate(y)], "x double, y double, error double")
    out = {round(r.x, 6): r for r in smooth(points, "x", "y", "error", grid=19).collect()}
    assert out[1.0].fit == pytest.approx(3.272379, abs=1e-6)
    assert out[5.5].fit == pytest.approx(10.342142, abs=1e-6)
    assert out[10.0].fit == pytest.approx(17.735118, abs=1e-6)
    for r in out.values():
        assert r.lower < r.fit < r.upper


def test_smooth_default_grid_has_80_points(spark):
    points = spark.createDataFrame([(float(i), float(i * i), 0.5) for i in range(6)], "x double, y double, error double")
    rows = smooth(points, "x", "y", "error").collect()
    assert len(rows) == 80 and rows[0].x == 0.0 and rows[-1].x == pytest.approx(5.0)


def test_dense_ids_follow_file_order_over_many_partitions(spark):
    rows = [(f"f{f:03d}", line, f"text {f}-{line}") for f in range(40) for line in range(1, 26)]
    rows += rows[:30]  # repeated deliveries
    df = spark.createDataFrame(rows, "crawl_file string, line_no long, review string").repartition(7)
    out = with_dense_ids(df, ["crawl_file", "line_no"]).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(rows) + 1))
    ordered = [(r.crawl_file, r.line_no) for r in sorted(out, key=lambda r: r.id)]
    assert ordered == sorted(ordered)


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(3)
    keys = rng.permutation(3000)
    weights = rng.integers(0, 9, size=3000)
    df = spark.createDataFrame([(int(k), int(w)) for k, w in zip(keys, weights)], "k long, w long").repartition(5)
    got = {r.k: r.cum_w for r in with_running_totals(df, ["k"], ["w"]).collect()}
    order = np.argsort(keys)
    want = dict(zip(keys[order].tolist(), np.cumsum(weights[order]).tolist()))
    assert got == want


def test_latest_versions_picks_newest(spark):
    rows = [
        (1, "a", "2025-01-01 00:00:00", "f1", 1),
        (1, "b", "2025-02-01 00:00:00", "f2", 5),
        (1, "c", "2025-02-01 00:00:00", "f3", 1),
        (2, "d", "2025-03-01 00:00:00", "f9", 2),
        (2, "d", "2025-03-01 00:00:00", "f9", 2),
    ]
    df = spark.createDataFrame(rows, "review_id long, review string, t string, crawl_file string, line_no long")
    df = df.withColumn("crawled_at", F.to_timestamp("t")).drop("t")
    got = {r.review_id: r.review for r in latest_versions(df).collect()}
    assert got == {1: "c", 2: "d"}


@pytest.mark.parametrize("files", [1, 3, 11])
def test_numbering_ignores_how_input_is_split(spark, sf001, files):
    import tempfile

    from lexiscore.operators.reviews import prepare_reviews
    from lexiscore.sources.tables import ReviewTables

    crawl = ReviewTables.from_folder(spark, sf001).crawl
    folder = tempfile.mkdtemp(prefix="lexiscore-split-")
    crawl.orderBy(F.rand(files)).repartition(files).write.mode("overwrite").parquet(folder)
    resplit = spark.read.schema(crawl.schema).parquet(folder)
    cols = ["id", "crawl_file", "line_no", "review_id", "review", "rating", "label"]
    want = sorted(tuple(r) for r in prepare_reviews(crawl).select(*cols).collect())
    got = sorted(tuple(r) for r in prepare_reviews(resplit).select(*cols).collect())
    assert got == want


def test_numbering_splits_a_hot_group_of_copies(spark):
    from lexiscore.operators.ids import _write_ranked, with_dense_ids

    hot = [("f-hot", 7, "same text")] * 6000
    rest = [(f"f{i:04d}", i, f"text {i}") for i in range(2000)]
    df = spark.createDataFrame(hot + rest, "crawl_file string, line_no long, review string").repartition(8)
    stored = _write_ranked(df, ["crawl_file", "line_no"], "skew-test")
    parts = stored.where(F.col("crawl_file") == "f-hot").select("_lx_part").distinct().count()
    assert parts >= 2
    ids = sorted(r.id for r in with_dense_ids(df, ["crawl_file", "line_no"]).select("id").collect())
    assert ids == list(range(1, 8001))
