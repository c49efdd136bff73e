"""Streaming scorers and the upsert store against the batch jobs."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from lexiscore.operators import reviews
from lexiscore.plans import jobs
from lexiscore.sources.tables import ReviewTables
from lexiscore.streaming import scoring as stream_scoring
from lexiscore.streaming.landing import landed_records
from lexiscore.streaming.upsert import CurrentReviewStore
from tests.frames import spark_rows


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The crawl table split into several landed files, written in shuffled order."""
    folder = tempfile.mkdtemp(prefix="lexiscore-landing-")
    crawl = ReviewTables.from_folder(spark, sf001).crawl
    crawl.repartition(6, F.xxhash64("crawl_file")).write.mode("overwrite").parquet(os.path.join(folder, "files"))
    return os.path.join(folder, "files")


def _run_twice(start, stream_factory, tables, work):
    """Run a stream one file per batch, stop it after its first batch, then resume it."""
    first = start(stream_factory(1), tables, f"{work}/sink", f"{work}/checkpoint", available_now=False)
    deadline = time.time() + 120
    while not any(p.get("numInputRows", 0) > 0 for p in first.recentProgress) and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    assert any(p.get("numInputRows", 0) > 0 for p in first.recentProgress)
    second = start(stream_factory(1), tables, f"{work}/sink", f"{work}/checkpoint", available_now=True)
    second.awaitTermination()
    assert second.exception() is None


def test_row_scoring_stream_equals_batch_with_restart(spark, sf001, landing):
    tables = ReviewTables.from_folder(spark, sf001)
    work = tempfile.mkdtemp(prefix="lexiscore-rows-")

    def stream(n):
        return landed_records(spark, landing, max_files_per_trigger=n)

    _run_twice(stream_scoring.start_row_scoring, stream, tables, work)
    got = stream_scoring.read_scored_rows(spark, f"{work}/sink")
    batch = stream_scoring.score_landed_rows(tables.crawl, stream_scoring.profile_vocabulary(tables, [jobs.BING]))
    cols = list(stream_scoring.ROW_COLUMNS)
    assert spark_rows(got, cols) == spark_rows(batch.select(*cols), cols)


def test_daily_accuracy_stream_equals_batch(spark, sf001, landing):
    tables = ReviewTables.from_folder(spark, sf001)
    work = tempfile.mkdtemp(prefix="lexiscore-daily-")
    query = stream_scoring.start_daily_accuracy(
        landed_records(spark, landing, max_files_per_trigger=2), tables, f"{work}/sink", f"{work}/checkpoint"
    )
    query.awaitTermination()
    got = stream_scoring.read_daily_accuracy(spark, f"{work}/sink")
    rows = stream_scoring.score_landed_rows(tables.crawl, stream_scoring.profile_vocabulary(tables, [jobs.BING]))
    want = stream_scoring.daily_partials(rows).select(
        "day", "n_scored", "hits", "misses", (F.col("hits") / F.col("n_scored")).alias("accuracy")
    )
    cols = ["day", "n_scored", "hits", "misses", "accuracy"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_incremental_scoring_equals_current_scores(spark, sf001, landing):
    tables = ReviewTables.from_folder(spark, sf001)
    work = tempfile.mkdtemp(prefix="lexiscore-current-")

    def stream(n):
        return landed_records(spark, landing, max_files_per_trigger=n)

    _run_twice(stream_scoring.start_current_scoring, stream, tables, work)
    got = stream_scoring.read_current_scores(spark, f"{work}/sink")
    want = jobs.score_current_reviews(spark, sf001)
    cols = list(stream_scoring.CURRENT_COLUMNS)
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_upsert_store_is_order_and_repeat_independent(spark, sf001):
    crawl = ReviewTables.from_folder(spark, sf001).crawl
    batch = F.pmod(F.xxhash64("crawl_file"), F.lit(3))
    want = spark_rows(reviews.latest_versions(crawl), crawl.columns)
    for order in ([0, 1, 2], [2, 2, 0, 1, 0]):
        store = CurrentReviewStore(spark, tempfile.mkdtemp(prefix="lexiscore-store-"))
        for b in order:
            store.apply(crawl.where(batch == b))
        assert spark_rows(store.current(), crawl.columns) == want
        assert store.applied_files().count() == crawl.select("crawl_file").distinct().count()


def test_upsert_store_resumes_after_a_stop_between_writes(spark, sf001):
    crawl = ReviewTables.from_folder(spark, sf001).crawl
    batch = F.pmod(F.xxhash64("crawl_file"), F.lit(2))
    store = CurrentReviewStore(spark, tempfile.mkdtemp(prefix="lexiscore-store-"))
    store.apply(crawl.where(batch == 0))
    rows, files, name = store.pending(crawl.where(batch == 1))
    store.write_changes(rows, name)  # stopped before the files were recorded
    store.apply(crawl.where(batch == 1))
    store.apply(crawl)  # everything again: nothing is new
    assert spark_rows(store.current(), crawl.columns) == spark_rows(reviews.latest_versions(crawl), crawl.columns)
    changes = spark.read.parquet(f"{store.root}/changes")
    assert changes.count() == crawl.count()


def test_compaction_keeps_the_current_table(spark, sf001):
    crawl = ReviewTables.from_folder(spark, sf001).crawl
    batch = F.pmod(F.xxhash64("crawl_file"), F.lit(3))
    store = CurrentReviewStore(spark, tempfile.mkdtemp(prefix="lexiscore-store-"))
    store.apply(crawl.where(batch == 0))
    store.apply(crawl.where(batch == 1))
    store.compact()
    store.apply(crawl.where(batch == 2))
    store.apply(crawl.where(batch == 1))
    want = spark_rows(reviews.latest_versions(crawl), crawl.columns)
    assert spark_rows(store.current(), crawl.columns) == want
    # Reads after the snapshot touch only the batches written after it.
    after = [f for f in store.current().inputFiles() if "/changes/" in f]
    assert after and all("/snapshots/" not in f for f in after)
    assert len({f.split("/changes/")[1].split("/")[0] for f in after}) == 1
    store.compact()
    assert spark_rows(store.current(), crawl.columns) == want
    assert not any("/changes/" in f for f in store.current().inputFiles())


def test_batches_are_written_once_and_partial_attempts_ignored(spark):
    from lexiscore.streaming.versioned import batch_paths, read_complete_batches, write_batch_once

    root = tempfile.mkdtemp(prefix="lexiscore-batches-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    # An attempt that stopped before committing: files but no _SUCCESS marker.
    partial = os.path.join(root, "batch=3", "attempt=00000000000000000001-dead")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as handle:
        handle.write(b"not parquet")
    assert batch_paths(spark, root) == {}
    assert write_batch_once(df, root, "3") is True
    assert write_batch_once(df, root, "3") is False
    assert write_batch_once(df, root, "4") is True
    assert sorted(batch_paths(spark, root)) == ["3", "4"]
    rows = read_complete_batches(spark, root, df.schema).collect()
    assert sorted((r.k, r.v) for r in rows) == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]
