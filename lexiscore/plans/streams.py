"""Streaming and incremental jobs over the landed review files.

Each function streams ``<folder>/review_crawl.parquet`` (one file or a folder
of part files) to completion with an ``availableNow`` trigger,
keeping its sink and checkpoint in a fresh folder below the session's
``spark.checkpoint.dir``, and returns the resulting table.  Pointed at a
landing folder with a processing-time trigger the same code runs
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.session import scratch_path
from lexiscore.sources.tables import ReviewTables
from lexiscore.streaming import scoring as stream_scoring
from lexiscore.streaming.landing import landed_records
from lexiscore.streaming.upsert import CurrentReviewStore


def _crawl_path(folder: str) -> str:
    """The landed table as a glob: a stream takes a plain path for a folder, and the table may be one file."""
    return f"{folder.rstrip('/')}/{{review_crawl.parquet}}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only polarity scores of every landed record."""
    tables = ReviewTables.from_folder(spark, folder)
    work = scratch_path(spark, "stream-score-rows")
    stream = landed_records(spark, _crawl_path(folder))
    _run(stream_scoring.start_row_scoring(stream, tables, f"{work}/rows", f"{work}/checkpoint"))
    return stream_scoring.read_scored_rows(spark, f"{work}/rows")


def daily_accuracy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture day, agreement of polarity predictions with labels, kept as records land."""
    tables = ReviewTables.from_folder(spark, folder)
    work = scratch_path(spark, "daily-accuracy")
    stream = landed_records(spark, _crawl_path(folder))
    _run(stream_scoring.start_daily_accuracy(stream, tables, f"{work}/partials", f"{work}/checkpoint"))
    return stream_scoring.read_daily_accuracy(spark, f"{work}/partials")


def incremental_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The scored current-review table, maintained from the record stream."""
    tables = ReviewTables.from_folder(spark, folder)
    work = scratch_path(spark, "incremental-scoring")
    stream = landed_records(spark, _crawl_path(folder))
    _run(stream_scoring.start_current_scoring(stream, tables, f"{work}/versions", f"{work}/checkpoint"))
    return stream_scoring.read_current_scores(spark, f"{work}/versions")


UPSERT_BATCHES = 4


def upsert_current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed files into a current-review store in several batches of whole files.

    The files are split into batches by a hash of their name and applied out
    of order, one batch twice, which leaves the store unchanged.
    """
    crawl = ReviewTables.from_folder(spark, folder).crawl
    store = CurrentReviewStore(spark, scratch_path(spark, "current-reviews"))
    batch_of_file = F.pmod(F.xxhash64("crawl_file"), F.lit(UPSERT_BATCHES))
    for batch in [2, 0, 3, 1, 0]:
        store.apply(crawl.where(batch_of_file == batch))
    return store.current()
