"""Landed review records read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscore.sources.tables import REVIEW_CRAWL_SCHEMA


def landed_records(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (optionally only names matching ``file_glob``).

    ``folder`` may also be a single file.  A file counts whenever it lands,
    however old its modification time is.
    """
    reader = spark.readStream.schema(REVIEW_CRAWL_SCHEMA).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
