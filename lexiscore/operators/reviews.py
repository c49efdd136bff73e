"""Review-record operators: numbering in file order, current versions and file audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.recode import binary_label
from lexiscore.operators.ids import with_dense_ids

CRAWL_COLUMNS = ("review_id", "hotel_id", "review", "rating", "crawled_at", "crawl_file", "line_no")
VERSION_ORDER = ("crawled_at", "crawl_file", "line_no")


def prepare_reviews(crawl: DataFrame, rebalance: bool = True) -> DataFrame:
    """Number landed records 1..n in file order and add the binary label.

    The order is ``crawl_file`` (binary string order) then ``line_no``; a record
    delivered twice keeps both rows, with consecutive ids.  The numbered rows
    are written once to the shared checkpoint folder, so later stages and
    retried tasks see the same ids.
    """
    numbered = with_dense_ids(crawl.select(*CRAWL_COLUMNS), ["crawl_file", "line_no"], rebalance=rebalance)
    return numbered.withColumn("label", binary_label(F.col("rating")))


def row_key() -> Column:
    """A key unique to each row of a Parquet scan: its file (as a 64-bit hash of the path) and row in the file.

    It names the same landed record in every scan, whatever columns each reads
    and however Spark splits the files.
    """
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def record_numbers(crawl: DataFrame) -> DataFrame:
    """``(record, id)``: each landed record's row key and its number in file order.

    Only the narrow key columns are range-partitioned, sorted and written;
    the review text is never moved.  Join the result to per-record results
    computed from the same scan (keyed by ``row_key()``) to label them with
    ids.  ``crawl`` must be a plain scan of the landed files.
    """
    keys = crawl.select(row_key().alias("record"), "crawl_file", "line_no")
    return with_dense_ids(keys, ["crawl_file", "line_no"], rebalance=False).select("record", "id")


def newest_per_key(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``version`` tuple, all columns kept.

    A ``max`` over a struct led by the version columns is a map-side
    combinable aggregate, so a key with very many rows never lands in one
    task whole.  Rows equal in key and version must be equal (copies).
    """
    rest = [c for c in rows.columns if c != key and c not in version]
    picked = rows.groupBy(key).agg(F.max(F.struct(*version, *rest)).alias("_lx_v"))
    return picked.select(key, *[F.col(f"_lx_v.{c}").alias(c) for c in rows.columns if c != key])


def latest_versions(crawl: DataFrame, key: str = "review_id") -> DataFrame:
    """The current version of every review: the row with the greatest (crawled_at, crawl_file, line_no)."""
    return newest_per_key(crawl, key, VERSION_ORDER)


def crawl_file_audit(crawl: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct records, repeated deliveries, distinct reviews, capture range."""
    return (
        crawl.groupBy("crawl_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("line_no").alias("n_records"),
            F.count_distinct("review_id").alias("n_reviews"),
            F.min("crawled_at").alias("first_crawled_at"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
        .select(
            "crawl_file",
            "n_rows",
            "n_records",
            (F.col("n_rows") - F.col("n_records")).alias("n_repeated"),
            "n_reviews",
            "first_crawled_at",
            "last_crawled_at",
        )
    )
