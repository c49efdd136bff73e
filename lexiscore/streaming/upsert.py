"""A stored current-review table kept up to date file by file.

Landed crawl files are merged into the store in any order, possibly more than
once and in batches of any size.  The store is merge-on-read:

* ``changes/batch=<b>`` holds the rows of one applied batch of files, where
  ``b`` is derived from the set of file names, so re-applying the same files
  finds the completed batch and adds no copies;
* ``applied/batch=<b>`` records which files that batch contained and is
  written after the rows, so a stop between the two steps only means the
  files are applied again, which changes nothing;
* the current table takes, per review, the row that is newest by
  (crawled_at, crawl_file, line_no) over all changes - a combinable
  aggregate, so no review is ever gathered into one task whole;
* ``compact`` writes a snapshot so reads stop growing with the number of
  applied batches (see ``streaming.versioned``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscore.operators.reviews import CRAWL_COLUMNS, VERSION_ORDER
from lexiscore.sources.tables import REVIEW_CRAWL_SCHEMA
from lexiscore.streaming.versioned import VersionedTable, read_complete_batches, write_batch_once


APPLIED_SCHEMA = T.StructType([T.StructField("crawl_file", T.StringType())])


class CurrentReviewStore:
    """Current version of every review, maintained under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, self.root, "review_id", VERSION_ORDER, REVIEW_CRAWL_SCHEMA)

    # -- reading -----------------------------------------------------------

    def applied_files(self) -> DataFrame:
        """Names of the crawl files merged so far."""
        applied = read_complete_batches(self.spark, f"{self.root}/applied", APPLIED_SCHEMA)
        return applied.select("crawl_file").distinct()

    def current(self) -> DataFrame:
        """The current review table: one row per review_id, newest version."""
        return self.table.current().select(*CRAWL_COLUMNS)

    def compact(self) -> None:
        """Snapshot the current table so later reads skip the batches it covers."""
        self.table.compact()

    # -- writing -----------------------------------------------------------

    def apply(self, landed: DataFrame) -> None:
        """Merge landed rows, given as whole crawl files, into the store."""
        pending = self.pending(landed)
        if pending is None:
            return
        rows, files, name = pending
        self.write_changes(rows, name)
        self.record_applied(files, name)

    def pending(self, landed: DataFrame) -> tuple[DataFrame, DataFrame, str] | None:
        """Rows of files not applied yet, their file names and the batch name; None if nothing is new."""
        fresh = landed.select(*CRAWL_COLUMNS).join(self.applied_files(), "crawl_file", "left_anti")
        files = fresh.select("crawl_file").distinct()
        # The batch name is a hash of the file set: applying the same files again reuses it.
        batch = files.agg(F.bit_xor(F.xxhash64("crawl_file")).alias("h"), F.count(F.lit(1)).alias("n")).first()
        if batch is None or not batch["n"]:
            return None
        return fresh, files, f"{batch['h'] & 0xFFFFFFFFFFFFFFFF:016x}-{batch['n']}"

    def write_changes(self, rows: DataFrame, name: str) -> None:
        self.table.write_batch(rows, name)

    def record_applied(self, files: DataFrame, name: str) -> None:
        write_batch_once(files, f"{self.root}/applied", name)
