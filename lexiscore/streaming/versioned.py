"""A keyed table kept as a change log plus snapshots (merge on read).

Writers add batches of rows under ``changes/batch=<name>``; a batch already
written completely is skipped when written again, which makes replays
harmless, and an attempt stopped mid-write (no ``_SUCCESS`` marker) is never
read.
Readers get, per key, the row with the greatest version over everything
written so far - a combinable ``max`` over a struct led by the version
columns, so a hot key never sits in one task whole.

``compact`` folds the current rows into ``snapshots/<n>/rows`` and then lists
the batches it covers in ``snapshots/<n>/covered``; that list is written last
and marks the snapshot complete.  Later reads take the newest complete
snapshot plus only the batch folders it does not cover, so read cost follows
the table size rather than the number of batches ever written.  Listing the
batch folders is a driver-side metadata call.
Nothing is deleted; old batches and snapshots can be expired by retention
outside the library.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexiscore.operators.reviews import newest_per_key


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()


def _complete_attempt(fs, Path, batch_folder: str) -> str | None:
    """The first completed write attempt below one batch's folder."""
    if not fs.exists(Path(batch_folder)):
        return None
    attempts = sorted(a.getPath().getName() for a in fs.listStatus(Path(batch_folder)) if a.isDirectory())
    return next((f"{batch_folder}/{a}" for a in attempts if fs.exists(Path(f"{batch_folder}/{a}/_SUCCESS"))), None)


def batch_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Per batch name under ``folder``, the path of one completed write attempt.

    Batches are ``batch=<name>/attempt=<stamp>`` folders; an attempt counts
    once its ``_SUCCESS`` marker exists, so a write stopped midway is never
    read.  Attempts of one batch hold the same rows, so the first complete one
    serves.  This is a driver-side listing of folder names only.
    """
    Path, conf = _hadoop(spark)
    root = Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return {}
    names = sorted(b.getPath().getName() for b in fs.listStatus(root) if b.isDirectory())
    found = {n.removeprefix("batch="): _complete_attempt(fs, Path, f"{folder.rstrip('/')}/{n}") for n in names if n.startswith("batch=")}
    return {name: path for name, path in found.items() if path}


def complete_batches(spark: SparkSession, folder: str) -> list[str]:
    """Names of the batches under ``folder`` with a completed write."""
    return list(batch_paths(spark, folder))


def write_batch_once(df: DataFrame, folder: str, name: str) -> bool:
    """Write ``df`` as batch ``name`` under ``folder`` unless that batch is already complete.

    Replaying a batch (a restarted stream, a re-applied file) finds the
    completed write and skips it; an earlier attempt that stopped midway is
    left in place and a fresh attempt folder is written beside it, so nothing
    is ever deleted.  Returns whether rows were written.
    """
    spark = df.sparkSession
    Path, conf = _hadoop(spark)
    batch_folder = f"{folder.rstrip('/')}/batch={name}"
    if _complete_attempt(Path(folder).getFileSystem(conf), Path, batch_folder):
        return False
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{batch_folder}/attempt={stamp}")
    return True


def read_complete_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of every completed batch under ``folder`` (an empty table when there is none)."""
    paths = list(batch_paths(spark, folder).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, version: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version = tuple(version)
        self.schema = schema

    # -- file-system helpers (driver-side metadata only) ---------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm.org.apache.hadoop.fs.Path

    def _exists(self, relative: str) -> bool:
        fs, path = self._fs()
        return bool(fs.exists(path(f"{self.root}/{relative}")))

    def _next_snapshot_number(self) -> int:
        fs, path = self._fs()
        folder = path(f"{self.root}/snapshots")
        if not fs.exists(folder):
            return 0
        numbers = [int(st.getPath().getName()) for st in fs.listStatus(folder) if st.getPath().getName().isdigit()]
        return max(numbers, default=-1) + 1

    def _snapshots(self) -> list[str]:
        fs, path = self._fs()
        folder = path(f"{self.root}/snapshots")
        if not fs.exists(folder):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
        return [n for n in names if fs.exists(path(f"{self.root}/snapshots/{n}/covered/_SUCCESS"))]

    # -- writing -------------------------------------------------------------

    def write_batch(self, rows: DataFrame, name: str) -> bool:
        """Add the change batch ``name`` unless it was already written completely."""
        return write_batch_once(rows.select(*self.schema.fieldNames()), f"{self.root}/changes", name)

    def compact(self) -> None:
        """Write a snapshot of the current rows covering every complete batch written so far."""
        batches = self._batches()
        snapshots = self._snapshots()
        if not batches:
            return
        # A new number past every snapshot folder, finished or not: nothing is overwritten.
        number = self._next_snapshot_number()
        target = f"{self.root}/snapshots/{number:012d}"
        self._current_from(snapshots, batches).write.parquet(f"{target}/rows")
        self.spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.parquet(
            f"{target}/covered"
        )

    # -- reading -------------------------------------------------------------

    def _batches(self) -> list[str]:
        """Names of the complete change batches (a batch stopped mid-write has no _SUCCESS)."""
        return complete_batches(self.spark, f"{self.root}/changes")

    def _current_from(self, snapshots: list[str], batches: list[str]) -> DataFrame:
        columns = self.schema.fieldNames()
        parts = []
        covered: set[str] = set()
        if snapshots:
            latest = f"{self.root}/snapshots/{snapshots[-1]}"
            parts.append(self.spark.read.schema(self.schema).parquet(f"{latest}/rows").select(*columns))
            covered = {r.batch for r in self.spark.read.parquet(f"{latest}/covered").collect()}
        paths = batch_paths(self.spark, f"{self.root}/changes")
        fresh = [paths[b] for b in batches if b not in covered]
        if fresh:
            parts.append(self.spark.read.schema(self.schema).parquet(*fresh).select(*columns))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return newest_per_key(rows, self.key, self.version)

    def current(self) -> DataFrame:
        """Per key, the newest row over the latest snapshot and the batches after it."""
        return self._current_from(self._snapshots(), self._batches())
