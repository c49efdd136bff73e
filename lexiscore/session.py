"""Session-level helpers shared by the operators.

* The shared scratch folder is the one the session names in
  ``spark.checkpoint.dir``; the library never invents a machine-local folder.
* Broadcasting is only done behind an explicit row-count check.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is shipped to every executor.  Word
# lists and stop lists are a few thousand rows; anything past this bound is
# joined with a shuffle instead, and AQE's skew handling splits hot words.
BROADCAST_MAX_ROWS = 500_000

# Upper bound for partition counts derived from size estimates.
MAX_PARTITIONS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, taken from the session.

    A local-mode session without one gets a fresh temporary folder (there is
    only one machine); on a cluster the setting is required.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lexiscore-"))
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "lexiscore needs a shared scratch folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/lexiscore/{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast for a dimension table when its measured row count is small.

    The row count is measured, not estimated; above the bound the table is
    returned without a hint so Spark plans a shuffle join.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a file scan that has fewer splits than the cluster has cores.

    Small inputs (one file, one row group) otherwise tokenize on a single
    core.  Inputs that already have enough splits are returned unchanged, so
    no shuffle is added at scale.  Apply it to plain scans only: counting the
    partitions of a plan with a shuffle would run that shuffle an extra time.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(parallelism) if splits < parallelism else df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for small aggregates that several later steps read: the expensive
    plan below them runs once, and the stored copy survives executor loss.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def target_partitions(df: DataFrame, part_bytes: int | None = None) -> int:
    """Partitions for an explicit repartition of ``df``: enough to keep each near ``part_bytes``, or the advisory size.

    The size is Catalyst's estimate for the plan, capped by the summed sizes
    of the plan's leaf relations (file sizes for scans), because without
    cost-based statistics a join is estimated as the product of its inputs.
    It is divided by ``part_bytes`` or ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, and
    the result is never below ``spark.sql.shuffle.partitions``.  Plans with a
    leaf of unknown size (local data, RDDs) use the shuffle setting as is.
    """
    spark = df.sparkSession
    try:
        floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        floor = 200
    target = part_bytes or parse_bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    unknown = parse_bytes(spark.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        estimate = int(str(plan.stats().sizeInBytes()))
        leaves = plan.collectLeaves()
        leaf_sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    except Exception:
        return floor
    if not leaf_sizes or max(leaf_sizes) >= unknown:
        return floor
    size = min(estimate, sum(leaf_sizes))
    return max(floor, min(size // max(target, 1) + 1, MAX_PARTITIONS))


def parse_bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    value = text.strip().lower()
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix) and value[: -len(suffix)].strip().isdigit():
            return int(value[: -len(suffix)]) * units[suffix]
    return int(value)
