"""Dense, ordered row numbers and running totals without a single-task window.

A global ``row_number() OVER (ORDER BY ...)`` moves every row into one task.
Instead the rows are range-partitioned on the ordering key, sorted inside each
partition and written once to the session's shared checkpoint folder together
with their partition index and position.  Partition sizes (one small row per
partition) give each partition's offset, and ``offset + position`` is the row's
global rank.  Storing the partition index and position as data keeps the ranks
stable when executors are lost and tasks are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.session import scratch_path, spread, target_partitions

_PART = "_lx_part"
_POS = "_lx_pos"
_TIE = "_lx_tie"


def _partition_offsets(stored: DataFrame) -> DataFrame:
    """Per partition: the number of rows in all earlier partitions (one row per partition)."""
    sizes = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("_lx_size"))
    # One row per partition, so this unpartitioned window is bounded by the partition count.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PART, F.coalesce(F.sum("_lx_size").over(earlier), F.lit(0)).alias("_lx_offset"))


def _write_ranked(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Range-partition and sort ``df``, store it with partition index and position, read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    # Sized from the input estimate: range partitions are never split later.
    partitions = target_partitions(df)
    (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(partitions, *[F.col(c) for c in order_cols], F.col(_TIE))
        .sortWithinPartitions(*order_cols, _TIE)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id = (partition index << 33) + position inside the partition
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .drop(_TIE)
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def with_dense_ids(
    df: DataFrame, order_cols: Sequence[str], id_col: str = "id", rebalance: bool = True
) -> DataFrame:
    """Number rows 1..n with no gaps, ascending by ``order_cols``.

    Rows equal in ``order_cols`` take consecutive numbers in an arbitrary order;
    when such rows are identical copies the numbering is fully determined.  The
    result does not depend on how the input is split into files or partitions.
    Ties are broken by each row's position in its input split, so ``df`` should
    be a file scan (or a plan that reproduces its row order when recomputed).
    With ``rebalance`` a small stored copy is spread over all cores before
    later stages work on it.
    """
    stored = _write_ranked(df, order_cols, "dense-ids")
    offsets = _partition_offsets(stored)
    out_cols = [c for c in stored.columns if c not in (_PART, _POS)]
    rows = spread(stored) if rebalance else stored
    # One offset row per partition: a broadcast bounded by the partition count.
    return rows.join(F.broadcast(offsets), _PART).select(
        (F.col("_lx_offset") + F.col(_POS) + F.lit(1)).alias(id_col), *out_cols
    )


def with_running_totals(
    df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str], prefix: str = "cum_"
) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` in the order of ``order_cols``.

    ``order_cols`` should identify rows uniquely; ties are summed in an
    arbitrary order.  Each partition's running sum is a window over that one
    range partition, and partition offsets carry the sums across partitions.
    """
    stored = _write_ranked(df, order_cols, "running-totals")
    sizes = stored.groupBy(_PART).agg(*[F.sum(c).alias(f"_lx_size_{c}") for c in sum_cols])
    # One row per partition, so this unpartitioned window is bounded by the partition count.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        *[
            F.coalesce(F.sum(f"_lx_size_{c}").over(earlier), F.lit(0)).alias(f"_lx_off_{c}")
            for c in sum_cols
        ],
    )
    in_partition = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    result = stored.join(F.broadcast(offsets), _PART)
    for c in sum_cols:
        result = result.withColumn(f"{prefix}{c}", F.col(f"_lx_off_{c}") + F.sum(c).over(in_partition))
    return result.drop(_PART, _POS, *[f"_lx_off_{c}" for c in sum_cols])
