"""Bloom filters in plain SQL functions: rule values out before a shuffle join moves them.

A filter is one binary value that Spark puts together on the executors and hands
to each task as a scalar subquery.  It never misses a key, so a join after it
gives the same result; it lets about one in a hundred other values pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.session import materialize

BITS_PER_KEY = 10
HASHES = 4
# A filter that would be larger has this size and lets more values pass.
MAX_BYTES = 32 << 20
# Seven bits a byte keep every byte an ASCII character, which string functions can write and read.
_BITS = 7
_BLOCK_BYTES = 1 << 16


def _places(value: Column, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(size)) for seed in range(HASHES)]


def _joined(part: str, piece: Callable[[Column], Column]) -> Column:
    """The group's pieces of text in the order of ``part``."""
    ordered = F.array_sort(F.collect_list(F.struct(part, "piece")))
    return F.array_join(F.transform(ordered, lambda x: piece(x["piece"])), "")


def bloom_filter(keys: DataFrame, n_keys: int) -> Callable[[Column], Column]:
    """A test for values of the only column of ``keys``: FALSE for a value means that no key equals it."""
    n_bytes = min(n_keys * BITS_PER_KEY // _BITS + 1, MAX_BYTES)
    size = n_bytes * _BITS
    place = keys.select(F.explode(F.array(*_places(F.col(keys.columns[0]), size))).alias("place"))
    marked = place.selectExpr(f"place div {_BITS} AS byte", f"shiftleft(1, int(place % {_BITS})) AS piece")
    every = keys.sparkSession.range(n_bytes).select(F.col("id").alias("byte"), F.lit(0).alias("piece"))
    packed = marked.unionByName(every).groupBy("byte").agg(F.bit_or("piece").alias("piece"))
    blocks = packed.groupBy(F.expr(f"byte div {_BLOCK_BYTES}").alias("block")).agg(_joined("byte", F.char).alias("piece"))
    stored = materialize(blocks.agg(_joined("block", lambda text: text).cast("binary").alias("filter")), "bloom-filter")
    bits = stored.scalar()

    def may_hold(value: Column) -> Column:
        found = F.lit(True)
        for place in _places(value, size):
            byte = F.ascii(F.substring(bits, (F.floor(place / _BITS) + 1).cast("int"), F.lit(1)).cast("string"))
            found = found & (F.getbit(byte, (place % _BITS).cast("int")) == 1)
        return found

    return may_hold
