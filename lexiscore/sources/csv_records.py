"""Records of CSV files with quoted line breaks, each file read by as many tasks as it has splits.

Where a split begins, nothing shows whether a line break ends a record or belongs
to a quoted field.  The number of quotes before the split does: it is even between
records.  One pass counts the quotes of every split, and running sums give each
its state; a second pass joins the lines of a record.  A record that crosses the
end of a split is put together from its pieces.

Quotes may stand only in quoted fields, doubled, as usual CSV writers leave them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIECES = "file string, start long, line long, opens boolean, closes boolean, record string"


def _pieces(file: str, start: int, first: int, lines: pa.Array, ends: np.ndarray, opens: bool, closes: bool) -> pa.RecordBatch:
    """The lines joined into one piece per range that ``ends`` closes; all are whole records but perhaps the first and last."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), lines), "\n")
    count = len(ends)
    opening, closing = np.ones(count, bool), np.ones(count, bool)
    opening[0], closing[-1] = opens, closes
    columns = [pa.array([file] * count), pa.array([start] * count, pa.int64()), pa.array(first + offsets[:-1].astype(np.int64)), pa.array(opening), pa.array(closing), joined]
    return pa.RecordBatch.from_arrays(columns, ["file", "start", "line", "opens", "closes", "record"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of records from the lines of whole splits, in order (``file, start, inside, line``)."""
    split, held, first, opens = None, pa.array([], pa.string()), 0, True
    for batch in batches:
        starts, files = batch.column("start").to_numpy(), batch.column("file")
        changes = np.flatnonzero((starts[1:] != starts[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)) + 1
        for low, high in zip([0, *changes], [*changes, batch.num_rows]):
            if low == high:
                continue
            part = batch.slice(low, high - low)
            here = (part.column("file")[0].as_py(), part.column("start")[0].as_py())
            if here != split:
                if len(held):
                    yield _pieces(*split, first, held, np.array([len(held)]), opens, False)
                split, held, first, opens = here, held[:0], 0, not part.column("inside")[0].as_py()
                quotes = 0 if opens else 1
            lines = part.column("line")
            counts = quotes + np.cumsum(pc.count_substring(lines, '"').to_numpy())
            quotes = int(counts[-1]) % 2
            ends = len(held) + 1 + np.flatnonzero(counts % 2 == 0)
            held = pa.concat_arrays([held, lines])
            if len(ends):
                yield _pieces(*split, first, held[: ends[-1]], ends, opens, True)
                held, first, opens = held[ends[-1] :], first + int(ends[-1]), True
    if len(held):
        yield _pieces(*split, first, held, np.array([len(held)]), opens, False)


def read_csv_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file, start, line, record``: every record of the files as text, headers included.

    ``start`` and ``line`` order the records of a file.  Empty lines between records are left out.
    """
    text = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    quotes = F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes")
    in_order = Window.partitionBy("file").orderBy("start")
    before = F.coalesce(F.sum("quotes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = lines.groupBy("file", "start").agg(quotes).withColumn("inside", before % 2 == 1)
    crossed = F.col("inside") | F.lead("inside", 1, False).over(in_order)
    splits = splits.select(F.xxhash64("file", "start").alias("split"), "inside", crossed.alias("crossed"))
    # One number and two flags per split of the input, so it can be broadcast at any size of the files.
    known = lines.withColumn("split", F.xxhash64("file", "start")).join(F.broadcast(splits), "split", "left")
    inside = F.coalesce("inside", F.raise_error(F.lit("the files were split anew between two reads; read them again")).cast("boolean"))
    known = known.select("file", "start", inside.alias("inside"), "line", "crossed")
    whole = known.mapInArrow(_join_lines, _PIECES).where("opens AND closes").select("file", "start", "line", "record")
    broken = known.where("crossed").mapInArrow(_join_lines, _PIECES).where("NOT (opens AND closes)")
    # At most two pieces per split; a piece that opens a record starts a new number.
    order = Window.partitionBy("file").orderBy("start", "line")
    numbered = broken.withColumn("number", F.sum(F.col("opens").cast("int")).over(order))
    piece = F.sort_array(F.collect_list(F.struct("start", "line", "record")))
    joined = numbered.groupBy("file", "number").agg(piece.alias("pieces")).select(
        "file", F.col("pieces")[0]["start"].alias("start"), F.col("pieces")[0]["line"].alias("line"), F.array_join("pieces.record", "\n").alias("record")
    )
    # Where records end in CR LF, so do the lines inside fields, and both mean a line break.
    text = F.replace(F.expr("left(record, length(record) - 1)"), F.lit("\r\n"), F.lit("\n"))
    records = whole.unionByName(joined).withColumn("record", F.when(F.endswith("record", F.lit("\r")), text).otherwise(F.col("record")))
    return records.where("record != ''")


def parse_csv_records(records: DataFrame, names: Sequence[str], schema: T.StructType, options: Mapping[str, object]) -> DataFrame:
    """``file, start, line`` and the columns of ``schema``, from records of files that all begin with the header ``names``.

    A file with another header is an error, as is a record that doesn't fit the schema when ``options`` say so.
    """
    options = {key: str(value).lower() if isinstance(value, bool) else value for key, value in options.items()}
    types = {field.name: field.dataType.simpleString() for field in schema}

    def parsed(kinds: Mapping[str, str]):
        columns = ", ".join(f"`{name.replace('`', '``')}` {kinds.get(name, 'string')}" for name in names)
        return F.from_csv("record", columns, options)

    is_header = (F.col("start") == 0) & (F.col("line") == 0)
    heading = F.transform(F.array(*[parsed({})[name] for name in names]), lambda name: F.regexp_replace(name, "^\ufeff", ""))
    other = F.raise_error(F.concat(F.lit("a header that differs from the first file's: "), "file")).cast("boolean")
    is_data = F.when(~is_header, True).when(heading == F.array(*map(F.lit, names)), False).otherwise(other)
    rows = records.where(is_data).select("file", "start", "line", parsed(types).alias("row"))
    return rows.select("file", "start", "line", *[F.col("row")[field.name].alias(field.name) for field in schema])
