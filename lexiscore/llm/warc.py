"""WARC archives of crawled pages and one globally ordered index of their captures.

Every task writes its pages as WARC records sorted by URL key and time, so the
index entries read back from an archive are a sorted run.  The runs are dealt
into key ranges, and each range merges its part of all runs with a loser tree.
Archives are plain WARC/1.1 files, written and read through Spark's own file
access, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.llm.url_templates import url_host
from lexiscore.session import broadcast_if_small, materialize

# Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 1000
# Archives are read whole, so they end after this many records.
ARCHIVE_RECORDS = 2_000
NO_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY = (
    "archive string, offset long, length long, url string, captured_at string, record_type string, "
    "record_id string, refers_to string, payload_digest string, payload_bytes long"
)


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels from the top-level domain down, then path and query."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", time_col: str | None = None
) -> None:
    """Write one record per page below the folder ``path``.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with
    the largest id is a response and the others are revisits that refer to it.
    NULL payloads are empty; a NULL URL has no target; repeated rows stay
    repeated records.  ``time_col`` is a timestamp; without one, or where it is
    NULL, the date is ``NO_DATE``.
    """
    line = "\r\n"
    html = F.coalesce(F.col(html_col), F.lit(""))
    taken = F.date_format(F.to_utc_timestamp(F.col(time_col), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(None)
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.coalesce(taken, F.lit(NO_DATE)).alias("date"),
    )
    copies = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = broadcast_if_small(materialize(copies.where("n > 1").select("digest", "first_id"), "equal-payloads"))
    revisit = F.coalesce((F.col("first_id") != F.col("id")) | (F.col("id").isNull() & F.col("first_id").isNotNull()), F.lit(False))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "), "size", F.lit(line * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: "),
        record_id(F.col("id")),
        F.lit(f"{line}WARC-Date: "),
        "date",
        F.coalesce(F.concat(F.lit(f"{line}WARC-Target-URI: "), "url"), F.lit("")),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"),
        "digest",
        F.when(revisit, F.concat(F.lit(f"{line}WARC-Profile: {_REVISIT_PROFILE}{line}WARC-Refers-To: "), record_id(F.col("first_id")))).otherwise(""),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
        F.octet_length(block),
        F.lit(line * 2),
    )
    (
        rows.join(copies, "digest", "left")
        .select(url_key(F.col("url")).alias("key"), "date", "id", F.concat(header, block, F.lit(line)).alias("record"))
        .sortWithinPartitions("key", "date", "id")
        # The line separator is the second line break that ends a record.
        .select("record")
        .write.option("lineSep", line)
        .option("maxRecordsPerFile", ARCHIVE_RECORDS)
        .text(path)
    )


def archive_entries(archive: str, content: bytes) -> Iterator[tuple]:
    """Index entries of an archive in the order of its records, as the columns of ``_ENTRY``.

    A response whose payload doesn't have the digest in its header is an error.
    """
    offset = 0
    while offset < len(content):
        start = content.index(b"\r\n\r\n", offset) + 4
        fields = dict(line.split(": ", 1) for line in content[offset : start - 4].decode().split("\r\n")[1:])
        stop = start + int(fields["Content-Length"])
        body = content.index(b"\r\n\r\n", start, stop) + 4
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        http = dict(line.split(": ", 1) for line in content[start : body - 4].decode().split("\r\n")[1:])
        if fields["WARC-Type"] == "response" and hashlib.sha1(content[body:stop]).hexdigest() != digest:
            raise ValueError(f"damaged record at {offset} in {archive}")
        page = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
        yield (
            archive, offset, stop + 4 - offset, fields.get("WARC-Target-URI"), fields["WARC-Date"], fields["WARC-Type"],
            page("WARC-Record-ID"), page("WARC-Refers-To"), digest, int(http["Content-Length"]),
        )
        offset = stop + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives below ``path``; every archive's entries stay together and in order."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in _ENTRY.split(", ")]
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(archive_entries(archive.rsplit("/", 1)[-1], content), columns=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(parse, _ENTRY)


class LoserTree:
    """Merges sorted runs: every inner node keeps the loser of its match, so the next winner costs one path."""

    def __init__(self, runs: Sequence[Sequence], key: Callable):
        self.runs, self.key = [iter(run) for run in runs], key
        self.heads: list = [None] * len(runs)
        # An entry that wins every match fills the tree until each run has played.
        self.keys: list[tuple] = [()] * (len(runs) + 1)
        self.losers = [len(runs)] * max(len(runs), 1)
        for run in reversed(range(len(runs))):
            self._advance(run)

    def _advance(self, run: int) -> None:
        self.heads[run] = next(self.runs[run], None)
        self.keys[run] = (1,) if self.heads[run] is None else (0, self.key(self.heads[run]))
        winner, node = run, (run + len(self.runs)) // 2
        while node:
            if self.keys[self.losers[node]] < self.keys[winner]:
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self._advance(winner)


def merge_captures(runs: DataFrame, order: Sequence[str] = ("url_key", "captured_at", "archive", "offset")) -> DataFrame:
    """Order index entries globally, from runs that are sorted already.

    Key ranges are cut within a URL too, so one URL with very many captures
    spreads over several tasks.  The order columns must not hold NULL.
    """
    partitions = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), runs.count() // 200_000 + 1)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        entries = pd.concat(parts, ignore_index=True)
        keys = list(zip(*(entries[column] for column in order)))
        # A run ends where another archive begins or, after a split read, where the order breaks.
        breaks = [i for i in range(1, len(keys)) if keys[i][2] != keys[i - 1][2] or keys[i] < keys[i - 1]]
        tree = LoserTree([range(a, b) for a, b in zip([0, *breaks], [*breaks, len(keys)])], keys.__getitem__)
        merged = entries.iloc[np.fromiter(tree, np.int64, len(keys))]
        for start in range(0, len(merged), 10_000):
            yield merged.iloc[start : start + 10_000]

    return runs.repartitionByRange(partitions, *order).mapInPandas(merge, runs.schema)


def capture_history(pages: DataFrame, path: str, id_col: str = "page_id", **columns: str) -> DataFrame:
    """Archive ``pages`` below ``path`` and return the merged index of what the archives hold.

    One row per page, ordered by URL key and time: ``id_col, payload_bytes,
    payload_digest, record_type, refers_to, url_key, captured_at`` and the
    record's place.
    """
    spark = pages.sparkSession
    write_archives(pages, path, id_col=id_col, **columns)
    runs = materialize(read_archives(spark, path).withColumn("url_key", url_key(F.col("url"))), "capture-runs")
    kind = pages.schema[id_col].dataType
    return merge_captures(runs).select(
        F.col("record_id").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "captured_at", "archive", "offset", "length",
    )
