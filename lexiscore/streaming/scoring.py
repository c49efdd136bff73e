"""Structured Streaming scorers for landed review records.

Scoring a record needs an aggregation over its tokens, and the daily and
per-review tables need aggregations over records; Structured Streaming allows
one stateful aggregation per query and keeping per-record state would grow
without bound.  Each micro-batch is therefore scored with the batch operators
inside ``foreachBatch`` and written to a folder named by the batch id: a batch
replayed after a failure finds its completed write and skips it, so the sinks
are exactly-once together with the query checkpoint.  Readers take only
batches whose write completed; nothing is ever deleted.

* ``start_row_scoring``      appends one scored row per landed record.
* ``start_daily_accuracy``   writes per-batch, per-day partial counts; the
  daily table sums them, so late records update their own day however late.
* ``start_current_scoring``  scores every record of a batch, keeps the newest
  scored version per review and writes it; the current table keeps, per
  review, the newest version over all batches (merge on read), so an old
  version arriving late never wins.  Only scored rows (no text) are regrouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lexiscore.functions.profiles import ALL_PROFILES, BING, Profile
from lexiscore.functions.recode import binary_label
from lexiscore.functions.time import utc_date
from lexiscore.operators import reviews, scoring
from lexiscore.operators.vocabulary import Vocabulary, scoring_vocabulary
from lexiscore.sources.tables import ReviewTables
from lexiscore.streaming.versioned import VersionedTable, read_complete_batches, write_batch_once

ROW_COLUMNS = ("review_id", "crawl_file", "line_no", "crawled_at", "label", "score", "prediction")
CURRENT_COLUMNS = (
    "review_id", "hotel_id", "rating", "label", "word_count",
    "score_bing", "prediction_bing", "score_afinn", "prediction_afinn",
    "score_nrc", "prediction_nrc", "score_ordinal", "prediction_ordinal",
)
VERSION = ("crawled_at", "crawl_file", "line_no")


def profile_vocabulary(tables: ReviewTables, profiles: Sequence[Profile]) -> Vocabulary:
    lexicons = {p.lexicon: tables.lexicon(p.lexicon) for p in profiles}
    return scoring_vocabulary(lexicons, profiles, tables.stop_words)


def score_landed_rows(batch: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Polarity scores of landed records, one row per record with content tokens."""
    records = batch.select(
        F.monotonically_increasing_id().alias("record"),
        "review_id", "crawl_file", "line_no", "crawled_at", "review", "rating",
        binary_label(F.col("rating")).alias("label"),
    )
    keys = ["record", "review_id", "crawl_file", "line_no", "crawled_at", "rating", "label"]
    stats = scoring.token_stats(records, keys, vocabulary, [BING])
    return scoring.scored_rows(stats, BING, keys).select(*ROW_COLUMNS, "rating", "residual")


def score_versions(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Score landed records under all four profiles, keeping review id and version key.

    Each row is scored on its own (copies stay separate, keyed by their row
    key); the result has no text, so choosing newest versions from it later
    moves only narrow rows.
    """
    keyed = records.select(
        F.monotonically_increasing_id().alias("record"),
        "review_id", "hotel_id", "review", "rating", *VERSION, binary_label(F.col("rating")).alias("label"),
    )
    keys = ["record", "review_id", "hotel_id", "rating", "label", *VERSION]
    stats = scoring.token_stats(keyed, keys, vocabulary, ALL_PROFILES, keep_all_records=True)
    out = [*keys[1:], F.nullif(F.col("word_count"), F.lit(0)).alias("word_count")]
    for p in ALL_PROFILES:
        cols = scoring.profile_result(p)
        out += [cols["score"].alias(f"score_{p.name}"), cols["prediction"].alias(f"prediction_{p.name}")]
    return stats.select(*out)


def _batch_name(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch within its checkpoint: a restart skips what it wrote, another checkpoint adds to the sink."""
    return f"{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:12]}-{batch_id}"


def _batch_writer(sink: str, checkpoint: str, transform):
    """Writes each transformed micro-batch once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(transform(batch), sink, _batch_name(checkpoint, batch_id))

    return write


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()


def start_row_scoring(
    stream: DataFrame, tables: ReviewTables, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a polarity-scored row for every landed record to ``sink``."""
    vocabulary = profile_vocabulary(tables, [BING])

    def transform(batch: DataFrame) -> DataFrame:
        return score_landed_rows(batch, vocabulary)

    return _start(stream, _batch_writer(sink, checkpoint, transform), checkpoint, available_now)


ROW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("crawl_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("residual", T.IntegerType()),
    ]
)
PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_scored", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("misses", T.LongType()),
    ]
)


def read_scored_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Every scored row of the completed batches."""
    return read_complete_batches(spark, sink, ROW_SCHEMA).select(*ROW_COLUMNS)


def daily_partials(scored: DataFrame) -> DataFrame:
    """Per UTC capture day: scored records, hits and misses of one batch."""
    return scored.groupBy(utc_date(F.col("crawled_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("residual") == 0).alias("hits"),
        F.count_if(F.col("residual") != 0).alias("misses"),
    )


def start_daily_accuracy(
    stream: DataFrame, tables: ReviewTables, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-day agreement counts of the polarity job as records land."""
    vocabulary = profile_vocabulary(tables, [BING])

    def transform(batch: DataFrame) -> DataFrame:
        return daily_partials(score_landed_rows(batch, vocabulary))

    return _start(stream, _batch_writer(sink, checkpoint, transform), checkpoint, available_now)


def read_daily_accuracy(spark: SparkSession, sink: str) -> DataFrame:
    """Per day, the sums of the partial counts of every completed batch."""
    partials = read_complete_batches(spark, sink, PARTIAL_SCHEMA)
    return partials.groupBy("day").agg(
        F.sum("n_scored").alias("n_scored"), F.sum("hits").alias("hits"), F.sum("misses").alias("misses")
    ).select("day", "n_scored", "hits", "misses", (F.col("hits") / F.col("n_scored")).alias("accuracy"))


def start_current_scoring(
    stream: DataFrame, tables: ReviewTables, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score the newest version of each review in every batch under all four profiles."""
    vocabulary = profile_vocabulary(tables, ALL_PROFILES)
    table = current_scores_table(stream.sparkSession, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = reviews.newest_per_key(score_versions(batch, vocabulary), "review_id", VERSION)
        table.write_batch(newest, _batch_name(checkpoint, batch_id))

    return _start(stream, write, checkpoint, available_now)


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("crawl_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("word_count", T.LongType()),
        *[
            field
            for p in ALL_PROFILES
            for field in (
                T.StructField(f"score_{p.name}", T.DoubleType()),
                T.StructField(f"prediction_{p.name}", T.IntegerType()),
            )
        ],
    ]
)


def current_scores_table(spark: SparkSession, sink: str) -> VersionedTable:
    """The scored versions written by ``start_current_scoring`` as a versioned table."""
    return VersionedTable(spark, sink, "review_id", VERSION, VERSION_SCHEMA)


def read_current_scores(spark: SparkSession, sink: str) -> DataFrame:
    """One row per review: the scores of its newest version over all batches."""
    return current_scores_table(spark, sink).current().select(*CURRENT_COLUMNS)
