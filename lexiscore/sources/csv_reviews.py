"""Review CSV exports: headed files with columns Review and Rating.

Fields holding commas, quotes or line breaks are quoted with '"' and inner
quotes are doubled, so a record may span several physical lines.  An empty
field or the exact text ``NA`` is a missing value; backslashes are ordinary
characters.  Spaces around a field are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscore.functions.recode import binary_label
from lexiscore.operators.ids import with_dense_ids
from lexiscore.session import parse_bytes
from lexiscore.sources.csv_records import parse_csv_records, read_csv_records
from lexiscore.sources.headers import header_names, read_by_header

REVIEW_CSV_SCHEMA = T.StructType(
    [T.StructField("Review", T.StringType()), T.StructField("Rating", T.IntegerType())]
)


def read_reviews_csv(
    spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read review CSV files into ``(review STRING, rating INT)``.

    ``multi_line`` parses quoted fields that span lines.  Spark gives such files
    a task each; where one is larger than ``spark.sql.files.maxPartitionBytes``,
    the records are found first (see ``csv_records``), so that many tasks read
    it.  Turn it off for exports known to hold no line breaks.  Malformed records
    raise instead of turning into NULLs.
    """
    return read_placed_reviews_csv(spark, paths, multi_line).select("review", "rating")


def read_placed_reviews_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """``file, start, line, review, rating``: ``read_reviews_csv`` with columns that order the records of a file."""
    options = {
        "multiLine": multi_line,
        "quote": '"',
        "escape": '"',
        "nullValue": "NA",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    }
    if multi_line and _largest_file(spark, paths) > parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")):
        names = header_names(spark, paths, REVIEW_CSV_SCHEMA, options)
        raw = parse_csv_records(read_csv_records(spark, paths), names, REVIEW_CSV_SCHEMA, options)
    else:
        # A file is read from its start by one task, or by tasks in the order of its splits.
        place = (F.input_file_name().alias("file"), F.lit(0).alias("start"), F.monotonically_increasing_id().alias("line"))
        raw = read_by_header(spark, paths, REVIEW_CSV_SCHEMA, options).select(*place, "*")
    # A quoted empty field reads as '' - it is a missing review as well.
    return raw.select("file", "start", "line", F.nullif(F.col("Review"), F.lit("")).alias("review"), F.col("Rating").alias("rating"))


def _largest_file(spark: SparkSession, paths: str | Sequence[str]) -> int:
    """Bytes of the largest file; the contents are not read."""
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return files.agg(F.max("length")).first()[0] or 0


def _is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else error.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def read_first_available(
    spark: SparkSession,
    locations: Sequence[str],
    reader: Callable[[SparkSession, str], DataFrame] = read_reviews_csv,
) -> DataFrame:
    """Read the first location that exists; later locations are not touched.

    Only a missing location moves on to the next one.  A location that exists
    but holds bad data fails when the result is computed, as any read does.
    """
    for location in locations:
        try:
            return reader(spark, location)
        except AnalysisException as error:
            if not _is_missing_path(error):
                raise
    raise FileNotFoundError(f"none of the review locations exists: {list(locations)}")


def prepare_review_export(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Review CSV exports made ready for scoring: ``id, review, rating, label``.

    Reads the first existing location (``read_first_available``), numbers the
    records 1..n in file order - by file name, then position in the file - and
    adds the positive/negative label.
    """
    records = read_first_available(spark, locations, read_placed_reviews_csv)
    numbered = with_dense_ids(records, ["file", "start", "line"])
    return numbered.select("id", "review", "rating", binary_label(F.col("rating")).alias("label"))
