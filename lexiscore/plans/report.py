"""The polarity-list report, rendered as Markdown lines.

The scored review table (one row per record, labelled with its number in
file order) is computed once and written to the session's checkpoint folder; every report table (previews, column summary,
distributions, review length, word-list counts, histograms, accuracy) is a
small aggregate derived from it or from the prepared reviews.  The result is
a DataFrame of ``(section, line, text)``; ``write_report`` saves it as one
Markdown file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscore.functions.profiles import BING
from lexiscore.operators import evaluation, profiling, scoring
from lexiscore.operators.histogram import histogram
from lexiscore.plans.jobs import preview_reviews, record_stats, summarize_records
from lexiscore.session import scratch_path
from lexiscore.sources.tables import ReviewTables


def _cell(column: str) -> F.Column:
    value = F.col(column)
    text = F.when(F.col(column).isNull(), F.lit("NA"))
    return text.otherwise(value.cast("string"))


def _section(index: int, title: str, table: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Markdown lines of one report table; ``table`` is small (an aggregate)."""
    spark = table.sparkSession
    head = spark.createDataFrame(
        [
            (index, 0, f"## {title}"),
            (index, 1, ""),
            (index, 2, "| " + " | ".join(columns) + " |"),
            (index, 3, "|" + "---|" * len(columns)),
        ],
        "section int, line int, text string",
    )
    # The table is one row per group of a small aggregate, so one window orders it.
    ordered = Window.orderBy(*[F.asc_nulls_last(c) for c in order])
    body = table.select(
        F.lit(index).alias("section"),
        (F.row_number().over(ordered) + 3).cast("int").alias("line"),
        F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(c) for c in columns]), F.lit(" |")).alias("text"),
    )
    # A blank line closes the table.
    tail = spark.createDataFrame([(index, 1_000_000, "")], "section int, line int, text string")
    return head.unionByName(body).unionByName(tail)


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown report of the polarity-list analysis: ``section, line, text``."""
    tables = ReviewTables.from_folder(spark, folder)
    stats = record_stats(tables, [BING], keep_all_records=True)
    # Persist one row per record once; every section below is a small aggregate of it.
    path = scratch_path(spark, "report-scores")
    cols = scoring.profile_result(BING)
    per_record = stats.select(
        "record", "rating", "label",
        F.nullif(F.col("word_count"), F.lit(0)).alias("word_count"),
        F.nullif(F.col("word_count_no_digits"), F.lit(0)).alias("word_count_no_digits"),
        *[cols[c].alias(c) for c in ("score", "prediction", "residual")],
    )
    per_record.drop("record").write.parquet(path)
    records = spark.read.parquet(path)
    scored = records.where(F.col("score").isNotNull())

    length = profiling.mean_word_count(records, "rating").where(F.col("digits_kept"))
    sections = [
        _section(1, "First reviews", preview_reviews(spark, folder), ["rating", "id", "label"], ["id"]),
        _section(2, "Column summary", summarize_records(tables),
                 ["column", "data_type", "n_rows", "n_missing", "min", "q1", "median", "mean", "q3", "max"], ["column"]),
        _section(3, "Reviews per rating", profiling.distribution(records, "rating"), ["rating", "n_reviews"], ["rating"]),
        _section(4, "Reviews per label", profiling.distribution(records, "label"), ["label", "n_reviews"], ["label"]),
        _section(5, "Mean review length by rating", length,
                 ["rating", "n_reviews", "n_missing", "mean_word_count", "mean_known_word_count"], ["rating"]),
        _section(6, "Polarity list rows per class",
                 profiling.lexicon_profile(tables.polarity, tables.graded, tables.emotion).where(F.col("lexicon") == "polarity"),
                 ["stage", "class", "n_rows"], ["stage", "class"]),
        _section(7, "Score histogram", histogram(scored, "score"), ["bin", "center", "n_reviews"], ["bin"]),
        _section(8, "Predictions", profiling.distribution(scored, "prediction"), ["prediction", "n_reviews"], ["prediction"]),
        _section(9, "Residual histogram", histogram(scored, "residual"), ["bin", "center", "n_reviews"], ["bin"]),
        _section(10, "Accuracy", evaluation.accuracy(scored), ["hits", "misses", "total", "accuracy"], ["total"]),
    ]
    title = spark.createDataFrame(
        [(0, 0, "# Review sentiment report: polarity list"), (0, 1, "")], "section int, line int, text string"
    )
    return reduce(DataFrame.unionByName, [title, *sections])


def write_report(report: DataFrame, path: str) -> None:
    """Write the report lines, in order, as a single Markdown text file under ``path``."""
    lines = report.orderBy("section", "line").select("text")
    # A report is a few hundred lines at most, so one output file is fine.
    lines.coalesce(1).write.text(path)
