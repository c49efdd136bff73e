"""Typed readers for the review tables.

``review_crawl`` holds one row per landed review record, as the crawler wrote
it: re-crawled versions of a review, records delivered twice and records that
land days after they were captured all stay in it.  The word lists are small
dimension tables.  Every reader applies an explicit schema so a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_CRAWL_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("crawl_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

POLARITY_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("sentiment", T.StringType())]
)
GRADED_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("value", T.IntegerType())]
)
EMOTION_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("sentiment", T.StringType())]
)
STOP_WORDS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("lexicon", T.StringType())]
)

LEXICON_SCHEMAS = {"polarity": POLARITY_SCHEMA, "graded": GRADED_SCHEMA, "emotion": EMOTION_SCHEMA}


def read_review_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Read landed review records (Parquet) with the crawl schema."""
    return spark.read.schema(REVIEW_CRAWL_SCHEMA).parquet(path)


@dataclass(frozen=True)
class ReviewTables:
    """The inputs of the sentiment jobs: landed reviews, three word lists and the stop lists."""

    crawl: DataFrame
    polarity: DataFrame
    graded: DataFrame
    emotion: DataFrame
    stop_words: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ReviewTables":
        """Read ``<folder>/<table>.parquet`` for every input table."""
        base = folder.rstrip("/")
        return cls(
            crawl=read_review_crawl(spark, f"{base}/review_crawl.parquet"),
            polarity=spark.read.schema(POLARITY_SCHEMA).parquet(f"{base}/polarity_lexicon.parquet"),
            graded=spark.read.schema(GRADED_SCHEMA).parquet(f"{base}/graded_lexicon.parquet"),
            emotion=spark.read.schema(EMOTION_SCHEMA).parquet(f"{base}/emotion_lexicon.parquet"),
            stop_words=spark.read.schema(STOP_WORDS_SCHEMA).parquet(f"{base}/stop_words.parquet"),
        )

    def lexicon(self, kind: str) -> DataFrame:
        return {"polarity": self.polarity, "graded": self.graded, "emotion": self.emotion}[kind]

    @property
    def spark(self) -> SparkSession:
        return self.crawl.sparkSession


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Spark ML's built-in stop list for ``language`` as a stop-word table (lexicon 'spark_<language>').

    A fixed list of a few hundred words; shorter than most review-mining stop
    lists, so scores differ from runs that pass their own list.
    """
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame([(w, f"spark_{language}") for w in words], STOP_WORDS_SCHEMA)
