"""Scores of the current reviews that follow a changing polarity list without reading the reviews again.

An index from words to reviews is written once.  When the list changes, the
reviews to correct are those that the index names for the words whose rows
differ, and what changed for these words is added to the sums behind each score.
Sums are integers, so the result equals scoring all reviews afresh.

    <root>/index                 word, record: every content word of every landed record, in word order
    <root>/lists/batch=<n>       the folder of state n; written last, so a change stopped midway leaves state n - 1
    <root>/state-<n>-.../words   the word list in force
    <root>/state-<n>-.../scores  one row per current review with content words, with its score before the change

Nothing is replaced or deleted.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.profiles import BING
from lexiscore.functions.text import word_tokens
from lexiscore.operators import evaluation
from lexiscore.operators.tokens import remove_stop_words
from lexiscore.operators.vocabulary import build_vocabulary, value_columns
from lexiscore.plans.jobs import current_records, keyed_records
from lexiscore.session import broadcast_if_small, materialize, target_partitions
from lexiscore.sources.tables import ReviewTables
from lexiscore.streaming.versioned import read_complete_batches, write_batch_once

SUMS = value_columns(BING)
_STATES = "number int, folder string"


class ScoredReviews:
    """The stored scores of one set of current reviews under the polarity list in force."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, tables: ReviewTables, root: str) -> ScoredReviews:
        """Index the landed records and score their current reviews with the tables' polarity list."""
        store = cls(tables.spark, root)
        words = keyed_records(tables).select("record", F.explode(word_tokens(F.col("review"))).alias("word"))
        # A very common word fills several partitions, as the record is part of the order.
        content = remove_stop_words(words, tables.stop_words).repartitionByRange(target_partitions(tables.crawl), "word", "record")
        content.sortWithinPartitions("word", "record").write.parquet(f"{store.root}/index")

        values = _word_values(tables.polarity)
        found = store._index().join(broadcast_if_small(values), "word", "left").groupBy("record")
        sums = found.agg(F.count(F.lit(1)).alias("word_count"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])
        reviews = current_records(tables).join(sums, "record").select("record", "review_id", "rating", "label", "word_count", *SUMS)
        store._commit(0, values, reviews.select("*", *_result("old_"), *_result()))
        return store

    def apply(self, polarity: DataFrame) -> DataFrame:
        """Bring the scores to another polarity list and return the reviews whose score moved.

        ``review_id, rating, old_score, new_score, old_prediction, new_prediction``.
        """
        number, words, scores = self._state()
        values = _word_values(polarity)
        old, new = ("old." + c for c in SUMS), ("new." + c for c in SUMS)
        changes = [(F.coalesce(F.col(b), F.lit(0)) - F.coalesce(F.col(a), F.lit(0))).alias(c) for a, b, c in zip(old, new, SUMS)]
        changed = words.alias("old").join(values.alias("new"), "word", "full").select("word", *changes)
        changed = materialize(changed.where(" OR ".join(f"{c} != 0" for c in SUMS)), "changed-words")
        if changed.isEmpty():
            return _moved(scores.limit(0))
        corrections = self._index().join(broadcast_if_small(changed), "word").groupBy("record").agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS])
        corrected = scores.join(corrections, "record", "left").select(
            "record", "review_id", "rating", "label", "word_count",
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS],
            F.col("score").alias("old_score"), F.col("prediction").alias("old_prediction"),
        )
        self._commit(number + 1, values, corrected.select("*", *_result()))
        return _moved(self.scores())

    def scores(self) -> DataFrame:
        """One row per current review with content words, as scored by the list in force."""
        return self._state()[2]

    def accuracy(self) -> DataFrame:
        """Hits, misses, total and accuracy over all scored reviews, before (``old``) and after (``new``) the last change."""
        both = [F.struct(F.lit(name).alias("word_list"), (F.col(c) - F.col("label")).alias("residual")) for name, c in (("old", "old_prediction"), ("new", "prediction"))]
        return evaluation.accuracy(self.scores().select(F.explode(F.array(*both)).alias("r")).select("r.*"), by=["word_list"])

    def _index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/index")

    def _state(self) -> tuple[int, DataFrame, DataFrame]:
        states = read_complete_batches(self.spark, f"{self.root}/lists", self.spark.createDataFrame([], _STATES).schema)
        last = states.orderBy(F.desc("number")).first()
        return last.number, *[self.spark.read.parquet(f"{self.root}/{last.folder}/{name}") for name in ("words", "scores")]

    def _commit(self, number: int, words: DataFrame, scores: DataFrame) -> None:
        folder = f"state-{number}-{uuid.uuid4().hex}"
        words.write.parquet(f"{self.root}/{folder}/words")
        scores.write.parquet(f"{self.root}/{folder}/scores")
        write_batch_once(self.spark.createDataFrame([(number, folder)], _STATES).coalesce(1), f"{self.root}/lists", str(number))


def _word_values(polarity: DataFrame) -> DataFrame:
    """Per word of the list, the sum of its rows' values and their number."""
    return build_vocabulary({BING.lexicon: polarity}, [BING], None).select("word", *SUMS)


def _result(prefix: str = "") -> list:
    score = F.coalesce(F.try_divide(*[F.col(c).cast("double") for c in SUMS]), F.lit(BING.fallback))
    return [score.alias(f"{prefix}score"), BING.predict(score).alias(f"{prefix}prediction")]


def _moved(scores: DataFrame) -> DataFrame:
    # Means that are equal as fractions are equal as doubles, however many words form them.
    return scores.where("score != old_score").select(
        "review_id", "rating", "old_score", F.col("score").alias("new_score"), "old_prediction", F.col("prediction").alias("new_prediction")
    )


def apply_word_list_change(tables: ReviewTables, polarity: DataFrame, root: str) -> DataFrame:
    """Score the current reviews with the tables' polarity list, bring them to ``polarity``, and report both accuracies.

    The store is kept at ``root``, with the report as headed CSV in ``accuracy``; the reviews that moved are returned.
    """
    store = ScoredReviews.create(tables, root)
    moved = store.apply(polarity)
    store.accuracy().repartition(1).write.option("header", True).csv(f"{store.root}/accuracy")
    return moved
