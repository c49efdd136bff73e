"""What reviews say about hotels, words and edits: jobs over the review tables beyond scoring.

Each takes a SparkSession and the folder of input tables, as in ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscore.functions.profiles import BING
from lexiscore.functions.recode import binary_label
from lexiscore.functions.text import is_digits, word_tokens
from lexiscore.functions.time import utc_month
from lexiscore.operators import reviews, scoring
from lexiscore.operators.ids import with_dense_ids
from lexiscore.operators.tokens import remove_stop_words
from lexiscore.plans.jobs import current_records, keyed_records, record_stats, vocabulary
from lexiscore.session import broadcast_if_small, materialize
from lexiscore.sources.tables import ReviewTables

EMOTIONS = ("anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust")
KEY_WORDS = 10
# Standard errors that a word's log odds must lie from zero to enter a learned word list.
LEARNED_Z = 3.0


def review_emotions(spark: SparkSession, folder: str) -> DataFrame:
    """Per current review, how many words carry each of eight emotions, and the one that leads alone."""
    tables = ReviewTables.from_folder(spark, folder)
    tags = tables.emotion.where(F.col("sentiment").isin(*EMOTIONS)).groupBy("word")
    tags = broadcast_if_small(tags.agg(*[F.max((F.col("sentiment") == e).cast("int")).alias(e) for e in EMOTIONS]))
    words = keyed_records(tables).select("record", F.explode(word_tokens(F.col("review"))).alias("word"))
    content = remove_stop_words(words, tables.stop_words).where(~is_digits(F.col("word")))
    counts = content.join(tags, "word", "left").groupBy("record").agg(*[F.coalesce(F.sum(e), F.lit(0)).alias(e) for e in EMOTIONS])
    top = F.greatest(*EMOTIONS)
    leading = F.array_compact(F.array(*[F.when(F.col(e) == top, F.lit(e)) for e in EMOTIONS]))
    emotion = F.when((top > 0) & (F.size(leading) == 1), leading[0])
    return current_records(tables).join(counts, "record").select("review_id", "hotel_id", "rating", *EMOTIONS, emotion.alias("emotion"))


def _current_words(tables: ReviewTables, words) -> DataFrame:
    """Content words of every current review without digit-only ones; ``words`` makes the array of them."""
    current = reviews.latest_versions(tables.crawl)
    exploded = current.select("review_id", "hotel_id", "rating", F.explode(words).alias("word"))
    return remove_stop_words(exploded, tables.stop_words).where(~is_digits(F.col("word")))


def hotel_key_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel, the ten words whose share of its reviews most exceeds their share of all other reviews."""
    tables = ReviewTables.from_folder(spark, folder)
    used = _current_words(tables, F.array_distinct(word_tokens(F.col("review"))))
    hotels = used.groupBy("hotel_id", "review_id").agg(F.lit(1)).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("hotel_reviews"))
    hotels = materialize(hotels, "hotel-reviews")
    total = F.lit(hotels.agg(F.sum("hotel_reviews")).first()[0] or 0).cast("long")
    counts = materialize(used.groupBy("hotel_id", "word").agg(F.count(F.lit(1)).alias("n_reviews")), "hotel-words")
    overall = counts.groupBy("word").agg(F.sum("n_reviews").alias("all_reviews"))
    elsewhere = total - F.col("hotel_reviews")
    # The difference of the shares times both numbers of reviews is a whole number, so ties are exact.
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n_reviews", "all_reviews", "hotel_reviews")]
    lead = F.when(elsewhere == 0, exact[0]).otherwise(exact[0] * total.cast("decimal(19,0)") - exact[1] * exact[2])
    order = Window.partitionBy("hotel_id").orderBy(F.desc("lead"), "word")
    return (
        counts.join(overall, "word")
        .join(broadcast_if_small(hotels), "hotel_id")
        .withColumn("lead", lead)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= KEY_WORDS)
        .select(
            "hotel_id", "rank", "word", "n_reviews",
            (F.col("n_reviews") / F.col("hotel_reviews")).alias("share"),
            F.coalesce(F.try_divide(F.col("all_reviews") - F.col("n_reviews"), elsewhere), F.lit(0.0)).alias("share_elsewhere"),
        )
    )


def learn_word_list(spark: SparkSession, folder: str) -> DataFrame:
    """A polarity word list learned from ratings: words used markedly more in positive or in negative reviews.

    ``word`` and ``sentiment`` are the columns that the polarity jobs read.
    """
    tables = ReviewTables.from_folder(spark, folder)
    label = binary_label(F.col("rating"))
    counts = _current_words(tables, word_tokens(F.col("review"))).where("rating IS NOT NULL").groupBy("word").agg(
        F.count_if(label == 1).alias("n_positive"), F.count_if(label == 0).alias("n_negative")
    )
    counts = materialize(counts, "word-labels")
    positive, negative = counts.agg(F.sum("n_positive"), F.sum("n_negative")).first()
    a, b = F.col("n_positive") + 0.5, F.col("n_negative") + 0.5
    c, d = F.lit(positive or 0) - F.col("n_positive") + 0.5, F.lit(negative or 0) - F.col("n_negative") + 0.5
    rated = counts.withColumn("log_odds", F.log(a * d / (b * c)))
    rated = rated.withColumn("z", F.col("log_odds") / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).where(F.abs("z") >= LEARNED_Z)
    sentiment = F.when(F.col("log_odds") > 0, "positive").otherwise("negative")
    return rated.select("word", sentiment.alias("sentiment"), "n_positive", "n_negative", "log_odds", "z")


def hotel_sentiment_monthly_current(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel and month (UTC), sentiment and ratings of the review versions current at the month's end.

    A version counts from its month on until a later month brings the next one:
    it is added to its hotel's totals once and taken off once, and running sums
    over the hotel's months give what was current.  Scores are summed as
    decimals, so taking one off leaves no rounding error.
    """
    tables = ReviewTables.from_folder(spark, folder)
    narrow = tables.crawl.select(
        reviews.row_key().alias("record"), "review_id", "hotel_id", "rating", *reviews.VERSION_ORDER, utc_month(F.col("crawled_at")).alias("month")
    )
    newest = narrow.groupBy("review_id", "month").agg(F.max(F.struct(*reviews.VERSION_ORDER, "record", "hotel_id", "rating")).alias("v"))
    until = F.lead("month").over(Window.partitionBy("review_id").orderBy("month"))
    current = newest.select("month", until.alias("until"), "v.record", "v.hotel_id", "v.rating")

    result = scoring.profile_result(BING)
    scored = record_stats(tables, [BING]).select(
        "record", result["score"].cast("decimal(19,18)").alias("score"), result["prediction"].alias("prediction"), result["residual"].alias("residual")
    )
    measures = {
        "n_reviews": F.lit(1), "n_scored": F.col("score").isNotNull(), "n_rated": F.col("rating").isNotNull(), "ratings": F.col("rating"),
        "scores": F.col("score"), "positive": F.col("prediction") == 1, "hits": F.col("residual") == 0,
    }
    changes = F.explode(F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    kinds = {name: "decimal(19,18)" if name == "scores" else "long" for name in measures}
    values = [F.coalesce(column.cast(kinds[name]), F.lit(0)).alias(name) for name, column in measures.items()]
    moved = current.join(scored, "record", "left").select("hotel_id", *values, changes.alias("change")).where("change.month IS NOT NULL")
    signed = [F.sum(F.when(F.col("change.sign") > 0, F.col(m)).otherwise(-F.col(m))).alias(m) for m in measures]
    deltas = materialize(moved.groupBy("hotel_id", F.col("change.month").alias("month")).agg(*signed), "monthly-changes")

    last = F.lit(deltas.agg(F.max("month")).first()[0]).cast("date")
    months = deltas.groupBy("hotel_id").agg(F.min("month").alias("first"))
    months = months.select("hotel_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("hotel_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(deltas, ["hotel_id", "month"], "left").select("hotel_id", "month", *[F.sum(m).over(so_far).alias(m) for m in measures])
    mean = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
    return totals.where("n_reviews > 0").select(
        "hotel_id", "month", "n_reviews", "n_scored", mean("ratings", "n_rated").alias("mean_rating"), mean("scores", "n_scored").alias("mean_score"),
        mean("positive", "n_scored").alias("positive_share"), mean("hits", "n_scored").alias("accuracy"),
    )


def review_edit_effect(spark: SparkSession, folder: str) -> DataFrame:
    """For re-crawled reviews whose text gained an appended edit, the polarity of the edit alone and the change in rating.

    Neighbouring versions are found by numbering narrow rows, so a review
    crawled very often is never gathered in one task.
    """
    tables = ReviewTables.from_folder(spark, folder)
    narrow = tables.crawl.select(reviews.row_key().alias("record"), "review_id", *reviews.VERSION_ORDER)
    versions = narrow.groupBy("review_id", *reviews.VERSION_ORDER).agg(F.max("record").alias("record"))
    order = ["review_id", *reviews.VERSION_ORDER]
    numbered = with_dense_ids(materialize(versions, "versions"), order, rebalance=False)
    before = numbered.select((F.col("id") + 1).alias("id"), "review_id", F.col("record").alias("before"))
    pairs = materialize(numbered.join(before, ["id", "review_id"]).drop("id"), "version-pairs")

    texts = tables.crawl.select(reviews.row_key().alias("record"), "review", "rating")
    earlier = texts.toDF("before", "review_before", "rating_before")
    grown = pairs.join(texts, "record").join(earlier, "before").where(
        F.startswith("review", "review_before") & (F.length("review") > F.length("review_before"))
    )
    edits = materialize(grown.select(
        *order, F.expr("substring(review, length(review_before) + 1)").alias("edit"), "rating_before", F.col("rating").alias("rating_after")
    ), "edits")
    key = ["crawl_file", "line_no"]
    stats = scoring.token_stats(edits, key, vocabulary(tables, [BING]), [BING], text_col="edit", keep_all_records=True)
    return edits.join(stats, key).select(
        "review_id", "crawl_file", "line_no", "crawled_at", "edit",
        F.col("word_count").alias("edit_words"), F.coalesce("bing_rows", F.lit(0)).alias("edit_matches"), scoring.profile_score(BING).alias("edit_score"),
        "rating_before", "rating_after", (F.col("rating_after") - F.col("rating_before")).alias("rating_change"),
    )


def edit_effect_by_rating_change(spark: SparkSession, folder: str) -> DataFrame:
    """Number of appended edits and their mean polarity score per change in rating."""
    effects = review_edit_effect(spark, folder).groupBy("rating_change")
    return effects.agg(F.count(F.lit(1)).alias("n_edits"), F.avg("edit_score").alias("mean_edit_score"))
