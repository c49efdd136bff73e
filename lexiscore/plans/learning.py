"""Jobs that learn from the rated reviews and keep what they learned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.profiles import ALL_PROFILES, ORDINAL
from lexiscore.operators import scoring
from lexiscore.operators.rating_model import cross_predict, fit_rating_model, rating_features
from lexiscore.plans.jobs import current_records, keyed_records, vocabulary
from lexiscore.session import scratch_path
from lexiscore.sources.tables import ReviewTables


def train_rating_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stars of every current review, predicted by a model that never saw its rating.

    Below ``output`` the job writes ``features`` (one row per current review),
    ``model`` (trained on all rated reviews; ``LinearRegressionModel.load`` reads
    it), ``predictions``, and as headed CSV ``errors``: the error of the
    predictions next to that of the word-list rule, over the same reviews.
    """
    output = output or scratch_path(spark, "rating-model")
    tables = ReviewTables.from_folder(spark, folder)
    stats = scoring.token_stats(keyed_records(tables), ["record"], vocabulary(tables, ALL_PROFILES), ALL_PROFILES, keep_all_records=True)
    by_rule = ORDINAL.predict(scoring.profile_score(ORDINAL))
    features = stats.select("record", rating_features().alias("features"), by_rule.alias("rule_rating"))
    current_records(tables).join(features, "record").select("review_id", "rating", "features", "rule_rating").write.parquet(f"{output}/features")

    reviews = spark.read.parquet(f"{output}/features")
    model = fit_rating_model(reviews.where("rating IS NOT NULL"))
    if model is not None:
        model.save(f"{output}/model")
    cross_predict(reviews, "review_id", model).drop("features").write.parquet(f"{output}/predictions")

    predictions = spark.read.parquet(f"{output}/predictions")
    rating_errors(predictions).repartition(1).write.option("header", True).csv(f"{output}/errors")
    return predictions.select("review_id", "rating", "predicted_rating")


def rating_errors(predictions: DataFrame) -> DataFrame:
    """Per way of predicting, its errors in stars over the rated reviews that the word-list rule can judge.

    ``mean`` stands for predicting every review by the mean rating.
    """
    judged = predictions.where("rating IS NOT NULL AND rule_rating IS NOT NULL")
    ways = {"model": "predicted_rating", "rule": "rule_rating"}
    errors = F.array(*[F.struct(F.lit(way).alias("way"), (F.col(column) - F.col("rating")).alias("error")) for way, column in ways.items()])
    measured = judged.select(F.explode(errors).alias("e")).groupBy("e.way").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sqrt(F.avg(F.pow("e.error", F.lit(2)))).alias("root_mean_square"), F.avg(F.abs("e.error")).alias("mean_absolute")
    )
    spread = judged.agg(F.avg("rating").alias("mean"), F.stddev_pop("rating").alias("deviation"), F.count(F.lit(1)).alias("n")).where("n > 0")
    return measured.unionByName(spread.select(F.lit("mean").alias("way"), F.col("n").alias("n_reviews"), F.col("deviation").alias("root_mean_square")), allowMissingColumns=True)
