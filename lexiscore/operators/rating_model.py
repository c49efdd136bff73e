"""A linear model that predicts stars from what the word lists find in a review.

Reviews are dealt into folds by their id, and each fold is predicted by a model
trained on the others, so a rating never takes part in its own prediction.  The
features are a few numbers per review, so training reads a narrow table and
never the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.functions.profiles import ALL_PROFILES, Profile
from lexiscore.operators.scoring import profile_score
from lexiscore.operators.vocabulary import value_columns

FOLDS = 5
MOST_STARS = 5.0
# Predicted when there is nothing to learn from.
MIDDLE_STARS = 2.5
REGULARIZATION = 1e-3


def rating_features(profiles: Sequence[Profile] = ALL_PROFILES) -> Column:
    """Feature vector of a row of ``scoring.token_stats``: scores, and how many words voted how, against the length."""
    words = F.coalesce(F.col("word_count"), F.lit(0)).cast("double")
    numbers = [F.log1p(words), F.pow(F.log1p(words), F.lit(2.0)), (words == 0).cast("double")]
    for profile in profiles:
        total, rows = (F.coalesce(F.col(name), F.lit(0)).cast("double") for name in value_columns(profile))
        against = rows * (MOST_STARS if profile.ordinal else 1.0) - total
        score = F.coalesce(profile_score(profile), F.lit(float(profile.fallback)))
        numbers += [score, score * score, F.log1p(total), F.log1p(against), rows / F.greatest(words, F.lit(1.0))]
    return array_to_vector(F.array(*numbers))


def fit_rating_model(rated: DataFrame) -> LinearRegressionModel | None:
    """The model trained on all rows of ``features, rating``; none without rows."""
    if rated.isEmpty():
        return None
    regression = LinearRegression(labelCol="rating", predictionCol="predicted_rating", regParam=REGULARIZATION, solver="normal")
    return regression.fit(rated.withColumn("rating", F.col("rating").cast("double")))


def predict_ratings(model: LinearRegressionModel | None, reviews: DataFrame) -> DataFrame:
    """``reviews`` (with ``features``) plus ``predicted_rating``, from 0 to 5 stars."""
    if model is None:
        return reviews.withColumn("predicted_rating", F.lit(MIDDLE_STARS))
    stars = F.greatest(F.lit(0.0), F.least(F.lit(MOST_STARS), F.col("predicted_rating")))
    return model.transform(reviews).withColumn("predicted_rating", stars)


def cross_predict(reviews: DataFrame, key: str, final: LinearRegressionModel | None) -> DataFrame:
    """``reviews`` plus ``predicted_rating``; each rated one is predicted by a model trained without its fold.

    ``reviews`` holds ``key, rating, features`` and is read once per fold, so it
    should be a stored table.  Reviews without a rating get the ``final`` model.
    """
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS))
    rated = reviews.where("rating IS NOT NULL")
    parts = [predict_ratings(fit_rating_model(rated.where(fold != k)), rated.where(fold == k)) for k in range(FOLDS)]
    return reduce(DataFrame.unionByName, parts, predict_ratings(final, reviews.where("rating IS NULL")))
