"""Label and lexicon recodes.

Every scoring job turns a word-list row into a number and compares a review's
mean number with its star rating:

* ``binary_label``   stars 0-2 -> 0 (negative), 3 and up -> 1, NULL stays NULL.
* ``polarity_binary`` polarity list: 'negative' -> 0, any other tag -> 1.
* ``graded_sign``     graded list scored by sign: strength > 0 -> 1, else 0 (0 gives 0).
* ``graded_scale``    graded list on a 0-5 star scale (table below).
* ``emotion_binary``  emotion list: the five negative tags -> 0, any other tag -> 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emotion tags that count as negative; every other tag counts as positive.
NEGATIVE_EMOTION_TAGS = ("anger", "disgust", "fear", "negative", "sadness")

# Graded strength -5..5 -> star value 0..5.  Strength 0 maps to 0, the lowest value.
GRADED_TO_STARS = {-5: 0, -4: 0, -3: 1, -2: 2, -1: 2, 0: 0, 1: 3, 2: 4, 3: 4, 4: 5, 5: 5}


def binary_label(rating: Column) -> Column:
    """0 for ratings <= 2 (0 included), 1 for ratings >= 3, NULL for a NULL rating."""
    return F.when(rating <= 2, F.lit(0)).when(rating >= 3, F.lit(1)).cast("int")


def polarity_binary(sentiment: Column) -> Column:
    return F.when(sentiment == F.lit("negative"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def graded_sign(value: Column) -> Column:
    return F.when(value > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def graded_scale(value: Column) -> Column:
    """Star value of a graded strength; strengths outside -5..5 pass through unchanged."""
    expr = None
    for strength, stars in GRADED_TO_STARS.items():
        expr = (F.when if expr is None else expr.when)(value == F.lit(strength), F.lit(stars))
    return expr.otherwise(value).cast("int")


def emotion_binary(sentiment: Column) -> Column:
    return F.when(sentiment.isin(*NEGATIVE_EMOTION_TAGS), F.lit(0)).otherwise(F.lit(1)).cast("int")
