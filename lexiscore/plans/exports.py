"""The whole scoring job from plain files: review CSV exports and word lists in, scored table and reports out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscore.functions.profiles import ALL_PROFILES
from lexiscore.operators import evaluation, scoring
from lexiscore.operators.vocabulary import scoring_vocabulary
from lexiscore.sources.csv_reviews import prepare_review_export
from lexiscore.sources.lexicon_files import load_lexicon_file, load_stop_word_file


def score_review_export(
    spark: SparkSession, review_locations: Sequence[str], word_lists: Mapping[str, str], stop_words: str, output: str
) -> DataFrame:
    """Score the first review export that exists under all profiles, and report from the scored table.

    ``word_lists`` gives the file of each kind ('polarity', 'graded',
    'emotion').  Below ``output``, which must not exist yet, the job writes
    ``scores`` (Parquet, one row per record and profile) and, as headed CSV,
    ``accuracy`` per binary profile, ``star_error_by_rating`` and
    ``star_error_shares``.  The scored table is returned.
    """
    records = prepare_review_export(spark, review_locations)
    lexicons = {kind: load_lexicon_file(spark, path, kind) for kind, path in word_lists.items()}
    vocabulary = scoring_vocabulary(lexicons, ALL_PROFILES, load_stop_word_file(spark, stop_words))
    keys = ["id", "rating", "label"]
    stats = scoring.token_stats(records, keys, vocabulary, ALL_PROFILES)
    rows = scoring.stacked_rows(stats, ALL_PROFILES, keys)
    rows.select("id", "profile", "rating", "label", "word_count", "score", "prediction", "residual").write.parquet(f"{output}/scores")

    scored = spark.read.parquet(f"{output}/scores")
    stars = scored.where(F.col("profile") == "ordinal")
    reports = {
        "accuracy": evaluation.accuracy(scored.where(F.col("profile") != "ordinal"), by=["profile"]),
        "star_error_by_rating": evaluation.mae_by_rating(stars),
        "star_error_shares": evaluation.error_share(stars),
    }
    for name, table in reports.items():
        table.repartition(1).write.option("header", True).csv(f"{output}/{name}")
    return scored
