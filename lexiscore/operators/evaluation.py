"""Evaluation tables over scored rows (the output of a scoring job).

Each table is one grouped aggregate with partial aggregation before the
shuffle; grouping keys are low-cardinality (profile, label, rating,
prediction, residual), so the shuffles carry a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscore.operators.ids import with_running_totals
from lexiscore.session import materialize



def _hit() -> F.Column:
    return F.col("residual") == F.lit(0)


def _miss() -> F.Column:
    return F.col("residual") != F.lit(0)


def accuracy(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hits (residual 0), misses (residual not 0), total rows and hits / total.

    Rows with a NULL residual count in the total but are neither hits nor misses.
    """
    aggs = [
        F.count_if(_hit()).alias("hits"),
        F.count_if(_miss()).alias("misses"),
        F.count(F.lit(1)).alias("total"),
    ]
    grouped = rows.groupBy(*by).agg(*aggs)
    return grouped.select(
        *by, "hits", "misses", "total",
        F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double")).alias("accuracy"),
    )


def misclassified(rows: DataFrame) -> DataFrame:
    """Off-diagonal cells: misclassified rows counted by rating, label and prediction."""
    return rows.where(_miss()).groupBy("rating", "label", "prediction").agg(F.count(F.lit(1)).alias("n_reviews"))


def confusion(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row counts per combination of ``keys`` (NULL is its own value)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_reviews"))


def mae_by_rating(rows: DataFrame) -> DataFrame:
    """Rows and mean absolute residual per true rating (NULL residuals skipped)."""
    return rows.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.abs(F.col("residual"))).alias("mean_abs_error"),
    )


def error_share(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Share of rows per signed residual, keeping groups whose share is above ``min_share``."""
    per_residual = rows.groupBy("residual").agg(F.count(F.lit(1)).alias("n_reviews"))
    # One row per distinct residual: the window total runs over a handful of rows.
    total = F.sum("n_reviews").over(Window.partitionBy())
    shares = per_residual.select(
        "residual", "n_reviews", (F.col("n_reviews") / total).cast("double").alias("share")
    )
    return shares.where(F.col("share") > F.lit(min_share))


def error_report(rows: DataFrame) -> DataFrame:
    """Every error table of one scoring job from a single pass over its rows.

    ``part`` says what a line counts: ``all`` rows, those of one true
    ``rating``, those with one signed ``residual``, or one ``outcome`` (rating,
    label where there is one, and prediction).  ``share`` is of all rows;
    ``accuracy`` is hits over rows, NULL residuals included.
    """
    outcome = [c for c in ("rating", "label", "prediction") if c in rows.columns]
    parts = {"all": [], "rating": ["rating"], "residual": ["residual"], "outcome": outcome}
    keys = [*outcome, "residual"]
    grouped = rows.groupingSets([[F.col(c) for c in part] for part in parts.values()], *keys).agg(
        F.grouping_id().alias("left_out"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(_hit()).alias("hits"),
        F.count_if(_miss()).alias("misses"),
        F.avg(F.abs(F.col("residual"))).alias("mean_abs_error"),
    )
    # The grouping id has one bit per key, set where the key is left out; the first key has the highest.
    left_out = {name: sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in part) for name, part in parts.items()}
    part = F.coalesce(*[F.when(F.col("left_out") == number, name) for name, number in left_out.items()])
    # A line per group, few enough for one window.
    total = F.max("n_reviews").over(Window.partitionBy())
    counted = F.col("n_reviews").cast("double")
    return grouped.select(
        part.alias("part"), *keys, "n_reviews", (counted / total).alias("share"), "hits", "misses",
        F.try_divide(F.col("hits").cast("double"), counted).alias("accuracy"), "mean_abs_error",
    )


def profile_comparison(stacked: DataFrame) -> DataFrame:
    """Per profile: scored rows, hits, misses, accuracy and mean absolute residual."""
    return stacked.groupBy("profile").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(_hit()).alias("hits"),
        F.count_if(_miss()).alias("misses"),
        F.avg(F.abs(F.col("residual"))).alias("mean_abs_error"),
    ).select(
        "profile", "scored", "hits", "misses",
        F.try_divide(F.col("hits").cast("double"), F.col("scored").cast("double")).alias("accuracy"),
        "mean_abs_error",
    )


def cutoff_tuning(stacked: DataFrame) -> DataFrame:
    """Per profile, the score cutoff c (predict 1 when score > c) with the most hits.

    Candidates are -1 and every distinct score; ties go to the smallest cutoff.
    With the scores sorted, hits(c) = negatives with score <= c + positives with
    score > c, so one distributed running sum over the distinct scores gives
    every candidate's hits without pairing candidates with rows.
    """
    labeled = stacked.where(F.col("label").isNotNull())
    # One row per (profile, distinct score): the only pass over the scored rows.
    per_score = materialize(
        labeled.groupBy("profile", "score").agg(
            F.count_if(F.col("label") == 1).alias("n_pos"),
            F.count_if(F.col("label") == 0).alias("n_neg"),
        ),
        "cutoff-scores",
    )
    totals = per_score.groupBy("profile").agg(
        (F.sum("n_pos") + F.sum("n_neg")).alias("n_labeled"),
        F.sum("n_pos").alias("total_pos"),
        F.sum(F.when(F.col("score") > 0.5, F.col("n_pos")).otherwise(F.col("n_neg"))).alias("fixed_rule_hits"),
    )
    # Running sums over (profile, score) restart per profile: subtract what
    # earlier profiles contributed (one row per profile, a tiny window).
    earlier = Window.orderBy("profile").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "profile",
        F.coalesce(F.sum("total_pos").over(earlier), F.lit(0)).alias("pos_before"),
        F.coalesce(F.sum(F.col("n_labeled") - F.col("total_pos")).over(earlier), F.lit(0)).alias("neg_before"),
    )
    running = with_running_totals(per_score, ["profile", "score"], ["n_pos", "n_neg"])
    # starts and totals hold one row per profile, so broadcasting them is bounded.
    candidates = (
        running.join(F.broadcast(starts), "profile")
        .join(F.broadcast(totals), "profile")
        .select(
            "profile",
            F.col("score").alias("cutoff"),
            (
                (F.col("cum_n_neg") - F.col("neg_before"))
                + (F.col("total_pos") - (F.col("cum_n_pos") - F.col("pos_before")))
            ).alias("hits"),
        )
    )
    # Cutoff -1 predicts 1 for every row: its hits are the positives.
    floor = totals.select("profile", F.lit(-1.0).alias("cutoff"), F.col("total_pos").alias("hits"))
    best = (
        candidates.unionByName(floor)
        .groupBy("profile")
        .agg(F.min(F.struct((-F.col("hits")).alias("neg_hits"), F.col("cutoff"))).alias("_lx_best"))
    )
    return best.join(F.broadcast(totals), "profile").select(
        "profile",
        F.col("_lx_best.cutoff").alias("cutoff"),
        (-F.col("_lx_best.neg_hits")).alias("hits"),
        "n_labeled",
        (F.col("_lx_best.neg_hits") * -1.0 / F.col("n_labeled")).alias("accuracy"),
        "fixed_rule_hits",
    )
