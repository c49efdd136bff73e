"""The rating model, and the reports that the scoring jobs write."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from lexiscore.functions.profiles import BING, ORDINAL
from lexiscore.operators import evaluation
from lexiscore.operators.rating_model import cross_predict, fit_rating_model
from lexiscore.plans import jobs, learning


def reviews(spark, ratings):
    """Reviews whose only feature rises with their number."""
    rows = spark.createDataFrame([(i, float(i), rating) for i, rating in enumerate(ratings)], "review_id long, x double, rating int")
    return rows.select("review_id", "rating", array_to_vector(F.array("x")).alias("features"))


def predictions(spark, ratings):
    table = reviews(spark, ratings).coalesce(1)
    found = cross_predict(table, "review_id", fit_rating_model(table.where("rating IS NOT NULL")))
    return {r.review_id: r.predicted_rating for r in found.collect()}


def test_a_rating_never_changes_its_own_prediction(spark):
    ratings = [1, 1, 2, 2, None, 3, 3, 4, 4, 4, 5, 5, 5, 5]
    before = predictions(spark, ratings)
    assert sorted(before) == list(range(len(ratings)))
    assert before[0] < 2 < 4 < before[13] <= 5
    for changed in (0, 7):
        after = predictions(spark, [0 if i == changed else rating for i, rating in enumerate(ratings)])
        assert after[changed] == before[changed]
        assert after != before


@pytest.mark.parametrize("ratings, expected", [([None, None], [2.5, 2.5]), ([4] * 9, [4.0] * 9), ([3, None], [2.5, 3.0]), ([], [])])
def test_few_or_equal_ratings(spark, ratings, expected):
    assert list(dict(sorted(predictions(spark, ratings).items())).values()) == pytest.approx(expected)


def test_the_model_beats_the_mean_and_is_saved(spark, sf001, tmp_path):
    output = str(tmp_path / "model")
    predicted = learning.train_rating_model(spark, sf001, output)
    assert predicted.count() == jobs.latest_reviews(spark, sf001).count()
    assert predicted.where("predicted_rating IS NULL OR predicted_rating NOT BETWEEN 0 AND 5").count() == 0
    errors = {r.way: float(r.root_mean_square) for r in spark.read.option("header", True).csv(f"{output}/errors").collect()}
    assert errors["model"] < 0.9 * errors["mean"] and errors["model"] < errors["rule"]
    assert LinearRegressionModel.load(f"{output}/model").transform(spark.read.parquet(f"{output}/features")).count() == predicted.count()


@pytest.mark.parametrize("job, profile", [(jobs.sentiment_bing, BING), (jobs.rating_ordinal, ORDINAL)])
def test_scoring_jobs_report_from_the_table_they_write(spark, sf0001, tmp_path, job, profile):
    output = str(tmp_path / "out")
    scored = job(spark, sf0001, output)
    assert all(path.startswith(f"file://{output}/scores") for path in scored.inputFiles())
    report = spark.read.option("header", True).csv(f"{output}/report")
    [whole] = report.where("part = 'all'").collect()
    want = evaluation.accuracy(jobs.scoring_job(jobs.ReviewTables.from_folder(spark, sf0001), profile)).first()
    assert [int(whole.hits), int(whole.misses), int(whole.n_reviews), float(whole.accuracy)] == [want.hits, want.misses, want.total, want.accuracy]
    by_rating = {r.rating: (r.n_reviews, float(r.mean_abs_error)) for r in report.where("part = 'rating' AND rating IS NOT NULL").collect()}
    assert by_rating == {str(r.rating): (str(r.n_reviews), r.mean_abs_error) for r in evaluation.mae_by_rating(scored).where("rating IS NOT NULL").collect()}
    shares = {r.residual: float(r.share) for r in report.where("part = 'residual' AND share > 0.01").collect()}
    assert shares == {None if r.residual is None else str(r.residual): r.share for r in evaluation.error_share(scored).collect()}
    missed = report.where("part = 'outcome'").agg(F.sum("misses"), F.sum("n_reviews")).first()
    assert tuple(missed) == (want.misses, want.total)
