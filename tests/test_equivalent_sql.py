"""Each job equals its step-by-step DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from lexiscore.plans import equivalent_sql as q
from lexiscore.plans import jobs, streams
from tests.conftest import data_root
from tests.frames import duckdb_frame, rows_of, spark_rows

CASES = {
    "prepare_reviews": (jobs.prepare_reviews, q.PREPARED_REVIEWS_SQL),
    "tokenize": (jobs.tokenize, q.TOKENS_SQL),
    "content_tokens": (jobs.content_tokens, q.CONTENT_TOKENS_SQL),
    "load_stop_words": (jobs.load_stop_words, q.STOP_WORD_SET_SQL),
    "scrub_text": (jobs.scrub_text, q.SCRUBBED_TEXT_SQL),
    "tokenize_regex": (jobs.tokenize_regex, q.WHITESPACE_TOKENS_SQL),
    "sentiment_bing": (jobs.sentiment_bing, q.SCORED_REVIEWS_BING_SQL),
    "sentiment_afinn": (jobs.sentiment_afinn, q.SCORED_REVIEWS_AFINN_SQL),
    "sentiment_nrc": (jobs.sentiment_nrc, q.SCORED_REVIEWS_NRC_SQL),
    "rating_ordinal": (jobs.rating_ordinal, q.SCORED_REVIEWS_ORDINAL_SQL),
    "accuracy_bing": (jobs.accuracy_bing, q.ACCURACY_BING_SQL),
    "accuracy_afinn": (jobs.accuracy_afinn, q.ACCURACY_AFINN_SQL),
    "accuracy_nrc": (jobs.accuracy_nrc, q.ACCURACY_NRC_SQL),
    "misclassified_afinn": (jobs.misclassified_afinn, q.MISCLASSIFIED_AFINN_SQL),
    "misclassified_nrc": (jobs.misclassified_nrc, q.MISCLASSIFIED_NRC_SQL),
    "mae_by_rating": (jobs.mae_by_rating, q.MAE_BY_RATING_SQL),
    "error_share": (jobs.error_share, q.ERROR_SHARE_SQL),
    "ordinal_confusion": (jobs.ordinal_confusion, q.ORDINAL_CONFUSION_SQL),
    "confusion_matrix": (jobs.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    "prediction_distribution": (jobs.prediction_distribution, q.PREDICTION_DISTRIBUTION_SQL),
    "profile_comparison": (jobs.profile_comparison, q.PROFILE_COMPARISON_SQL),
    "score_cutoff_tuning": (jobs.score_cutoff_tuning, q.SCORE_CUTOFF_TUNING_SQL),
    "rating_distribution": (jobs.rating_distribution, q.RATING_DISTRIBUTION_SQL),
    "label_distribution": (jobs.label_distribution, q.LABEL_DISTRIBUTION_SQL),
    "review_word_counts": (jobs.review_word_counts, q.REVIEW_WORD_COUNTS_SQL),
    "mean_word_count_by_rating": (jobs.mean_word_count_by_rating, q.MEAN_WORD_COUNT_BY_RATING_SQL),
    "mean_word_count_by_label": (jobs.mean_word_count_by_label, q.MEAN_WORD_COUNT_BY_LABEL_SQL),
    "lexicon_profile": (jobs.lexicon_profile, q.LEXICON_PROFILE_SQL),
    "lexicon_conflicts": (jobs.lexicon_conflicts, q.LEXICON_CONFLICTS_SQL),
    "stop_word_overlap": (jobs.stop_word_overlap, q.STOP_WORD_OVERLAP_SQL),
    "latest_reviews": (jobs.latest_reviews, q.LATEST_REVIEWS_SQL),
    "crawl_file_audit": (jobs.crawl_file_audit, q.CRAWL_FILE_AUDIT_SQL),
    "preview_reviews": (jobs.preview_reviews, q.PREVIEW_REVIEWS_SQL),
    "polarity_counts": (jobs.polarity_counts, q.POLARITY_COUNTS_SQL),
    "valued_tokens": (jobs.valued_tokens, q.VALUED_TOKENS_SQL),
    "preview_valued_tokens": (jobs.preview_valued_tokens, q.PREVIEW_VALUED_TOKENS_SQL),
    "column_summary": (jobs.column_summary, q.COLUMN_SUMMARY_SQL),
    "value_by_rating": (jobs.value_by_rating, q.VALUE_BY_RATING_SQL),
    "score_current_reviews": (jobs.score_current_reviews, q.SCORE_CURRENT_REVIEWS_SQL),
    "hotel_sentiment": (jobs.hotel_sentiment, q.HOTEL_SENTIMENT_SQL),
    "lexicon_coverage": (jobs.lexicon_coverage, q.LEXICON_COVERAGE_SQL),
    "score_histogram": (jobs.score_histogram, q.SCORE_HISTOGRAM_SQL),
    "residual_histogram": (jobs.residual_histogram, q.RESIDUAL_HISTOGRAM_SQL),
    "abs_error_histogram": (jobs.abs_error_histogram, q.ABS_ERROR_HISTOGRAM_SQL),
    "hotel_sentiment_trend": (jobs.hotel_sentiment_trend, q.HOTEL_SENTIMENT_TREND_SQL),
    "rating_drift": (jobs.rating_drift, q.RATING_DRIFT_SQL),
    "word_contributions": (jobs.word_contributions, q.WORD_CONTRIBUTIONS_SQL),
    "lexicon_gap_words": (jobs.lexicon_gap_words, q.LEXICON_GAP_WORDS_SQL),
    "stream_score_rows": (streams.stream_score_rows, q.STREAM_SCORE_ROWS_SQL),
    "daily_accuracy_stream": (streams.daily_accuracy_stream, q.DAILY_ACCURACY_SQL),
    "incremental_scoring": (streams.incremental_scoring, q.SCORE_CURRENT_REVIEWS_SQL),
    "upsert_current_reviews": (streams.upsert_current_reviews, q.LATEST_REVIEWS_SQL),
}


# sf0.01 is a regular scale folder; "odd" is a small copy with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    result = job(spark, path)
    expected = duckdb_frame(path, sql)
    columns = result.columns
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = spark_rows(result, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
