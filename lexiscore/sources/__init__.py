"""Readers: the landed crawl table, the word lists, review CSV exports and word-list files."""

from lexiscore.sources.csv_reviews import (
    REVIEW_CSV_SCHEMA,
    prepare_review_export,
    read_first_available,
    read_reviews_csv,
)
from lexiscore.sources.lexicon_files import load_lexicon_file
from lexiscore.sources.tables import (
    EMOTION_SCHEMA,
    GRADED_SCHEMA,
    POLARITY_SCHEMA,
    REVIEW_CRAWL_SCHEMA,
    STOP_WORDS_SCHEMA,
    ReviewTables,
    default_stop_words,
    read_review_crawl,
)

__all__ = [
    "REVIEW_CSV_SCHEMA",
    "prepare_review_export",
    "read_first_available",
    "read_reviews_csv",
    "load_lexicon_file",
    "EMOTION_SCHEMA",
    "GRADED_SCHEMA",
    "POLARITY_SCHEMA",
    "REVIEW_CRAWL_SCHEMA",
    "STOP_WORDS_SCHEMA",
    "ReviewTables",
    "default_stop_words",
    "read_review_crawl",
]
