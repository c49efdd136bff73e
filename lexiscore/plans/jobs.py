"""Batch jobs over the review tables.

Each public function takes a SparkSession and the folder holding the input
tables (``review_crawl``, ``polarity_lexicon``, ``graded_lexicon``,
``emotion_lexicon``, ``stop_words`` as Parquet) and returns a DataFrame;
nothing is collected.  Jobs with an ``output`` also keep their tables below that
folder, which must not exist yet (by default a new one in the checkpoint folder).  Records are keyed by their position in the scan;
jobs that show per-record results label them with the record's number in
file order by joining the narrow numbering table, and jobs that show the
text or tokens with ids number the records themselves (``prepare_reviews``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscore.functions.profiles import ALL_PROFILES, BINARY_PROFILES, AFINN, BING, NRC, ORDINAL, Profile
from lexiscore.functions.recode import binary_label
from lexiscore.functions.text import is_digits, word_tokens
from lexiscore.functions.time import utc_month
from lexiscore.operators import evaluation, profiling, reviews, scoring, tokens
from lexiscore.operators.histogram import histogram
from lexiscore.operators.smoothing import smooth
from lexiscore.operators.vocabulary import Vocabulary, scoring_vocabulary
from lexiscore.session import broadcast_if_small, scratch_path, spread
from lexiscore.sources.tables import ReviewTables

SCORED_COLUMNS = ("id", "rating", "label", "word_count", "score", "prediction", "residual")
CURRENT_SCORE_COLUMNS = (
    "review_id", "hotel_id", "rating", "label", "word_count",
    "score_bing", "prediction_bing", "score_afinn", "prediction_afinn",
    "score_nrc", "prediction_nrc", "score_ordinal", "prediction_ordinal",
)
STAR_RATINGS = (0, 1, 2, 3, 4, 5)


# ---------------------------------------------------------------------------
# shared building blocks


def vocabulary(tables: ReviewTables, profiles: Sequence[Profile], with_stop_words: bool = True) -> Vocabulary:
    """The per-word lookup (stop flag and per-profile values) for ``profiles``."""
    lexicons = {p.lexicon: tables.lexicon(p.lexicon) for p in profiles}
    return scoring_vocabulary(lexicons, profiles, tables.stop_words if with_stop_words else None)


def keyed_records(tables: ReviewTables) -> DataFrame:
    """Every landed record with its row key (see ``reviews.row_key``)."""
    crawl = tables.crawl.select(
        reviews.row_key().alias("record"),
        "review",
        "rating",
        binary_label(F.col("rating")).alias("label"),
    )
    return spread(crawl)


def numbered_records(tables: ReviewTables, rebalance: bool = True) -> DataFrame:
    """Every landed record numbered 1..n in file order, with its label."""
    return reviews.prepare_reviews(tables.crawl, rebalance=rebalance)


def summarize_records(tables: ReviewTables, approximate: bool = False) -> DataFrame:
    """``profiling.column_summary`` of the numbered records: id, review, rating, label.

    The numbers are 1 to n whatever the order, so no record needs its own here.
    Of the text only whether it is missing counts.
    """
    review = F.when(F.col("review").isNotNull(), F.lit("")).alias("review")
    records = tables.crawl.select(review, "rating", binary_label(F.col("rating")).alias("label"))
    ids = tables.spark.range(1, tables.crawl.count() + 1)
    summary = profiling.column_summary(ids, ["id"], approximate)
    return summary.unionByName(profiling.column_summary(records, ["review", "rating", "label"], approximate))


def record_stats(tables: ReviewTables, profiles: Sequence[Profile], keep_all_records: bool = False) -> DataFrame:
    """Per-record token statistics (see ``scoring.token_stats``), keyed by row key."""
    vocab = vocabulary(tables, profiles)
    return scoring.token_stats(
        keyed_records(tables), ["record", "rating", "label"], vocab, profiles, keep_all_records=keep_all_records
    )


def with_record_ids(tables: ReviewTables, per_record: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Replace the row key of per-record results by the record's number in file order.

    Both sides hold about one row per record, so numbering never moves the
    review text.  ``numbers`` lets several results share one numbering.
    """
    numbers = reviews.record_numbers(tables.crawl) if numbers is None else numbers
    return per_record.join(numbers, "record").drop("record")


def scoring_job(tables: ReviewTables, profile: Profile) -> DataFrame:
    """The scored-review table of one profile, one row per numbered record with content tokens."""
    rows = with_record_ids(tables, job_rows(tables, profile))
    columns = [c for c in SCORED_COLUMNS if not (profile.ordinal and c == "label")]
    return rows.select(*columns)


def job_rows(tables: ReviewTables, profile: Profile) -> DataFrame:
    """The rows of one scoring job without record ids (for evaluation tables)."""
    stats = record_stats(tables, [profile])
    return scoring.scored_rows(stats, profile, ["record", "rating", "label"])


def stacked_job_rows(tables: ReviewTables, profiles: Sequence[Profile]) -> DataFrame:
    """The rows of several scoring jobs tagged with ``profile``, from one tokenizing pass."""
    stats = record_stats(tables, profiles)
    return scoring.stacked_rows(stats, profiles, ["record", "rating", "label"])


def _load(spark: SparkSession, folder: str) -> ReviewTables:
    return ReviewTables.from_folder(spark, folder)


def _in_key_order(df: DataFrame, *keys: str) -> DataFrame:
    """Sort a small result by its keys, NULL last, as grouped tables are read.

    Only for outputs bounded by their number of groups (profiles, ratings,
    labels, bins): the finished rows are gathered into one partition and
    sorted there, which costs no extra sampling job.
    """
    return df.repartition(1).sortWithinPartitions(*[F.asc_nulls_last(k) for k in keys])


# ---------------------------------------------------------------------------
# preparing and tokenizing


def prepare_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records numbered densely in file order, with the binary label."""
    return numbered_records(_load(spark, folder), rebalance=False).select("id", "review_id", "review", "rating", "label")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence of every numbered record: id, pos, word."""
    return tokens.tokenize(numbered_records(_load(spark, folder)))


def content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens minus stop words, with the record's rating and label."""
    tables = _load(spark, folder)
    toks = tokens.tokenize(numbered_records(tables), carry=("rating", "label"))
    return tokens.remove_stop_words(toks, tables.stop_words).select("id", "pos", "word", "rating", "label")


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stop words over all lists with the number of lists naming each."""
    return tokens.stop_word_set(_load(spark, folder).stop_words)


def scrub_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review text without short links and ``&amp;``, per numbered record."""
    return tokens.scrub_text(numbered_records(_load(spark, folder)))


WHITESPACE = r"\s+"


def tokenize_regex(spark: SparkSession, folder: str, separator: str = WHITESPACE) -> DataFrame:
    """The separator-pattern tokenizer (white space by default) over every numbered record."""
    return tokens.tokenize_regex(numbered_records(_load(spark, folder)), separator)


# ---------------------------------------------------------------------------
# scoring jobs


def write_scores(scored: DataFrame, output: str) -> DataFrame:
    """Write a scored table to ``output`` once, and from the stored rows its error tables; the stored rows are returned.

    ``scores`` is Parquet, ``report`` headed CSV (see ``evaluation.error_report``).
    """
    scored.write.parquet(f"{output}/scores")
    stored = scored.sparkSession.read.parquet(f"{output}/scores")
    report = _in_key_order(evaluation.error_report(stored), "part", "rating", "prediction", "residual")
    report.write.option("header", True).csv(f"{output}/report")
    return stored


def _scored_and_reported(spark: SparkSession, folder: str, output: str | None, profile: Profile) -> DataFrame:
    return write_scores(scoring_job(_load(spark, folder), profile), output or scratch_path(spark, f"scored-{profile.name}"))


def sentiment_bing(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Polarity-list job: share of positive matches, positive when above one half; writes scores and report."""
    return _scored_and_reported(spark, folder, output, BING)


def sentiment_afinn(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Graded-list job scored by sign, digit tokens dropped; writes scores and report."""
    return _scored_and_reported(spark, folder, output, AFINN)


def sentiment_nrc(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Emotion-list job: every tag of a matched word votes; writes scores and report."""
    return _scored_and_reported(spark, folder, output, NRC)


def rating_ordinal(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Star-rating job: 0-5 recode of the graded list, stars by ceiling; writes scores and report."""
    return _scored_and_reported(spark, folder, output, ORDINAL)


def polarity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative polarity matches per numbered record."""
    tables = _load(spark, folder)
    counts = scoring.polarity_counts(record_stats(tables, [BING]), BING, key="record")
    return with_record_ids(tables, counts).select("id", "n_positive", "n_negative", "positive_share")


def valued_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Content tokens with their polarity value, unmatched ones filled with the record mean.

    The text moves once, to meet its record's number.  A merge join leaves it
    partitioned by record, which is what the mean over a record's tokens needs.
    """
    tables = _load(spark, folder)
    numbers = reviews.record_numbers(tables.crawl).hint("merge")
    records = tables.crawl.select(reviews.row_key().alias("key"), "review", "rating", binary_label(F.col("rating")).alias("label"))
    toks = tokens.tokenize(records.join(numbers, F.col("key") == F.col("record")), carry=("record", "rating", "label"))
    content = tokens.remove_stop_words(toks, tables.stop_words)
    valued = scoring.valued_tokens(content, tables.polarity, BING, key="record")
    return valued.select("id", "pos", "word", "rating", "label", "value")


PREVIEW_ROWS = 6


def preview_valued_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The first six valued tokens by id, pos and value.

    They come from the first records that have content tokens, so only those
    are processed: a few records to begin with, and more while they give too
    few rows.
    """
    tables = _load(spark, folder)
    place = F.struct("crawl_file", "line_no")
    records = 8
    while True:
        known = tables.crawl.select(place.alias("place")).orderBy("place").limit(records)
        last, found = known.agg(F.max("place"), F.count(F.lit(1))).first()
        preview = _valued_tokens_until(tables, last.crawl_file if last else "", last.line_no if last else 0)
        if found < records or preview.count() == PREVIEW_ROWS:
            return preview
        records *= 16


def _valued_tokens_until(tables: ReviewTables, crawl_file: str, line_no: int) -> DataFrame:
    """The first valued tokens of the records up to a place in the landed files."""
    upto = (F.col("crawl_file") < crawl_file) | ((F.col("crawl_file") == crawl_file) & (F.col("line_no") <= line_no))
    # Implied by the condition, and simple enough for Parquet to skip row groups by it.
    first = tables.crawl.where((F.col("crawl_file") <= crawl_file) & upto).select(
        reviews.row_key().alias("record"), "crawl_file", "line_no", "review", binary_label(F.col("rating")).alias("label")
    )
    toks = tokens.tokenize(first, key="record", carry=("crawl_file", "line_no", "label"))
    valued = scoring.valued_tokens(tokens.remove_stop_words(toks, tables.stop_words), tables.polarity, BING, key="record")
    preview = valued.orderBy("crawl_file", "line_no", "record", "pos", "value").limit(PREVIEW_ROWS)
    numbers = first.select("record", F.row_number().over(Window.orderBy("crawl_file", "line_no", "record")).cast("long").alias("id"))
    return preview.join(broadcast_if_small(numbers), "record").orderBy("id", "pos", "value").select("id", "label", "value", "word")


def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The six numbered records with the smallest ids."""
    first = _load(spark, folder).crawl.select("crawl_file", "line_no", "rating").orderBy("crawl_file", "line_no").limit(6)
    # Six rows, so one window numbers them.
    number = F.row_number().over(Window.orderBy("crawl_file", "line_no")).cast("long")
    return first.select("rating", number.alias("id"), binary_label(F.col("rating")).alias("label"))


# ---------------------------------------------------------------------------
# evaluation


def accuracy_bing(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, misses, total and accuracy of the polarity-list job."""
    return evaluation.accuracy(job_rows(_load(spark, folder), BING))


def accuracy_afinn(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, misses, total and accuracy of the graded-list sign job."""
    return evaluation.accuracy(job_rows(_load(spark, folder), AFINN))


def accuracy_nrc(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, misses, total and accuracy of the emotion-list job."""
    return evaluation.accuracy(job_rows(_load(spark, folder), NRC))


def misclassified_afinn(spark: SparkSession, folder: str) -> DataFrame:
    """Misclassified records of the graded-list sign job by rating, label and prediction."""
    return _in_key_order(
        evaluation.misclassified(job_rows(_load(spark, folder), AFINN)),
        "rating", "label", "prediction",
    )


def misclassified_nrc(spark: SparkSession, folder: str) -> DataFrame:
    """Misclassified records of the emotion-list job by rating, label and prediction."""
    return _in_key_order(
        evaluation.misclassified(job_rows(_load(spark, folder), NRC)),
        "rating", "label", "prediction",
    )


def mae_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute star error of the star-rating job per true rating."""
    return _in_key_order(
        evaluation.mae_by_rating(job_rows(_load(spark, folder), ORDINAL)),
        "rating",
    )


def error_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of star-rating records per signed error, errors above one percent only."""
    return _in_key_order(
        evaluation.error_share(job_rows(_load(spark, folder), ORDINAL)),
        "residual",
    )


def ordinal_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Star-rating records per true rating and predicted stars."""
    return _in_key_order(
        evaluation.confusion(job_rows(_load(spark, folder), ORDINAL), ["rating", "prediction"]),
        "rating", "prediction",
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Label-by-prediction counts of the three binary jobs."""
    rows = stacked_job_rows(_load(spark, folder), BINARY_PROFILES)
    return _in_key_order(
        evaluation.confusion(rows, ["profile", "label", "prediction"]),
        "profile", "label", "prediction",
    )


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Scored records per predicted class for each of the four jobs."""
    rows = stacked_job_rows(_load(spark, folder), ALL_PROFILES)
    return _in_key_order(
        evaluation.confusion(rows, ["profile", "prediction"]),
        "profile", "prediction",
    )


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Scored records, hits, misses, accuracy and mean absolute error of the four jobs side by side."""
    return _in_key_order(
        evaluation.profile_comparison(stacked_job_rows(_load(spark, folder), ALL_PROFILES)),
        "profile",
    )


def score_cutoff_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Per binary job, the score cutoff with the most hits against the fixed one-half rule."""
    return _in_key_order(
        evaluation.cutoff_tuning(stacked_job_rows(_load(spark, folder), BINARY_PROFILES)),
        "profile",
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram of the unrounded score of each of the four jobs."""
    rows = stacked_job_rows(_load(spark, folder), ALL_PROFILES)
    return _in_key_order(
        histogram(rows, "score", ["profile"]),
        "profile", "bin",
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram of the signed residual of each binary job."""
    rows = stacked_job_rows(_load(spark, folder), BINARY_PROFILES)
    return _in_key_order(
        histogram(rows, "residual", ["profile"]),
        "profile", "bin",
    )


def abs_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histogram of the absolute star error of the star-rating job."""
    rows = job_rows(_load(spark, folder), ORDINAL)
    return _in_key_order(
        histogram(rows.select(F.abs("residual").alias("abs_error")), "abs_error"),
        "bin",
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: records, scored records, content tokens, matches, lookup rows, fallbacks and ties."""
    stats = record_stats(_load(spark, folder), ALL_PROFILES, keep_all_records=True)
    result = profiling.lexicon_coverage(stats, ALL_PROFILES)
    return _in_key_order(result, "profile")


# ---------------------------------------------------------------------------
# exploring the input


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records per star rating."""
    return _in_key_order(
        profiling.distribution(_load(spark, folder).crawl, "rating"),
        "rating",
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records per positive/negative label."""
    crawl = _load(spark, folder).crawl
    return _in_key_order(
        profiling.distribution(crawl.select(binary_label(F.col("rating")).alias("label")), "label"),
        "label",
    )


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Content tokens per numbered record, with and without digit-only tokens."""
    tables = _load(spark, folder)
    stats = record_stats(tables, [], keep_all_records=True)
    counts = with_record_ids(tables, profiling.word_counts(stats, ["record", "rating"]))
    return counts.select("id", "rating", "word_count", "word_count_no_digits")


def _record_word_counts(tables: ReviewTables) -> DataFrame:
    stats = record_stats(tables, [], keep_all_records=True)
    return profiling.word_counts(stats, ["record", "rating", "label"])


def mean_word_count_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean content-token count per rating, strict and over known counts, for both digit rules."""
    return _in_key_order(
        profiling.mean_word_count(_record_word_counts(_load(spark, folder)), "rating"),
        "digits_kept", "rating",
    )


def mean_word_count_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Mean content-token count per label, strict and over known counts, for both digit rules."""
    return _in_key_order(
        profiling.mean_word_count(_record_word_counts(_load(spark, folder)), "label"),
        "digits_kept", "label",
    )


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and 90th percentile of review length per rating."""
    counts = _record_word_counts(_load(spark, folder))
    return _in_key_order(
        profiling.approx_quantiles_by(counts, "rating", "word_count", (0.5, 0.9), ("p50", "p90")),
        "rating",
    )


def length_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed mean review length (digit-only tokens dropped) by star rating."""
    means = profiling.mean_length_errors(_record_word_counts(_load(spark, folder)), "rating")
    return smooth(means, "rating", "mean_word_count", "standard_error")


def count_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed number of ordinal-scored records by star rating."""
    per_rating = evaluation.confusion(job_rows(_load(spark, folder), ORDINAL), ["rating"])
    # The standard error of a count is its square root.
    return smooth(per_rating.withColumn("standard_error", F.sqrt("n_reviews")), "rating", "n_reviews", "standard_error")


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the numbered review table: rows, NULLs, min, exact quartiles, mean, max."""
    return _in_key_order(summarize_records(_load(spark, folder)), "column")


def approx_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The column summary with sketch-based quartiles, for very large tables."""
    return _in_key_order(summarize_records(_load(spark, folder), approximate=True), "column")


def value_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal content tokens per recoded graded value and star rating."""
    tables = _load(spark, folder)
    toks = keyed_records(tables).select(
        "rating", F.explode(word_tokens(F.col("review"))).alias("word")
    )
    content = tokens.remove_stop_words(toks, tables.stop_words).where(~is_digits(F.col("word")))
    result = profiling.value_by_rating(content, tables.graded, ORDINAL, STAR_RATINGS)
    return _in_key_order(result, "value")


# ---------------------------------------------------------------------------
# word lists


def lexicon_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Word-list rows per class before and after each recode."""
    t = _load(spark, folder)
    return _in_key_order(
        profiling.lexicon_profile(t.polarity, t.graded, t.emotion),
        "lexicon", "stage", "class",
    )


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Words listed more than once in a word list and whether their rows disagree."""
    t = _load(spark, folder)
    return profiling.lexicon_conflicts(t.polarity, t.graded, t.emotion)


def stop_word_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Stop words that are also sentiment words, per word list."""
    t = _load(spark, folder)
    return profiling.stop_word_overlap(
        t.stop_words, {"polarity": t.polarity, "graded": t.graded, "emotion": t.emotion}
    )


# ---------------------------------------------------------------------------
# current versions of reviews


def latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every review: newest by capture time, file and line."""
    return reviews.latest_versions(_load(spark, folder).crawl)


def crawl_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, distinct records, repeated deliveries, reviews and capture range."""
    return reviews.crawl_file_audit(_load(spark, folder).crawl)


def current_records(tables: ReviewTables) -> DataFrame:
    """Per review_id, the row key and columns of its current version, from narrow columns only.

    The newest version by (crawled_at, crawl_file, line_no) wins; copies of it
    are identical, so the greatest row key breaks the tie.  The text is not
    read here.
    """
    narrow = tables.crawl.select(
        reviews.row_key().alias("record"), "review_id", "hotel_id", "rating", *reviews.VERSION_ORDER
    )
    newest = reviews.newest_per_key(narrow, "review_id", (*reviews.VERSION_ORDER, "record"))
    return newest.select("record", "review_id", "hotel_id", "rating", binary_label(F.col("rating")).alias("label"))


def score_current(tables: ReviewTables, profiles: Sequence[Profile] = ALL_PROFILES) -> DataFrame:
    """Scores of every review's current version under ``profiles``, one row per review_id.

    Records are scored straight from the scan and the current versions are
    chosen from narrow columns; the two one-row-per-record tables are joined
    on the row key, so no review text is shuffled.  Superseded versions are
    tokenized too, which costs a few percent of extra work instead of a
    shuffle of the whole text.
    """
    stats = scoring.token_stats(
        keyed_records(tables), ["record"], vocabulary(tables, profiles), profiles, keep_all_records=True
    )
    out = [F.nullif(F.col("word_count"), F.lit(0)).alias("word_count")]
    for p in profiles:
        cols = scoring.profile_result(p)
        out += [cols["score"].alias(f"score_{p.name}"), cols["prediction"].alias(f"prediction_{p.name}")]
    scored = stats.select("record", *out)
    return current_records(tables).join(scored, "record").drop("record")


def score_current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Current review versions scored under all four jobs, one row per review."""
    return score_current(_load(spark, folder)).select(*CURRENT_SCORE_COLUMNS)


def hotel_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: current reviews, scored ones, mean stars, mean polarity score, positive share, agreement."""
    scored = score_current(_load(spark, folder), [BING])
    is_scored = F.col("score_bing").isNotNull()
    n_scored = F.count_if(is_scored).cast("double")
    return scored.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(is_scored).alias("n_scored"),
        F.avg("rating").alias("mean_rating"),
        F.avg("score_bing").alias("mean_score"),
        F.try_divide(F.count_if(is_scored & (F.col("prediction_bing") == 1)).cast("double"), n_scored).alias(
            "positive_share"
        ),
        F.try_divide(
            F.count_if(is_scored & (F.col("prediction_bing") == F.col("label"))).cast("double"), n_scored
        ).alias("accuracy"),
    )


# ---------------------------------------------------------------------------
# further analyses of the crawl


def _keyed_with(tables: ReviewTables, *extra: str) -> DataFrame:
    """Landed records with a row key, the label and extra crawl columns."""
    crawl = tables.crawl.select(
        reviews.row_key().alias("record"),
        *extra,
        "review",
        "rating",
        binary_label(F.col("rating")).alias("label"),
    )
    return spread(crawl)


def hotel_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel and capture month (UTC): landed records, polarity scores and their agreement with labels.

    Every landed record counts in the month it was captured, repeated
    deliveries included, so the table follows what the crawler saw.
    """
    tables = _load(spark, folder)
    records = _keyed_with(tables, "hotel_id", utc_month(F.col("crawled_at")).alias("month"))
    keys = ["record", "hotel_id", "month", "rating", "label"]
    stats = scoring.token_stats(records, keys, vocabulary(tables, [BING]), [BING], keep_all_records=True)
    cols = scoring.profile_result(BING)
    scored = stats.select("hotel_id", "month", "rating", "label", cols["score"].alias("score"), cols["prediction"].alias("prediction"))
    n_scored = F.count("score")
    return scored.groupBy("hotel_id", "month").agg(
        F.count(F.lit(1)).alias("n_records"),
        n_scored.alias("n_scored"),
        F.avg("rating").alias("mean_rating"),
        F.avg("score").alias("mean_score"),
        F.try_divide(F.count_if(F.col("prediction") == 1).cast("double"), n_scored.cast("double")).alias("positive_share"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"), n_scored.cast("double")).alias("accuracy"),
    )


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-crawled review: its first and latest version's rating and polarity score.

    Versions are distinct (crawled_at, crawl_file, line_no); repeated
    deliveries of one version count once.  Reviews seen in one version only
    are left out.  First and latest are combinable min/max aggregates, so a
    review crawled very often never sits in one task whole.
    """
    tables = _load(spark, folder)
    records = _keyed_with(tables, "review_id", "crawled_at", "crawl_file", "line_no")
    keys = ["record", "review_id", "crawled_at", "crawl_file", "line_no", "rating", "label"]
    stats = scoring.token_stats(records, keys, vocabulary(tables, [BING]), [BING], keep_all_records=True)
    versions = stats.select(
        "review_id", "crawled_at", "crawl_file", "line_no", "rating", scoring.profile_score(BING).alias("score")
    ).dropDuplicates(["review_id", "crawled_at", "crawl_file", "line_no"])
    version = F.struct("crawled_at", "crawl_file", "line_no", "rating", "score")
    per_review = versions.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(version).alias("first"), F.max(version).alias("latest")
    )
    return per_review.where(F.col("n_versions") > 1).select(
        "review_id",
        "n_versions",
        F.col("first.crawled_at").alias("first_crawled_at"),
        F.col("latest.crawled_at").alias("latest_crawled_at"),
        F.col("first.rating").alias("first_rating"),
        F.col("latest.rating").alias("latest_rating"),
        (F.col("latest.rating") - F.col("first.rating")).alias("rating_change"),
        F.col("first.score").alias("first_score"),
        F.col("latest.score").alias("latest_score"),
        (F.col("latest.score") - F.col("first.score")).alias("score_change"),
    )


def _marked_words(records: DataFrame) -> DataFrame:
    """``label, word, first`` per token; ``first`` is true for one token of every distinct word of a record.

    Equal words of a record stand next to each other once its words are sorted,
    so records per word are counted without grouping by record.
    """
    words = records.select("label", F.array_sort(word_tokens(F.col("review"))).alias("words"))
    before = lambda i: F.try_element_at("words", F.greatest(i, F.lit(1)))
    marked = F.transform("words", lambda word, i: F.struct(word.alias("word"), ((i == 0) | (before(i) != word)).alias("first")))
    return words.select("label", F.explode(marked).alias("token")).select("label", "token.*")


def word_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per polarity-list word found in reviews: its list rows, occurrences and the labels of the records using it.

    One combinable aggregate by word, so a very common word is spread over tasks.
    """
    tables = _load(spark, folder)
    total, rows = "bing_sum", "bing_rows"
    matched = _marked_words(keyed_records(tables)).join(vocabulary(tables, [BING]).words, "word")
    return matched.where(F.col("is_stop").isNull() & F.col(rows).isNotNull()).groupBy("word").agg(
        F.max(total).alias("positive_rows"),
        (F.max(rows) - F.max(total)).alias("negative_rows"),
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_if("first").alias("n_records"),
        F.count_if(F.col("first") & (F.col("label") == 1)).alias("n_positive_label_records"),
        F.count_if(F.col("first") & (F.col("label") == 0)).alias("n_negative_label_records"),
    )


def lexicon_gap_words(spark: SparkSession, folder: str) -> DataFrame:
    """Content words of negative-label records that no word list covers, with occurrences and records.

    Candidates for growing the word lists: tokens that are neither stop words
    nor digit-only and match none of the three lists.  Words are counted first,
    so the lists are matched once per distinct word.
    """
    tables = _load(spark, folder)
    counts = _marked_words(keyed_records(tables).where(F.col("label") == 0)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if("first").alias("n_reviews")
    )
    listed = vocabulary(tables, ALL_PROFILES).words.select("word")
    return counts.where(~is_digits(F.col("word"))).join(listed, "word", "left_anti")
