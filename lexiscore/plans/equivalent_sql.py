"""DuckDB SQL that states, step by step, what several jobs return.

The SQL is written the long way the score is defined - tokens joined to the
word list row by row, unmatched tokens filled with their record's mean
through a window, then averaged - so that it checks the fused Spark plans
independently.  It runs over the input tables registered as views
under their own names (``review_crawl``, ``polarity_lexicon``,
``graded_lexicon``, ``emotion_lexicon``, ``stop_words``).

DuckDB's regex engine has no lookaround, so the word pattern below is an
equivalent formulation of ``lexiscore.functions.text.WORD_PATTERN`` built from
alternatives.  It must never be given to Spark: Java's engine recurses on it
and overflows the stack on very long tokens.
"""

from __future__ import annotations

# Word token: runs of letters (with marks, inner apostrophe or period) or of
# digits (with inner period, comma, apostrophe or semicolon), or underscores.
DUCKDB_WORD_PATTERN = r"(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{Nd}(?:[''’.,;]\p{Nd})*|_)+"

# Java lower-cases with full case mapping: dotted capital I becomes i plus a
# combining dot, and a capital sigma ending a word becomes a final sigma.
# DuckDB maps both simply; these replacements make it agree.
def _java_lower(text: str) -> str:
    # Apostrophes, periods and colons are case-ignorable: a letter after them keeps the sigma medial.
    final_sigma = f"regexp_replace({text}, '(\\p{{L}})Σ([\'\'’.:]*(?:[^\\p{{L}}\'\'’.:]|$))', '\\1ς\\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i\u0307'))"


NUMBERED_RECORDS_CTE = """numbered AS (
  SELECT row_number() OVER (ORDER BY crawl_file, line_no) AS id,
         review_id, hotel_id, review, rating, crawled_at, crawl_file, line_no,
         CAST(CASE WHEN rating <= 2 THEN 0 WHEN rating >= 3 THEN 1 END AS INTEGER) AS label
  FROM review_crawl)"""

TOKENS_CTE = f"""token_lists AS (
  SELECT id, rating, label, regexp_extract_all({_java_lower('review')}, '{DUCKDB_WORD_PATTERN}') AS ws FROM numbered),
tokens AS (
  SELECT id, rating, label, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word
  FROM token_lists)"""

CONTENT_CTE = """content AS (
  SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop_words))"""

NO_DIGIT_CONTENT_CTE = """content_no_digits AS (
  SELECT * FROM content WHERE NOT regexp_matches(word, '^\\p{Nd}+$'))"""

PREPARED_REVIEWS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}
SELECT id, review_id, review, rating, label FROM numbered"""

TOKENS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}
SELECT CAST(id AS BIGINT) AS id, pos, word FROM tokens"""

CONTENT_TOKENS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE}
SELECT CAST(id AS BIGINT) AS id, pos, word, rating, label FROM content"""

STOP_WORD_SET_SQL = """SELECT word, count(DISTINCT lexicon) AS n_lists FROM stop_words GROUP BY word"""

SCRUBBED_TEXT_SQL = f"""WITH {NUMBERED_RECORDS_CTE}
SELECT id, regexp_replace(review, 'https://t\\.co/[A-Za-z0-9]+|&amp;', '', 'g') AS review FROM numbered"""

WHITESPACE_TOKENS_SQL = f"""WITH {NUMBERED_RECORDS_CTE},
pieces AS (
  SELECT id, list_filter(string_split_regex({_java_lower('review')}, '\\s+'), lambda x: x <> '') AS ps FROM numbered)
SELECT CAST(id AS BIGINT) AS id, CAST(generate_subscripts(ps, 1) AS INTEGER) AS pos,
       regexp_replace(unnest(ps), '^''', '') AS word
FROM pieces"""

_NEGATIVE_TAGS = "('anger', 'disgust', 'fear', 'negative', 'sadness')"
_STARS = (
    "CASE l.value WHEN -5 THEN 0 WHEN -4 THEN 0 WHEN -3 THEN 1 WHEN -2 THEN 2 WHEN -1 THEN 2 "
    "WHEN 0 THEN 0 WHEN 1 THEN 3 WHEN 2 THEN 4 WHEN 3 THEN 4 WHEN 4 THEN 5 WHEN 5 THEN 5 ELSE l.value END"
)

# profile -> (word list, recoded value of a matched row, drops digit tokens, fallback, ordinal)
_PROFILES = {
    "bing": ("polarity_lexicon", "CASE WHEN l.sentiment = 'negative' THEN 0 ELSE 1 END", False, "0.5", False),
    "afinn": ("graded_lexicon", "CASE WHEN l.value > 0 THEN 1 ELSE 0 END", True, "0.5", False),
    "nrc": ("emotion_lexicon", f"CASE WHEN l.sentiment IN {_NEGATIVE_TAGS} THEN 0 ELSE 1 END", True, "0.5", False),
    "ordinal": ("graded_lexicon", _STARS, True, "2.5", True),
}


def _scored(profile: str, exact_mean: bool = False) -> str:
    """Scored rows of one profile; ``exact_mean`` averages matched values directly."""
    table, value, drop_digits, fallback, ordinal = _PROFILES[profile]
    base = "content_no_digits" if drop_digits else "content"
    if ordinal:
        decision = "CAST(ceil(s.score) AS INTEGER)"
        out = f"w.id, w.rating, w.word_count, s.score, {decision} AS prediction, {decision} - w.rating AS residual"
    else:
        decision = "CAST(CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS INTEGER)"
        out = f"w.id, w.rating, w.label, w.word_count, s.score, {decision} AS prediction, {decision} - w.label AS residual"
    return f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE}, {NO_DIGIT_CONTENT_CTE},
valued AS (
  SELECT c.id, CASE WHEN l.word IS NULL THEN NULL ELSE {value} END AS value
  FROM {base} c LEFT JOIN {table} l ON c.word = l.word),
filled AS (
  SELECT id, coalesce(value, avg(value) OVER (PARTITION BY id), {fallback}) AS value FROM valued),
scores AS ({"SELECT id, coalesce(sum(value) / count(value), " + fallback + ") AS score FROM valued GROUP BY id" if exact_mean else "SELECT id, avg(value) AS score FROM filled GROUP BY id"}),
counts AS (
  SELECT id, any_value(rating) AS rating, any_value(label) AS label, count(*) AS word_count
  FROM {base} GROUP BY id)
SELECT {out} FROM counts w JOIN scores s ON w.id = s.id"""


SCORED_REVIEWS_BING_SQL = _scored("bing")
SCORED_REVIEWS_AFINN_SQL = _scored("afinn")
SCORED_REVIEWS_NRC_SQL = _scored("nrc")
SCORED_REVIEWS_ORDINAL_SQL = _scored("ordinal")


def _accuracy(scored: str) -> str:
    return f"""SELECT count(*) FILTER (WHERE residual = 0) AS hits,
       count(*) FILTER (WHERE residual <> 0) AS misses,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE residual = 0) AS DOUBLE) / nullif(count(*), 0) AS accuracy
FROM ({scored}) j"""


ACCURACY_BING_SQL = _accuracy(SCORED_REVIEWS_BING_SQL)
ACCURACY_AFINN_SQL = _accuracy(SCORED_REVIEWS_AFINN_SQL)
ACCURACY_NRC_SQL = _accuracy(SCORED_REVIEWS_NRC_SQL)


def _misclassified(scored: str) -> str:
    return f"""SELECT rating, label, prediction, count(*) AS n_reviews
FROM ({scored}) j WHERE residual <> 0 GROUP BY rating, label, prediction"""


MISCLASSIFIED_AFINN_SQL = _misclassified(SCORED_REVIEWS_AFINN_SQL)
MISCLASSIFIED_NRC_SQL = _misclassified(SCORED_REVIEWS_NRC_SQL)

MAE_BY_RATING_SQL = f"""SELECT rating, count(*) AS n_reviews, avg(abs(residual)) AS mean_abs_error
FROM ({SCORED_REVIEWS_ORDINAL_SQL}) j GROUP BY rating"""

ERROR_SHARE_SQL = f"""SELECT residual, n_reviews, share FROM (
  SELECT residual, count(*) AS n_reviews,
         CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM ({SCORED_REVIEWS_ORDINAL_SQL}) j GROUP BY residual) t
WHERE share > 0.01"""

ORDINAL_CONFUSION_SQL = f"""SELECT rating, prediction, count(*) AS n_reviews
FROM ({SCORED_REVIEWS_ORDINAL_SQL}) j GROUP BY rating, prediction"""

ALL_JOB_ROWS_SQL = f"""SELECT 'bing' AS profile, rating, label, score, prediction, residual FROM ({SCORED_REVIEWS_BING_SQL}) b
UNION ALL SELECT 'afinn', rating, label, score, prediction, residual FROM ({SCORED_REVIEWS_AFINN_SQL}) a
UNION ALL SELECT 'nrc', rating, label, score, prediction, residual FROM ({SCORED_REVIEWS_NRC_SQL}) n
UNION ALL SELECT 'ordinal', rating,
  CAST(CASE WHEN rating <= 2 THEN 0 WHEN rating >= 3 THEN 1 END AS INTEGER), score, prediction, residual
  FROM ({SCORED_REVIEWS_ORDINAL_SQL}) o"""

CONFUSION_MATRIX_SQL = f"""SELECT profile, label, prediction, count(*) AS n_reviews
FROM ({ALL_JOB_ROWS_SQL}) j WHERE profile <> 'ordinal' GROUP BY profile, label, prediction"""

PREDICTION_DISTRIBUTION_SQL = f"""SELECT profile, prediction, count(*) AS n_reviews
FROM ({ALL_JOB_ROWS_SQL}) j GROUP BY profile, prediction"""

PROFILE_COMPARISON_SQL = f"""SELECT profile, count(*) AS scored,
       count(*) FILTER (WHERE residual = 0) AS hits,
       count(*) FILTER (WHERE residual <> 0) AS misses,
       CAST(count(*) FILTER (WHERE residual = 0) AS DOUBLE) / nullif(count(*), 0) AS accuracy,
       avg(abs(residual)) AS mean_abs_error
FROM ({ALL_JOB_ROWS_SQL}) j GROUP BY profile"""

BINARY_JOB_ROWS_EXACT_SQL = f"""SELECT 'bing' AS profile, score, label FROM ({_scored("bing", True)}) b
UNION ALL SELECT 'afinn', score, label FROM ({_scored("afinn", True)}) a
UNION ALL SELECT 'nrc', score, label FROM ({_scored("nrc", True)}) n"""

SCORE_CUTOFF_TUNING_SQL = f"""WITH rows AS (
  SELECT profile, score, label FROM ({BINARY_JOB_ROWS_EXACT_SQL}) j WHERE label IS NOT NULL),
candidates AS (
  SELECT DISTINCT profile, score AS cutoff FROM rows
  UNION SELECT DISTINCT profile, -1.0 FROM rows),
scored AS (
  SELECT c.profile, c.cutoff,
         count(*) FILTER (WHERE (CASE WHEN r.score > c.cutoff THEN 1 ELSE 0 END) = r.label) AS hits
  FROM candidates c JOIN rows r ON c.profile = r.profile GROUP BY c.profile, c.cutoff),
best AS (
  SELECT profile, arg_min(cutoff, (-hits, cutoff)) AS cutoff, max(hits) AS hits FROM scored GROUP BY profile),
totals AS (
  SELECT profile, count(*) AS n_labeled,
         count(*) FILTER (WHERE (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label) AS fixed_rule_hits
  FROM rows GROUP BY profile)
SELECT b.profile, b.cutoff, b.hits, t.n_labeled, CAST(b.hits AS DOUBLE) / t.n_labeled AS accuracy, t.fixed_rule_hits
FROM best b JOIN totals t USING (profile)"""

RATING_DISTRIBUTION_SQL = """SELECT rating, count(*) AS n_reviews FROM review_crawl GROUP BY rating"""

LABEL_DISTRIBUTION_SQL = """SELECT CAST(CASE WHEN rating <= 2 THEN 0 WHEN rating >= 3 THEN 1 END AS INTEGER) AS label,
       count(*) AS n_reviews
FROM review_crawl GROUP BY 1"""

RECORD_WORD_COUNTS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE}, {NO_DIGIT_CONTENT_CTE},
wc AS (SELECT id, count(*) AS n FROM content GROUP BY id),
wcn AS (SELECT id, count(*) AS n FROM content_no_digits GROUP BY id)
SELECT r.id, r.rating, r.label, wc.n AS word_count, wcn.n AS word_count_no_digits
FROM numbered r LEFT JOIN wc ON r.id = wc.id LEFT JOIN wcn ON r.id = wcn.id"""

REVIEW_WORD_COUNTS_SQL = f"""SELECT id, rating, word_count, word_count_no_digits FROM ({RECORD_WORD_COUNTS_SQL}) c"""


def _mean_word_count(key: str) -> str:
    return f"""WITH c AS ({RECORD_WORD_COUNTS_SQL}),
long AS (SELECT TRUE AS digits_kept, {key}, word_count AS wc FROM c
         UNION ALL SELECT FALSE, {key}, word_count_no_digits FROM c)
SELECT digits_kept, {key}, count(*) AS n_reviews, count(*) FILTER (WHERE wc IS NULL) AS n_missing,
       CASE WHEN count(wc) = count(*) THEN avg(wc) END AS mean_word_count,
       avg(wc) AS mean_known_word_count
FROM long GROUP BY digits_kept, {key}"""


MEAN_WORD_COUNT_BY_RATING_SQL = _mean_word_count("rating")
MEAN_WORD_COUNT_BY_LABEL_SQL = _mean_word_count("label")

LEXICON_PROFILE_SQL = f"""SELECT 'polarity' AS lexicon, 'raw' AS stage, sentiment AS class, count(*) AS n_rows FROM polarity_lexicon GROUP BY 3
UNION ALL SELECT 'polarity', 'binary', CASE WHEN sentiment = 'negative' THEN '0' ELSE '1' END, count(*) FROM polarity_lexicon GROUP BY 3
UNION ALL SELECT 'graded', 'raw', CAST(value AS VARCHAR), count(*) FROM graded_lexicon GROUP BY 3
UNION ALL SELECT 'graded', 'binary', CASE WHEN value > 0 THEN '1' ELSE '0' END, count(*) FROM graded_lexicon GROUP BY 3
UNION ALL SELECT 'graded', 'scale', CAST({_STARS.replace('l.value', 'value')} AS VARCHAR), count(*) FROM graded_lexicon GROUP BY 3
UNION ALL SELECT 'emotion', 'raw', sentiment, count(*) FROM emotion_lexicon GROUP BY 3
UNION ALL SELECT 'emotion', 'binary', CASE WHEN sentiment IN {_NEGATIVE_TAGS} THEN '0' ELSE '1' END, count(*) FROM emotion_lexicon GROUP BY 3"""

LEXICON_CONFLICTS_SQL = f"""SELECT 'polarity' AS lexicon, word, count(*) AS n_rows, count(DISTINCT sentiment) AS n_distinct,
       min(CASE WHEN sentiment = 'negative' THEN 0 ELSE 1 END) <> max(CASE WHEN sentiment = 'negative' THEN 0 ELSE 1 END) AS conflicting
FROM polarity_lexicon GROUP BY word HAVING count(*) > 1
UNION ALL
SELECT 'graded', word, count(*), count(DISTINCT value),
       min(CASE WHEN value > 0 THEN 1 ELSE 0 END) <> max(CASE WHEN value > 0 THEN 1 ELSE 0 END)
FROM graded_lexicon GROUP BY word HAVING count(*) > 1
UNION ALL
SELECT 'emotion', word, count(*), count(DISTINCT sentiment),
       min(CASE WHEN sentiment IN {_NEGATIVE_TAGS} THEN 0 ELSE 1 END) <> max(CASE WHEN sentiment IN {_NEGATIVE_TAGS} THEN 0 ELSE 1 END)
FROM emotion_lexicon GROUP BY word HAVING count(*) > 1"""

STOP_WORD_OVERLAP_SQL = """SELECT s.word,
       s.word IN (SELECT word FROM polarity_lexicon) AS in_polarity,
       s.word IN (SELECT word FROM graded_lexicon) AS in_graded,
       s.word IN (SELECT word FROM emotion_lexicon) AS in_emotion
FROM (SELECT DISTINCT word FROM stop_words) s
WHERE s.word IN (SELECT word FROM polarity_lexicon UNION SELECT word FROM graded_lexicon UNION SELECT word FROM emotion_lexicon)"""

LATEST_REVIEWS_SQL = """SELECT review_id, hotel_id, review, rating, crawled_at, crawl_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC, crawl_file DESC, line_no DESC) AS rn
  FROM review_crawl) t WHERE rn = 1"""

CRAWL_FILE_AUDIT_SQL = """SELECT crawl_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_records,
       count(*) - count(DISTINCT line_no) AS n_repeated, count(DISTINCT review_id) AS n_reviews,
       min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at
FROM review_crawl GROUP BY crawl_file"""

PREVIEW_REVIEWS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}
SELECT rating, id, label FROM numbered ORDER BY id LIMIT 6"""

POLARITY_COUNTS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE},
matched AS (
  SELECT c.id, l.sentiment FROM content c LEFT JOIN polarity_lexicon l ON c.word = l.word)
SELECT id, count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment <> 'negative') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       CAST(count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment <> 'negative') AS DOUBLE)
         / nullif(count(sentiment), 0) AS positive_share
FROM matched GROUP BY id"""

VALUED_TOKENS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE},
valued AS (
  SELECT c.id, c.pos, c.word, c.rating, c.label,
         CASE WHEN l.word IS NULL THEN NULL WHEN l.sentiment = 'negative' THEN 0 ELSE 1 END AS value
  FROM content c LEFT JOIN polarity_lexicon l ON c.word = l.word)
SELECT CAST(id AS BIGINT) AS id, pos, word, rating, label,
       CAST(coalesce(value, avg(value) OVER (PARTITION BY id), 0.5) AS DOUBLE) AS value
FROM valued"""

PREVIEW_VALUED_TOKENS_SQL = f"""SELECT id, label, value, word FROM ({VALUED_TOKENS_SQL}) v ORDER BY id, pos, value LIMIT 6"""

COLUMN_SUMMARY_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, p AS (SELECT id, review, rating, label FROM numbered)
SELECT 'id' AS "column", 'BIGINT' AS data_type, count(*) AS n_rows, count(*) - count(id) AS n_missing,
       CAST(min(id) AS DOUBLE) AS min, quantile_cont(id, 0.25) AS q1, quantile_cont(id, 0.5) AS median,
       avg(id) AS mean, quantile_cont(id, 0.75) AS q3, CAST(max(id) AS DOUBLE) AS max FROM p
UNION ALL SELECT 'review', 'STRING', count(*), count(*) - count(review), NULL, NULL, NULL, NULL, NULL, NULL FROM p
UNION ALL SELECT 'rating', 'INT', count(*), count(*) - count(rating), min(rating), quantile_cont(rating, 0.25),
       quantile_cont(rating, 0.5), avg(rating), quantile_cont(rating, 0.75), max(rating) FROM p
UNION ALL SELECT 'label', 'INT', count(*), count(*) - count(label), min(label), quantile_cont(label, 0.25),
       quantile_cont(label, 0.5), avg(label), quantile_cont(label, 0.75), max(label) FROM p"""

VALUE_BY_RATING_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE}, {NO_DIGIT_CONTENT_CTE},
valued AS (
  SELECT c.rating, coalesce(CAST({_STARS} AS VARCHAR), 'none') AS value
  FROM content_no_digits c LEFT JOIN graded_lexicon l ON c.word = l.word)
SELECT value,
  nullif(count(*) FILTER (WHERE rating = 0), 0) AS rating_0, nullif(count(*) FILTER (WHERE rating = 1), 0) AS rating_1,
  nullif(count(*) FILTER (WHERE rating = 2), 0) AS rating_2, nullif(count(*) FILTER (WHERE rating = 3), 0) AS rating_3,
  nullif(count(*) FILTER (WHERE rating = 4), 0) AS rating_4, nullif(count(*) FILTER (WHERE rating = 5), 0) AS rating_5,
  nullif(count(*) FILTER (WHERE rating IS NULL), 0) AS rating_null
FROM valued GROUP BY value"""

SCORE_CURRENT_REVIEWS_SQL = None  # assembled below from the per-profile steps


def _current_profile(profile: str) -> str:
    table, value, drop_digits, fallback, _ = _PROFILES[profile]
    base = "cur_content_no_digits" if drop_digits else "cur_content"
    return f"""{profile}_valued AS (
  SELECT c.review_id, CASE WHEN l.word IS NULL THEN NULL ELSE {value} END AS value
  FROM {base} c LEFT JOIN {table} l ON c.word = l.word),
{profile}_score AS (
  SELECT review_id, avg(v) AS score FROM (
    SELECT review_id, coalesce(value, avg(value) OVER (PARTITION BY review_id), {fallback}) AS v FROM {profile}_valued) f
  GROUP BY review_id)"""


SCORE_CURRENT_REVIEWS_SQL = f"""WITH current_reviews AS ({LATEST_REVIEWS_SQL}),
cur_tokens AS (
  SELECT review_id, unnest(regexp_extract_all({_java_lower('review')}, '{DUCKDB_WORD_PATTERN}')) AS word FROM current_reviews),
cur_content AS (SELECT * FROM cur_tokens WHERE word NOT IN (SELECT word FROM stop_words)),
cur_content_no_digits AS (SELECT * FROM cur_content WHERE NOT regexp_matches(word, '^\\p{{Nd}}+$')),
wc AS (SELECT review_id, count(*) AS word_count FROM cur_content GROUP BY review_id),
{_current_profile("bing")},
{_current_profile("afinn")},
{_current_profile("nrc")},
{_current_profile("ordinal")}
SELECT r.review_id, r.hotel_id, r.rating,
       CAST(CASE WHEN r.rating <= 2 THEN 0 WHEN r.rating >= 3 THEN 1 END AS INTEGER) AS label,
       wc.word_count,
       b.score AS score_bing, CAST(CASE WHEN b.score > 0.5 THEN 1 WHEN b.score IS NOT NULL THEN 0 END AS INTEGER) AS prediction_bing,
       a.score AS score_afinn, CAST(CASE WHEN a.score > 0.5 THEN 1 WHEN a.score IS NOT NULL THEN 0 END AS INTEGER) AS prediction_afinn,
       n.score AS score_nrc, CAST(CASE WHEN n.score > 0.5 THEN 1 WHEN n.score IS NOT NULL THEN 0 END AS INTEGER) AS prediction_nrc,
       o.score AS score_ordinal, CAST(ceil(o.score) AS INTEGER) AS prediction_ordinal
FROM current_reviews r
LEFT JOIN wc ON r.review_id = wc.review_id
LEFT JOIN bing_score b ON r.review_id = b.review_id
LEFT JOIN afinn_score a ON r.review_id = a.review_id
LEFT JOIN nrc_score n ON r.review_id = n.review_id
LEFT JOIN ordinal_score o ON r.review_id = o.review_id"""

HOTEL_SENTIMENT_SQL = f"""SELECT hotel_id, count(*) AS n_reviews, count(score_bing) AS n_scored,
       avg(rating) AS mean_rating, avg(score_bing) AS mean_score,
       CAST(count(*) FILTER (WHERE prediction_bing = 1) AS DOUBLE) / nullif(count(score_bing), 0) AS positive_share,
       CAST(count(*) FILTER (WHERE score_bing IS NOT NULL AND prediction_bing = label) AS DOUBLE)
         / nullif(count(score_bing), 0) AS accuracy
FROM ({SCORE_CURRENT_REVIEWS_SQL}) s GROUP BY hotel_id"""


def _coverage(profile: str) -> str:
    table, _, drop_digits, fallback, ordinal = _PROFILES[profile]
    base = "content_no_digits" if drop_digits else "content"
    ties = "NULL" if ordinal else "count(*) FILTER (WHERE m.rows_matched > 0 AND m.s * 2 = m.rows_matched)"
    value = _PROFILES[profile][1]
    return f"""SELECT '{profile}' AS profile, (SELECT count(*) FROM review_crawl) AS records,
       count(*) AS scored, sum(m.n_tokens) AS content_tokens, sum(m.n_matched) AS matched_tokens,
       sum(m.rows_matched) AS lookup_rows, count(*) FILTER (WHERE m.rows_matched = 0) AS no_match,
       CAST({ties} AS BIGINT) AS ties
FROM (
  SELECT t.id, count(DISTINCT t.pos) AS n_tokens,
         count(DISTINCT t.pos) FILTER (WHERE l.word IS NOT NULL) AS n_matched,
         count(l.word) AS rows_matched,
         sum(CASE WHEN l.word IS NULL THEN 0 ELSE {value} END) AS s
  FROM {base} t LEFT JOIN {table} l ON t.word = l.word GROUP BY t.id) m"""


LEXICON_COVERAGE_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE}, {NO_DIGIT_CONTENT_CTE}
{_coverage("bing")}
UNION ALL {_coverage("afinn")}
UNION ALL {_coverage("nrc")}
UNION ALL {_coverage("ordinal")}"""


def _histogram(values_sql: str, groups: str) -> str:
    g = f"{groups}, " if groups else ""
    on = f"USING ({groups})" if groups else "ON TRUE"
    return f"""WITH v AS ({values_sql}),
b AS (
  SELECT {g}CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 29 END AS w, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY ALL),
k AS (SELECT {g}w, CAST(floor(lo / w - 0.5 + 1e-8) + 1 AS BIGINT) AS klo,
             CAST(greatest(ceil(hi / w - 0.5 - 1e-8), floor(lo / w - 0.5 + 1e-8) + 1) AS BIGINT) AS khi FROM b),
binned AS (
  SELECT {g}CAST(greatest(ceil(x / w - 0.5 - 1e-8), klo) AS INTEGER) AS bin
  FROM v JOIN k {on}),
counts AS (SELECT {g}bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT {g}w, CAST(unnest(range(klo, khi + 1)) AS INTEGER) AS bin FROM k)
SELECT {g}bin, bin * w AS center, coalesce(n, 0) AS n_reviews FROM grid LEFT JOIN counts USING ({g}bin)"""


SCORE_HISTOGRAM_SQL = _histogram(f"SELECT profile, score AS x FROM ({ALL_JOB_ROWS_SQL}) j", "profile")
RESIDUAL_HISTOGRAM_SQL = _histogram(
    f"SELECT profile, residual AS x FROM ({ALL_JOB_ROWS_SQL}) j WHERE profile <> 'ordinal' AND residual IS NOT NULL",
    "profile",
)
ABS_ERROR_HISTOGRAM_SQL = _histogram(
    f"SELECT CAST(abs(residual) AS DOUBLE) AS x FROM ({SCORED_REVIEWS_ORDINAL_SQL}) j WHERE residual IS NOT NULL", ""
)

STREAM_SCORE_ROWS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE},
valued AS (
  SELECT c.id, CASE WHEN l.word IS NULL THEN NULL WHEN l.sentiment = 'negative' THEN 0 ELSE 1 END AS value
  FROM content c LEFT JOIN polarity_lexicon l ON c.word = l.word),
scores AS (SELECT id, coalesce(avg(value), 0.5) AS score FROM valued GROUP BY id)
SELECT r.review_id, r.crawl_file, r.line_no, r.crawled_at, r.label, s.score,
       CAST(CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM numbered r JOIN scores s ON r.id = s.id"""

DAILY_ACCURACY_SQL = f"""SELECT CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_scored,
       count(*) FILTER (WHERE prediction = label) AS hits,
       count(*) FILTER (WHERE prediction <> label) AS misses,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) AS accuracy
FROM ({STREAM_SCORE_ROWS_SQL}) s GROUP BY 1"""

HOTEL_SENTIMENT_TREND_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE},
valued AS (
  SELECT c.id, CASE WHEN l.word IS NULL THEN NULL WHEN l.sentiment = 'negative' THEN 0 ELSE 1 END AS value
  FROM content c LEFT JOIN polarity_lexicon l ON c.word = l.word),
scores AS (SELECT id, coalesce(avg(value), 0.5) AS score FROM valued GROUP BY id),
scored AS (
  SELECT r.hotel_id, CAST(date_trunc('month', r.crawled_at AT TIME ZONE 'UTC') AS DATE) AS month, r.rating, r.label, s.score,
         CASE WHEN s.score > 0.5 THEN 1 WHEN s.score IS NOT NULL THEN 0 END AS prediction
  FROM numbered r LEFT JOIN scores s ON r.id = s.id)
SELECT hotel_id, month, count(*) AS n_records, count(score) AS n_scored, avg(rating) AS mean_rating,
       avg(score) AS mean_score,
       CAST(count(*) FILTER (WHERE prediction = 1) AS DOUBLE) / nullif(count(score), 0) AS positive_share,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / nullif(count(score), 0) AS accuracy
FROM scored GROUP BY hotel_id, month"""

RATING_DRIFT_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE},
valued AS (
  SELECT c.id, CASE WHEN l.word IS NULL THEN NULL WHEN l.sentiment = 'negative' THEN 0 ELSE 1 END AS value
  FROM content c LEFT JOIN polarity_lexicon l ON c.word = l.word),
scores AS (SELECT id, coalesce(avg(value), 0.5) AS score FROM valued GROUP BY id),
versions AS (
  SELECT DISTINCT r.review_id, r.crawled_at, r.crawl_file, r.line_no, r.rating, s.score
  FROM numbered r LEFT JOIN scores s ON r.id = s.id),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS n_versions,
         row_number() OVER (PARTITION BY review_id ORDER BY crawled_at, crawl_file, line_no) AS up,
         row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC, crawl_file DESC, line_no DESC) AS down
  FROM versions)
SELECT f.review_id, f.n_versions, f.crawled_at AS first_crawled_at, l.crawled_at AS latest_crawled_at,
       f.rating AS first_rating, l.rating AS latest_rating, l.rating - f.rating AS rating_change,
       f.score AS first_score, l.score AS latest_score, l.score - f.score AS score_change
FROM ranked f JOIN ranked l ON f.review_id = l.review_id AND f.up = 1 AND l.down = 1
WHERE f.n_versions > 1"""

WORD_CONTRIBUTIONS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE},
lex AS (
  SELECT word, count(*) FILTER (WHERE sentiment <> 'negative') AS positive_rows,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_rows
  FROM polarity_lexicon GROUP BY word),
hits AS (SELECT c.id, c.label, c.word FROM content c JOIN lex USING (word)),
per_record AS (SELECT word, id, any_value(label) AS label, count(*) AS n FROM hits GROUP BY word, id)
SELECT p.word, any_value(lex.positive_rows) AS positive_rows, any_value(lex.negative_rows) AS negative_rows,
       sum(n) AS n_occurrences, count(*) AS n_records,
       count(*) FILTER (WHERE label = 1) AS n_positive_label_records,
       count(*) FILTER (WHERE label = 0) AS n_negative_label_records
FROM per_record p JOIN lex USING (word) GROUP BY p.word"""

LEXICON_GAP_WORDS_SQL = f"""WITH {NUMBERED_RECORDS_CTE}, {TOKENS_CTE}, {CONTENT_CTE}, {NO_DIGIT_CONTENT_CTE}
SELECT word, count(*) AS n_occurrences, count(DISTINCT id) AS n_reviews
FROM content_no_digits
WHERE label = 0
  AND word NOT IN (SELECT word FROM polarity_lexicon UNION SELECT word FROM graded_lexicon
                   UNION SELECT word FROM emotion_lexicon)
GROUP BY word"""
