"""DuckDB reference queries for the corpus reports."""

from itertools import product

from starsift.plans.shared_sql import WHITESPACE_CHARS, histogram, star_label
from starsift.schemas import REVIEWS

_FEATURES = f"""(
    SELECT review_id, score, {star_label()} AS true_label, length(text)::INTEGER AS n_chars,
        len(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+'))::INTEGER AS n_words,
        helpfulness_numerator / CASE WHEN helpfulness_denominator = 0 THEN 1
            ELSE helpfulness_denominator END AS helpfulness
    FROM reviews)"""

RATINGS_OVERVIEW_REPORT = f"""
WITH rated AS (SELECT *, {star_label()} AS sentiment FROM reviews WHERE score IS NOT NULL),
dated AS (
    SELECT score, year(make_timestamp(review_time * 1000000))::VARCHAR AS year
    FROM reviews WHERE review_time BETWEEN 0 AND 253402300799
)
SELECT 'rating_count' AS chart, score::VARCHAR AS bucket, count(*)::DOUBLE AS figure
    FROM rated GROUP BY score
UNION ALL SELECT 'rating_avg_length', score::VARCHAR, avg(length(text)) FROM rated GROUP BY score
UNION ALL SELECT 'sentiment_count', sentiment, count(*) FROM rated GROUP BY sentiment
UNION ALL SELECT 'sentiment_pct', sentiment, 100 * count(*) / (SELECT count(*) FROM rated)
    FROM rated GROUP BY sentiment
UNION ALL SELECT 'year_count', year, count(*) FROM dated GROUP BY year
UNION ALL SELECT 'year_avg_score', year, avg(score) FROM dated GROUP BY year
UNION ALL SELECT 'overall_avg_score', 'all', avg(score) FROM rated
"""

COLUMN_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no,
    MAP {{'BIGINT': 'bigint', 'INTEGER': 'int',
        'VARCHAR': 'string'}}[typeof(min({name}))] AS data_type,
    count({name}) AS non_null, count(*) AS n_rows FROM reviews"""
    for position, name in enumerate(REVIEWS.names, 1)
)

NUMERIC_SUMMARY = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM reviews)"""
    for name in (
        "review_id",
        "helpfulness_numerator",
        "helpfulness_denominator",
        "score",
        "review_time",
    )
)

REVIEW_FEATURES = f"SELECT review_id, n_chars, n_words, helpfulness FROM {_FEATURES}"

# Sorted input values, used to validate the approximate quartiles.
SORTED_FEATURE_VALUES = f"""
SELECT true_label, measure, list(value ORDER BY value) AS sorted
FROM (SELECT true_label, unnest(['helpfulness', 'n_chars', 'n_words']) AS measure,
    unnest([helpfulness, n_chars, n_words]) AS value FROM {_FEATURES})
WHERE true_label IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

LENGTH_HISTOGRAM = histogram("(SELECT length(text) AS x FROM reviews)", 30)

WORD_COUNT_BOX_STATS = f"""
WITH counted AS (SELECT * FROM {_FEATURES} WHERE n_words IS NOT NULL AND score IS NOT NULL),
boxes AS (
    SELECT true_label, quantile_cont(n_words, 0.25) AS q1, quantile_cont(n_words, 0.5) AS median,
        quantile_cont(n_words, 0.75) AS q3
    FROM counted GROUP BY ALL
), fenced AS (
    SELECT *, n_words BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM counted JOIN boxes USING (true_label)
)
SELECT true_label, count(*) AS n, q1, median, q3, min(n_words) FILTER (inside) AS whisker_lo,
    max(n_words) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
"""

FEATURE_CORRELATIONS = "\nUNION ALL ".join(
    f"""SELECT '{x}' AS feature_x, '{y}' AS feature_y, regr_count({x}, {y})::BIGINT AS n,
    nullif(corr({x}, {y}), 'NaN'::DOUBLE) AS correlation FROM {_FEATURES}"""
    for x, y in product(("score", "helpfulness", "n_chars", "n_words"), repeat=2)
)

SUMMARY_TERM_FREQUENCIES = r"""
SELECT term, count(*) AS n, count(*) / max(count(*)) OVER () AS weight
FROM (SELECT trim(unnest(regexp_extract_all(lower(summary), '[\p{L}'']+')), '''') AS term
    FROM reviews)
WHERE term <> '' AND term NOT IN (SELECT form FROM word_forms WHERE is_stop)
GROUP BY term ORDER BY n DESC, term LIMIT 200
"""

TOP_PRODUCTS = """
SELECT product_id, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER AS place
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY place <= 10
"""
