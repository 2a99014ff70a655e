"""DuckDB SQL equivalents of the preparation jobs."""

from starsift.plans.shared_sql import (
    CSV_FIELDS,
    EVENTS,
    MESSAGES,
    with_cleaned_text,
    collapse_whitespace,
    has_content,
    star_label,
    strip_whitespace,
    try_parse_integer,
)

# All fields of the published events except the publish timestamp.
PUBLISHED_EVENTS = f"""
SELECT coalesce(nullif(f[1], ''), row_no::VARCHAR) AS msg_key, msg_key AS review_id,
    f[2] AS product_id, f[3] AS user_id, f[4] AS profile_name,
    coalesce({try_parse_integer("f[5]", "INTEGER")}, 0) AS helpfulness_numerator,
    coalesce({try_parse_integer("f[6]", "INTEGER")}, 0) AS helpfulness_denominator,
    {try_parse_integer("f[7]", "INTEGER")} AS score, {try_parse_integer("f[8]", "BIGINT")} AS review_time,
    {strip_whitespace("f[9]")} AS summary, {strip_whitespace("f[10]")} AS text
FROM {CSV_FIELDS} WHERE {has_content("f[10]")}
"""

LABEL_REVIEWS = f"""
SELECT review_id, score, {star_label()} AS true_label,
    coalesce({strip_whitespace("summary")}, '') AS summary, coalesce({strip_whitespace("text")}, '') AS text
FROM reviews
"""

HEAD_SAMPLE = """
SELECT review_id, product_id, score, summary, text
FROM reviews WHERE text IS NOT NULL AND score IS NOT NULL ORDER BY review_id LIMIT 100
"""

PARSE_REVIEW_EVENTS = f"SELECT * FROM {EVENTS}"

TOPIC_MESSAGE_AUDIT = f"""
SELECT timezone('UTC', received_at)::DATE AS received_day,
    CASE WHEN body IS NULL THEN 'not_object' WHEN review_id IS NULL THEN 'no_review_id'
        WHEN text IS NULL THEN 'no_text' WHEN {collapse_whitespace("text")} = '' THEN 'empty_text'
        WHEN NOT {has_content()} THEN 'blank_text' ELSE 'scorable' END AS outcome,
    count(*) AS n, min(msg_offset) AS first_offset
FROM (SELECT *, body ->> '$.review_id' AS review_id, body ->> '$.text' AS text FROM {MESSAGES})
GROUP BY ALL
"""

NORMALIZE_REVIEW_TEXT = f"""
SELECT review_id, {collapse_whitespace("summary")} AS summary, {collapse_whitespace("text")} AS text,
    {star_label()} AS true_label
FROM reviews WHERE {collapse_whitespace("text")} <> ''
"""

CLEAN_MODEL_TEXT = f"SELECT review_id, cleaned_text FROM {with_cleaned_text('reviews')}"
