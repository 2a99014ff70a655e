"""DuckDB SQL for the expected output of each stream after it has processed all input."""

from starsift.plans.preparation_sql import PUBLISHED_EVENTS
from starsift.plans.shared_sql import (
    EVENTS,
    LIVE,
    MESSAGES,
    collapse_whitespace,
    json_number,
    with_served_predictions,
    star_label,
)

# The live table, excluding batch ids, latencies and timestamps.
SCORED_EVENTS = f"""
WITH events AS (
    SELECT msg_offset, review_id, product_id, user_id, score, {star_label()} AS true_label,
        {collapse_whitespace("text")} AS text
    FROM {EVENTS}
)
SELECT * EXCLUDE (failed) FROM {with_served_predictions("events")} WHERE text <> ''
"""

FILE_TO_LIVE_SENTIMENT = f"""
WITH events AS (SELECT score, {collapse_whitespace("text")} AS text FROM ({PUBLISHED_EVENTS}))
SELECT score, prediction, count(*) AS n, avg(confidence) AS avg_confidence
FROM {with_served_predictions("events")} GROUP BY ALL
"""

# The raw archive, excluding payloads and timestamps.
ARCHIVED_FIELD_NAMES = f"""
SELECT msg_offset, coalesce(array_to_string(list_sort(list_distinct(
    list_filter(json_keys(body), lambda name: name <> 'processed_at'))), ','), '') AS field_names
FROM {MESSAGES} WHERE body IS NOT NULL
"""

# The typed archive, excluding timestamps.
ARCHIVED_FEATURE_EVENTS = f"""
SELECT msg_offset, body ->> '$.user_id' AS user_id, {json_number("feature1", "DOUBLE")},
    {json_number("feature2", "DOUBLE")}, {json_number("label", "DOUBLE")}
FROM {MESSAGES}
"""

STREAM_DROP_REDELIVERIES = f"""
SELECT DISTINCT review_id, product_id, user_id, score, text FROM {EVENTS}
"""

STREAM_SENTIMENT_PER_MINUTE = f"""
SELECT date_trunc('minute', processed_at) AS minute_start, prediction, count(*) AS n,
    avg(confidence) AS avg_confidence, avg(api_latency_ms) AS avg_latency_ms
FROM {LIVE} WHERE processed_at IS NOT NULL GROUP BY ALL
"""

STREAM_ACCURACY_MONITOR = f"""
SELECT window_start, count(*) AS n, count(*) FILTER (lower(prediction) = {star_label()}) AS correct,
    correct / n AS accuracy, 5 * correct < 4 * n AS below_gate
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, processed_at) - to_minutes(unnest(range(0, 30, 5)))
    AS window_start FROM {LIVE})
WHERE window_start IS NOT NULL AND score IS NOT NULL GROUP BY window_start
"""

STREAM_PRODUCT_SENTIMENT = f"""
WITH events AS {EVENTS}
SELECT product_id, count(*) FILTER (prediction = 'negative') OVER product AS n_negative,
    count(*) FILTER (prediction = 'neutral') OVER product AS n_neutral,
    count(*) FILTER (prediction = 'positive') OVER product AS n_positive,
    prediction AS latest_prediction, event_time AS latest_event_time
FROM {with_served_predictions("events")} WHERE product_id IS NOT NULL AND NOT failed
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (product ORDER BY event_time DESC NULLS LAST, msg_offset DESC) = 1
"""
