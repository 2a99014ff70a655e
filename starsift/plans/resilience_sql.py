"""DuckDB SQL equivalents of the resilience jobs, excluding timing-dependent results."""

from starsift.plans.shared_sql import with_served_predictions
from starsift.plans.streams_sql import SCORED_EVENTS

REQUEST_OUTCOMES = f"""
WITH texts AS (SELECT seq, batch_id, review_id, text FROM prediction_feed), judged AS (
    SELECT *, count(*) OVER request AS request_total,
        bool_or(failed OR length(text) > 2000) OVER request AS lost
    FROM {with_served_predictions("texts")} WINDOW request AS (PARTITION BY batch_id)
)
SELECT seq, batch_id, review_id, CASE WHEN lost THEN 'unknown' ELSE prediction END AS prediction,
    CASE WHEN lost THEN -1 ELSE class_id END AS class_id,
    CASE WHEN lost THEN 0 ELSE confidence END AS confidence, request_total,
    CASE WHEN lost THEN request_total ELSE 0 END AS request_failed
FROM judged
"""

OUTAGE_OUTCOMES = f"""
WITH sent AS (SELECT * FROM {with_served_predictions("reviews")} WHERE NOT failed)
SELECT 'flaky' AS service, review_id, prediction, class_id, confidence, 2 AS attempts,
    1.5e0 AS waited_s, false AS failed FROM sent
UNION ALL SELECT 'down', review_id, 'unknown', -1, 0, 3, 9, true FROM sent
"""

UNINTERRUPTED_RUN_COUNTS = f"""
SELECT prediction, count(*) AS live_rows, count(*) AS live_messages, count(*) AS metric_total
FROM ({SCORED_EVENTS}) GROUP BY ALL
"""
