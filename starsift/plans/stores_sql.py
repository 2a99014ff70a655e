"""DuckDB SQL for the expected contents of the stores after each job."""

from starsift.plans.shared_sql import (
    LIVE,
    with_served_predictions,
    star_label,
    try_parse_timestamp,
)

_FAILED = "coalesce(error, '') <> ''"


def _build_upsert_query(target_table: str, feed_filter: str) -> str:
    return f"""(
    SELECT review_id, batch_id, * EXCLUDE (review_id, batch_id, record_id, seq),
        CASE WHEN count(seq) OVER same_key = 0 THEN 'kept'
            WHEN count(record_id) OVER same_key = 0 THEN 'inserted' ELSE 'updated' END AS origin
    FROM (SELECT * FROM {target_table} UNION ALL BY NAME SELECT * FROM prediction_feed WHERE {feed_filter})
    WINDOW same_key AS (PARTITION BY review_id, batch_id)
    QUALIFY row_number() OVER (same_key ORDER BY seq DESC NULLS LAST, record_id DESC) = 1)"""


UPSERT_PREDICTION_HISTORY = (
    f"SELECT * FROM {_build_upsert_query('scored_reviews', f'NOT ({_FAILED})')}"
)

ROUTE_DEAD_LETTERS = f"""
WITH history AS ({UPSERT_PREDICTION_HISTORY})
SELECT review_id, batch_id, product_id, text, prediction, class_id, confidence, error,
    api_latency_ms,
    processed_at, EXISTS (SELECT * FROM history
        WHERE history.review_id = dead.review_id AND history.batch_id = dead.batch_id)
            AS also_scored
FROM {_build_upsert_query("failed_records", _FAILED)} AS dead
"""

# The live table after the append, excluding ids.
APPENDED_LIVE_ROWS = f"""
SELECT * EXCLUDE (id), false AS appended FROM {LIVE}
UNION ALL
SELECT batch_id, review_id, product_id, user_id, score, text, prediction, class_id, confidence,
    api_latency_ms, {try_parse_timestamp("processed_at")}, true
FROM prediction_feed
"""

# Per-batch feed metrics, excluding the write timestamp.
BATCH_METRICS = """
SELECT batch_id, unnest(['reviews_per_batch', 'failed_inference_count', 'average_confidence',
    'avg_api_latency_ms']) AS metric_name, NULL::VARCHAR AS sentiment,
    unnest([count(*), count(error), coalesce(avg(confidence), 0), coalesce(avg(api_latency_ms), 0)])
        AS metric_value
FROM prediction_feed GROUP BY batch_id
UNION ALL
SELECT batch_id, 'sentiment_count', prediction, count(*) FROM prediction_feed GROUP BY ALL
"""

ATTACH_PREDICTIONS = """
SELECT reviews.review_id, reviews.product_id, reviews.score,
    CASE WHEN seq IS NULL THEN 'unknown' ELSE prediction END AS prediction,
    CASE WHEN seq IS NULL THEN -1 ELSE class_id END AS class_id,
    CASE WHEN seq IS NULL THEN 0 ELSE confidence END AS confidence,
    error, api_latency_ms, seq IS NOT NULL AS matched
FROM reviews LEFT JOIN prediction_feed AS feed ON feed.review_id = reviews.review_id::VARCHAR
QUALIFY row_number() OVER (PARTITION BY reviews.review_id ORDER BY seq DESC) = 1
"""

READ_PREDICTION_STORE = f"""
SELECT store, record_id, review_id, batch_id, product_id, score, text, prediction, confidence,
    error,
    api_latency_ms, {try_parse_timestamp("processed_at")} AS processed_ts
FROM (SELECT 'history' AS store, * FROM scored_reviews
    UNION ALL BY NAME SELECT 'dead_letters' AS store, * FROM failed_records)
"""

NUMBERED_PREDICTIONS_EXPORT = """
SELECT row_number() OVER (ORDER BY id) AS line_no, CASE class_id WHEN 2 THEN 1
    ELSE 0 END AS predicted
FROM realtime_predictions
"""

RECONCILE_PREDICTION_STORES = """
SELECT review_id, batch_id, count(*) FILTER (source = 'live') AS live_rows,
    count(*) FILTER (source = 'history') AS history_rows,
    count(*) FILTER (source = 'failed') AS failed_rows,
    CASE WHEN live_rows = 0 THEN 'missing_live' WHEN history_rows + failed_rows = 0
        THEN 'missing_stored'
        WHEN history_rows > 0 AND failed_rows > 0 THEN 'both_stores' ELSE 'repeated' END AS problem
FROM (SELECT review_id, batch_id, 'live' AS source FROM realtime_predictions
    UNION ALL SELECT review_id, batch_id, 'history' FROM scored_reviews
    UNION ALL SELECT review_id, batch_id, 'failed' FROM failed_records)
GROUP BY review_id, batch_id HAVING NOT (live_rows = 1 AND history_rows + failed_rows = 1)
"""

REDRIVE_FAILED_RECORDS = f"""
WITH pending AS (
    SELECT review_id, batch_id, text, count(*) OVER (PARTITION BY review_id) AS failures
    FROM failed_records WHERE review_id NOT IN (SELECT review_id FROM scored_reviews)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY review_id)
)
SELECT review_id, batch_id, failures, prediction, class_id, confidence, NOT failed AS recovered
FROM {with_served_predictions("pending")}
"""

RESCORE_HISTORY = f"""
WITH stored AS (SELECT text, score, lower(prediction) AS old_prediction FROM scored_reviews)
SELECT old_prediction, prediction AS new_prediction, count(*) AS n, count(score) AS rated,
    count(*) FILTER (old_prediction = {star_label()}) AS old_correct,
    count(*) FILTER (prediction = {star_label()}) AS new_correct
FROM {with_served_predictions("stored")} GROUP BY ALL
"""
