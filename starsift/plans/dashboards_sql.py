"""DuckDB reference queries for the dashboards."""

from starsift.plans.shared_sql import EVENTS, LIVE, round_half_up

_METRICS = "(SELECT * REPLACE (timezone('UTC', metric_time) AS metric_time) FROM streaming_metrics)"
_NOW = f"(SELECT max(processed_at) FROM {LIVE})"
_IN_RANGE = f"(SELECT * FROM {LIVE} WHERE processed_at >= {_NOW} - INTERVAL 30 MINUTE)"
_RECENCY_RANK = "row_number() OVER (ORDER BY processed_at DESC NULLS LAST, id DESC)::INTEGER AS place"

LIVE_DASHBOARD_REFRESH = f"""
WITH live AS {LIVE}, labelled AS (SELECT * FROM live WHERE prediction IS NOT NULL)
SELECT 'total' AS panel, 'all' AS label, count(*)::DOUBLE AS figure FROM live
UNION ALL SELECT 'last_5_minutes', 'all', count(*) FROM live
    WHERE processed_at > {_NOW} - INTERVAL 5 MINUTE
UNION ALL SELECT 'avg_confidence', 'all', {round_half_up("avg(confidence)", 3)} FROM live
UNION ALL SELECT 'avg_latency', 'all', {round_half_up("avg(api_latency_ms)", 2)} FROM live
UNION ALL SELECT 'max_confidence', 'all', max(confidence) FROM live
UNION ALL SELECT 'metric_batches', 'all', count(DISTINCT batch_id) FROM streaming_metrics
UNION ALL SELECT 'metric_rows', 'all', count(*) FROM streaming_metrics
UNION ALL SELECT 'sentiment_count', prediction, count(*) FROM labelled GROUP BY prediction
UNION ALL SELECT 'sentiment_pct', prediction, 100 * count(*) / (SELECT count(*) FROM labelled)
    FROM labelled GROUP BY prediction
UNION ALL SELECT 'sentiment_count_24h', prediction, count(*) FROM labelled
    WHERE processed_at > {_NOW} - INTERVAL 24 HOUR GROUP BY prediction
UNION ALL SELECT 'sentiment_confidence', prediction, {round_half_up("avg(confidence)", 3)} FROM labelled
    WHERE confidence IS NOT NULL GROUP BY prediction
UNION ALL SELECT 'sentiment_confidence_rows', prediction, count(*) FROM labelled
    WHERE confidence IS NOT NULL GROUP BY prediction
"""

MINUTE_TRENDS = f"""
SELECT date_trunc('minute', processed_at) AS minute_start, count(*) AS predictions,
    avg(confidence) AS avg_confidence, avg(api_latency_ms) AS avg_latency_ms
FROM {LIVE} WHERE processed_at > {_NOW} - INTERVAL 24 HOUR GROUP BY ALL
"""

SENTIMENT_TREND = f"""
SELECT date_trunc('minute', processed_at) AS minute_start, prediction, count(*) AS n
FROM {_IN_RANGE} GROUP BY ALL
"""

CONFIDENCE_RANKING_IN_RANGE = f"""
SELECT prediction, count(*) AS n, avg(confidence) AS avg_confidence,
    row_number() OVER (ORDER BY avg(confidence) DESC NULLS LAST, prediction NULLS LAST)::INTEGER
        AS place
FROM {_IN_RANGE} GROUP BY prediction
"""

LATEST_LIVE_PREDICTIONS = f"""
SELECT id, {_RECENCY_RANK}, processed_at, prediction, {round_half_up("confidence", 3)} AS confidence,
    {round_half_up("api_latency_ms", 2)} AS latency_ms, score
FROM {LIVE} QUALIFY place <= 50
"""

RECENT_PREVIEWS = f"""
SELECT id, {_RECENCY_RANK}, processed_at, review_id, prediction, confidence, api_latency_ms,
    substring(text, 1, 100) AS preview
FROM {_IN_RANGE} QUALIFY place <= 50
"""

LOW_CONFIDENCE_QUEUE = f"""
SELECT id, {_RECENCY_RANK}, processed_at, review_id, prediction, confidence,
    substring(text, 1, 120) AS preview
FROM {_IN_RANGE} WHERE confidence < 0.6 QUALIFY place <= 30
"""

RATING_CONFIDENCE_POINTS = f"""
SELECT id, score AS rating, {round_half_up("confidence", 2)} AS confidence, prediction
FROM realtime_predictions WHERE score IS NOT NULL AND confidence IS NOT NULL ORDER BY id LIMIT 500
"""

LATEST_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', processed_at) AS hour_start, count(*) AS predictions
FROM {LIVE} WHERE processed_at IS NOT NULL GROUP BY ALL ORDER BY hour_start DESC LIMIT 72
"""

METRIC_SERIES = f"""
SELECT id, metric_time, metric_name, metric_value
FROM {_METRICS} QUALIFY metric_time > max(metric_time) OVER () - INTERVAL 1 HOUR
"""

LATEST_METRICS = f"""
SELECT id, row_number() OVER (ORDER BY metric_time DESC NULLS LAST, id DESC)::INTEGER AS place,
    batch_id, metric_time, metric_name, metric_value, sentiment
FROM {_METRICS} QUALIFY place <= 50
"""

# Exact values, used to validate the two approximate panels.
EXACT_DAILY_DISTINCTS = f"""
SELECT coalesce(day, 'all') AS period, count(*) AS n, count(DISTINCT batch_id) AS n_batches,
    count(DISTINCT review_id) AS n_reviews, count(DISTINCT product_id) AS n_products,
    count(DISTINCT user_id) AS n_users
FROM (SELECT *, strftime(processed_at, '%Y-%m-%d') AS day FROM {LIVE})
WHERE day IS NOT NULL GROUP BY ROLLUP (day)
"""

SORTED_DAILY_LATENCIES = f"""
SELECT processed_at::DATE AS processed_day,
    list(api_latency_ms ORDER BY api_latency_ms) AS latencies
FROM {LIVE} WHERE processed_at IS NOT NULL AND api_latency_ms IS NOT NULL GROUP BY ALL
"""


def _build_range_panels_query(start_offset: str, end_offset: str) -> str:
    return f"""
WITH ranged AS (SELECT *, date_trunc('minute', processed_at) AS minute FROM {LIVE}
    WHERE processed_at BETWEEN {_NOW} - INTERVAL {start_offset} AND {_NOW} - INTERVAL {end_offset})
SELECT 'confidence_trend' AS panel, minute AS minute_start, NULL::VARCHAR AS prediction,
    NULL::BIGINT AS id, avg(confidence) AS figure FROM ranged GROUP BY minute
UNION ALL SELECT 'sentiment_trend', minute, prediction, NULL, count(*) FROM ranged GROUP BY 2, 3
UNION ALL SELECT 'sentiment_count', NULL, prediction, NULL, count(*) FROM ranged GROUP BY 3
UNION ALL SELECT 'sentiment_confidence', NULL, prediction, NULL, avg(confidence) FROM ranged
    GROUP BY 3
UNION ALL SELECT 'recent', NULL, prediction, id, {_RECENCY_RANK} FROM ranged QUALIFY place <= 50
UNION ALL SELECT 'low_confidence', NULL, prediction, id, {_RECENCY_RANK} FROM ranged
    WHERE confidence < 0.6 QUALIFY place <= 30
"""


RANGE_DASHBOARD = _build_range_panels_query("30 MINUTE", "0 MINUTE")

RANGE_DASHBOARD_REFRESH = _build_range_panels_query("7 DAY", "5 MINUTE")

EVENT_LAG_PERCENTILES = f"""
SELECT received::DATE AS received_day, count(*) AS n, quantile_cont(lag_s, 0.5) AS p50_s,
    quantile_cont(lag_s, 0.95) AS p95_s, quantile_cont(lag_s, 0.99) AS p99_s, max(lag_s) AS max_s
FROM (SELECT timezone('UTC', received_at) AS received,
        (epoch_us(received) - epoch_us(event_time)) / 1e6 AS lag_s
    FROM {EVENTS} JOIN review_topic USING (msg_offset) WHERE event_time IS NOT NULL)
GROUP BY ALL
"""

STREAM_OUTAGES = f"""
SELECT *, (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 AS duration_s
FROM (SELECT lag(processed_at) OVER (ORDER BY processed_at) AS outage_start,
        processed_at AS outage_end
    FROM {LIVE})
WHERE duration_s > 300
"""

PREDICTION_DRIFT = f"""
WITH taken AS (SELECT processed_at::DATE AS processed_day, (label = 'negative')::INT AS negative,
        (label = 'neutral')::INT AS neutral, (label = 'positive')::INT AS positive
    FROM (SELECT *, lower(prediction) AS label FROM {LIVE})
    WHERE processed_at IS NOT NULL AND label IN ('negative', 'neutral', 'positive'))
SELECT processed_day, count(*) AS n, avg(negative) AS negative_share,
    avg(neutral) AS neutral_share, avg(positive) AS positive_share,
    (abs(negative_share - (SELECT avg(negative) FROM taken))
        + abs(neutral_share - (SELECT avg(neutral) FROM taken))
        + abs(positive_share - (SELECT avg(positive) FROM taken))) / 2 AS drift
FROM taken GROUP BY processed_day
"""

METRIC_ALERTS = f"""
WITH judged AS (SELECT *, CASE metric_name WHEN 'avg_api_latency_ms' THEN metric_value >= 500
        WHEN 'average_confidence' THEN metric_value < 0.6
        WHEN 'failed_inference_count' THEN metric_value > 0 END AS bad
    FROM {_METRICS} WHERE metric_time IS NOT NULL AND bad IS NOT NULL),
ordered AS (SELECT *, row_number() OVER own AS place, sum((NOT bad)::INT) OVER own AS run,
        lead(metric_time) OVER own AS next_time
    FROM judged WINDOW own AS (PARTITION BY metric_name ORDER BY metric_time, id))
SELECT metric_name, arg_min(id, place) AS first_id, min(metric_time) AS started_at,
    arg_max_null(next_time, place) AS cleared_at, count(*) AS n,
    if(metric_name = 'average_confidence', min(metric_value), max(metric_value)) AS worst_value
FROM ordered WHERE bad GROUP BY metric_name, run
"""
