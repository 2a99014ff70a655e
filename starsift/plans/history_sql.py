"""DuckDB SQL equivalents of the prediction history reports."""

from starsift.plans.shared_sql import (
    histogram,
    round_half_up,
    star_label,
    try_parse_timestamp,
)

_HISTORY_WITH_TIMESTAMP = (
    f"(SELECT *, {try_parse_timestamp('processed_at')} AS instant FROM scored_reviews)"
)

ANALYTICS_SUMMARY = f"""
SELECT (SELECT count(*) FROM scored_reviews) AS total_reviews,
    (SELECT count(*) FROM failed_records) AS failed_reviews,
    coalesce({round_half_up("avg(confidence)", 3)}, 0) AS avg_confidence,
    coalesce({round_half_up("avg(api_latency_ms)", 2)}, 0) AS avg_latency_ms
FROM scored_reviews WHERE confidence IS NOT NULL
"""

ERROR_RATE = """
SELECT scored, failed, 100 * failed / nullif(scored + failed, 0) AS error_pct
FROM (SELECT (SELECT count(*) FROM scored_reviews) AS scored,
    (SELECT count(*) FROM failed_records) AS failed)
"""

SENTIMENT_DISTRIBUTION = """
SELECT prediction, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct,
    avg(confidence) AS avg_confidence,
    row_number() OVER (ORDER BY count(*) DESC, prediction NULLS LAST)::INTEGER AS place
FROM scored_reviews GROUP BY prediction
"""

PROCESSED_PER_HOUR = f"""
SELECT strftime(instant, '%Y-%m-%d %H:00') AS hour_label, count(*) AS n
FROM {_HISTORY_WITH_TIMESTAMP} WHERE instant IS NOT NULL GROUP BY ALL
"""

PREDICTIONS_PER_DAY = f"""
SELECT instant::DATE AS processed_day, count(*) AS n, avg(confidence) AS avg_confidence
FROM {_HISTORY_WITH_TIMESTAMP} WHERE instant IS NOT NULL GROUP BY ALL
"""

LATEST_PREDICTIONS = f"""
SELECT record_id,
    row_number() OVER (ORDER BY instant DESC NULLS LAST, record_id DESC)::INTEGER AS place,
    text, prediction, confidence, score, processed_at
FROM {_HISTORY_WITH_TIMESTAMP} QUALIFY place <= 10
"""

SENTIMENT_BY_RATING = (
    "SELECT score, prediction, count(*) AS n FROM scored_reviews GROUP BY ALL"
)

SENTIMENT_BY_ENTITY = """
SELECT entity_kind, entity_id, prediction, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY entity_kind, entity_id) AS share
FROM (SELECT 'product' AS entity_kind, product_id AS entity_id, prediction FROM scored_reviews
    UNION ALL SELECT 'user', user_id, prediction FROM scored_reviews)
WHERE entity_id IS NOT NULL GROUP BY entity_kind, entity_id, prediction
"""

CONFIDENCE_HISTOGRAM = """
SELECT bin::INTEGER AS bin, (bin - 1) / 10 AS lo, bin / 10 AS hi, count(confidence) AS n
FROM range(1, 11) AS bins(bin)
LEFT JOIN (SELECT confidence FROM scored_reviews WHERE confidence BETWEEN 0 AND 1)
    ON bin = least(1 + floor(10 * confidence), 10)
GROUP BY bin
"""

LATENCY_HISTOGRAM = histogram("(SELECT api_latency_ms AS x FROM scored_reviews)", 20)

CONFIDENCE_BAND_QUALITY = f"""
SELECT CASE WHEN confidence < 0.6 THEN 'low' WHEN confidence < 0.8 THEN 'medium'
    ELSE 'high' END AS band,
    count(*) AS n, count(*) FILTER (lower(prediction) = {star_label()}) AS correct,
    correct / n AS accuracy
FROM scored_reviews WHERE confidence IS NOT NULL AND score IS NOT NULL GROUP BY band
"""

CONFIDENCE_CALIBRATION = f"""
SELECT least(1 + floor(10 * confidence), 10)::INTEGER AS bin, count(*) AS n,
    avg(confidence) AS avg_confidence,
    count(*) FILTER (lower(prediction) = {star_label()}) / n AS accuracy,
    avg_confidence - accuracy AS overconfidence
FROM scored_reviews WHERE confidence BETWEEN 0 AND 1 AND score IS NOT NULL GROUP BY bin
"""

CONFIDENT_PREDICTIONS = """
SELECT record_id, score, prediction, confidence FROM scored_reviews WHERE confidence >= 0.8
"""

TOP_SCORED_PRODUCTS = """
SELECT product_id, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER AS place
FROM scored_reviews WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY place <= 10
"""

FAILURE_REASONS = f"""
SELECT regexp_replace(error, '[0-9]+', '#', 'g') AS reason, count(*) AS n,
    count(DISTINCT batch_id) AS n_batches, min(instant) AS first_seen, max(instant) AS last_seen
FROM (SELECT *, {try_parse_timestamp("processed_at")} AS instant FROM failed_records) GROUP BY ALL
"""

HISTORY_DASHBOARD_REFRESH = f"""
SELECT 'total' AS card, NULL::VARCHAR AS prediction, NULL::DATE AS processed_day,
    NULL::BIGINT AS record_id, NULL::INTEGER AS score, count(*)::DOUBLE AS figure
FROM scored_reviews
UNION ALL SELECT 'sentiment', prediction, NULL, NULL, NULL, count(*) FROM scored_reviews GROUP BY 2
UNION ALL SELECT 'confidence', prediction, NULL, NULL, NULL, avg(confidence) FROM scored_reviews
    GROUP BY 2
UNION ALL SELECT 'daily', NULL, processed_day, NULL, NULL, n FROM ({PREDICTIONS_PER_DAY})
UNION ALL SELECT 'scatter', prediction, NULL, record_id, score, confidence FROM scored_reviews
    WHERE score IS NOT NULL
UNION ALL SELECT 'recent', prediction, NULL, record_id, score,
    row_number() OVER (ORDER BY instant DESC NULLS LAST, record_id DESC) AS place
    FROM {_HISTORY_WITH_TIMESTAMP} QUALIFY place <= 100
"""
