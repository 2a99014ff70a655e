"""DuckDB SQL for the expected output of the table maintenance jobs."""

from starsift.plans.shared_sql import LIVE, try_parse_timestamp
from starsift.plans.stores_sql import UPSERT_PREDICTION_HISTORY

REFRESH_DAILY_AGGREGATES = f"""
SELECT ({try_parse_timestamp("processed_at")})::DATE AS processed_day, product_id, prediction, count(*) AS n,
    avg(score) AS avg_score, avg(confidence) AS avg_confidence,
    avg(api_latency_ms) AS avg_latency_ms
FROM ({UPSERT_PREDICTION_HISTORY}) GROUP BY ALL
"""

# The compacted live table, excluding data file names.
LIVE_ROWS_BY_DAY = f"""
SELECT *, processed_at::DATE AS stored_day,
    coalesce(processed_at::DATE < max(processed_at::DATE) OVER (), false) AS closed
FROM {LIVE}
"""
