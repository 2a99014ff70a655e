"""Queries for the live dashboard and the stream health dashboard.

Time ranges are inclusive at both ends. `end` defaults to the table's latest timestamp, and `start`
defaults to 30 minutes before `end`.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import DAY, HOUR, MINUTE
from starsift.operators import health, live
from starsift.operators.events import parse_events
from starsift.operators.history import MEDIUM_CONFIDENCE
from starsift.sources.tables import read_span, read_repartitioned, read_table

_EPOCH = datetime.fromtimestamp(0, UTC)


def live_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI and per-sentiment panels from one snapshot of the live and metrics tables."""
    return live.build_dashboard_panels(
        _read_live_predictions(spark, data_dir), _read_metrics(spark, data_dir)
    )


def range_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Build all six panels for a time range from one snapshot of the live table."""
    return live.build_range_panels(
        _read_live_range(spark, data_dir, start, end), MEDIUM_CONFIDENCE
    )


def range_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six panels for the past week, excluding the possibly incomplete last 5 minutes."""
    latest_predictions = read_span(spark, data_dir, "realtime_predictions", timedelta())
    latest_micros = latest_predictions.agg(
        F.unix_micros(F.max("processed_at"))
    ).first()[0]
    latest_time = _EPOCH + timedelta(microseconds=latest_micros or 0)
    return range_dashboard(
        spark, data_dir, latest_time - 7 * DAY, latest_time - 5 * MINUTE
    )


def minute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute throughput, mean confidence and mean latency over the last 24 hours."""
    predictions = read_span(spark, data_dir, "realtime_predictions", DAY)
    trends = live.aggregate_by_minute(live.filter_recent(predictions, DAY))
    return trends.withColumnRenamed("n", "predictions")


def sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count predictions per minute and sentiment in a time range."""
    trends = live.aggregate_by_minute(
        _read_live_range(spark, data_dir, start, end), "prediction"
    )
    return trends.select("minute_start", "prediction", "n")


def confidence_ranking_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Rank sentiments by mean confidence in a time range."""
    return live.rank_sentiments_by_confidence(
        _read_live_range(spark, data_dir, start, end)
    )


def latest_live_predictions(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest live predictions, with confidence and latency rounded for display."""
    return live.newest(_read_live_predictions(spark, data_dir), limit).select(
        "id",
        "place",
        "processed_at",
        "prediction",
        F.round("confidence", 3).alias("confidence"),
        F.round("api_latency_ms", 2).alias("latency_ms"),
        "score",
    )


def recent_previews(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the latest predictions in a time range, each with a preview of the review text."""
    latest_predictions = live.newest(
        _read_live_range(spark, data_dir, start, end), limit
    )
    return live.with_preview(latest_predictions, 100).select(
        "id",
        "place",
        "processed_at",
        "review_id",
        "prediction",
        "confidence",
        "api_latency_ms",
        "preview",
    )


def low_confidence_queue(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = 30,
) -> DataFrame:
    """Return the latest low-confidence predictions in a time range for manual review."""
    low_confidence_df = _read_live_range(spark, data_dir, start, end).filter(
        F.col("confidence") < MEDIUM_CONFIDENCE
    )
    return live.with_preview(live.newest(low_confidence_df, limit), 120).select(
        "id",
        "place",
        "processed_at",
        "review_id",
        "prediction",
        "confidence",
        "preview",
    )


def rating_confidence_points(
    spark: SparkSession, data_dir: str, limit: int = 500
) -> DataFrame:
    """Return the first `limit` points for the scatter plot of confidence against star rating."""
    return live.select_rating_confidence_points(
        _read_live_predictions(spark, data_dir), limit
    )


def latest_hourly_counts(
    spark: SparkSession, data_dir: str, limit: int = 72
) -> DataFrame:
    """Count predictions per hour for the latest `limit` hours that have data."""
    return live.count_latest_hours(_read_live_predictions(spark, data_dir), limit)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scoring service's median and tail latency per day."""
    return live.estimate_latency_percentiles(_read_live_predictions(spark, data_dir))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of batches, reviews, products and users, per day and overall."""
    return live.estimate_daily_distinct_counts(_read_live_predictions(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metric data points from the last hour."""
    metrics = read_span(spark, data_dir, "streaming_metrics", HOUR)
    recent_metrics = live.filter_recent(metrics, HOUR, "metric_time")
    return recent_metrics.select("id", "metric_time", "metric_name", "metric_value")


def latest_metrics(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the latest metric rows."""
    return live.newest(_read_metrics(spark, data_dir), limit, "metric_time").select(
        "id",
        "place",
        "batch_id",
        "metric_time",
        "metric_name",
        "metric_value",
        "sentiment",
    )


def event_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of lag from event time to topic arrival, for watermark tuning."""
    messages = read_repartitioned(spark, data_dir, "review_topic")
    return health.lag_percentiles(parse_events(messages, keep="received_at"))


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of over five minutes in which the live table got no predictions."""
    return health.detect_outages(_read_live_predictions(spark, data_dir), 5 * MINUTE)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the overall sentiment distribution. Requires no ground truth."""
    return health.drift(_read_live_predictions(spark, data_dir))


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and worst value of each latency, low-confidence or failure alert."""
    return health.detect_alerts(_read_metrics(spark, data_dir))


def _read_live_range(
    spark: SparkSession, data_dir: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start and not end:
        end = datetime(9999, 1, 1, tzinfo=start.tzinfo)
    duration = end - start if start else live.DEFAULT_RANGE
    return live.filter_time_range(
        read_span(spark, data_dir, "realtime_predictions", duration, end), duration, end
    )


def _read_live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "realtime_predictions")


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "streaming_metrics")
