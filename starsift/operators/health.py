"""Health monitoring for the scoring stream: message lag, outages, drift and alerts."""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import CLASSES
from starsift.functions.times import utc_date
from starsift.operators.history import MEDIUM_CONFIDENCE
from starsift.operators.ranking import with_range_buckets

LAG_PERCENTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

_MICROS_PER_SECOND = 1_000_000


class AlertRule(NamedTuple):
    """An alert's SQL predicate on `metric_value` and the direction in which the metric degrades."""

    is_bad: str
    lower_is_worse: bool = False


ALERT_RULES = {
    "avg_api_latency_ms": AlertRule("metric_value >= 500"),
    "average_confidence": AlertRule(
        f"metric_value < {MEDIUM_CONFIDENCE}D", lower_is_worse=True
    ),
    "failed_inference_count": AlertRule("metric_value > 0"),
}


def lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact lag percentiles per `received_day`.

    Lag is the number of seconds from `event_time` to `received_at`. Lags are ranked within
    equal-sized range buckets so that a high-volume day is not processed by a single task.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    day = utc_date(F.col("received_at")).alias("received_day")
    lag = F.col("lag")
    lags = events.select(day, (micros / _MICROS_PER_SECOND).alias("lag")).filter(
        lag.isNotNull()
    )
    counts = with_range_buckets(
        lags.groupBy("received_day", "lag").count(), "received_day", "lag"
    )

    day_window = Window.partitionBy("received_day")
    bucket_size = F.col("sum(count)")
    bucket_offsets = (
        counts.groupBy("received_day", "range")
        .sum("count")
        .select(
            "received_day",
            "range",
            (F.sum(bucket_size).over(day_window.orderBy("range")) - bucket_size).alias(
                "before"
            ),
            F.sum(bucket_size).over(day_window).alias("n"),
        )
    )
    bucket_window = Window.partitionBy("received_day", "range").orderBy(lag)
    ranked = counts.join(bucket_offsets, ["received_day", "range"]).withColumn(
        "so_far", F.col("before") + F.sum("count").over(bucket_window)
    )

    def interpolate_percentile(quantile: float) -> Column:
        rank = quantile * (F.col("n") - 1)
        lower, upper = (
            F.min(F.when(F.col("so_far") > f(rank), lag)) for f in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (rank % 1)

    percentiles = (
        interpolate_percentile(q).alias(name) for name, q in LAG_PERCENTILES.items()
    )
    return ranked.groupBy("received_day", "n").agg(
        *percentiles, F.max(lag).alias("max_s")
    )


def detect_outages(live: DataFrame, min_gap: timedelta) -> DataFrame:
    """Find gaps longer than `min_gap` between consecutive timestamps in the live table.

    Timestamps are bucketed into periods of length `min_gap`. An outage cannot fit within one
    period, so only each period's first and last timestamps are needed. Gaps are detected within
    partitions of 1,000 periods, and then between partitions.
    """
    micros = F.unix_micros("processed_at")
    min_gap_micros = min_gap // timedelta(microseconds=1)
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    timestamps = live.select(micros.alias("first"), micros.alias("last")).dropna()
    period = (F.col("first") - F.pmod("first", F.lit(min_gap_micros))).alias("period")
    periods = timestamps.groupBy(period).agg(*bounds)
    periods = periods.withColumn(
        "stretch", F.expr(f"period div {1000 * min_gap_micros}")
    )

    def find_gaps(intervals: DataFrame, *partition_cols: str) -> DataFrame:
        previous_end = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return intervals.select(
            previous_end.alias("start"), F.col("first").alias("end")
        )

    gaps = find_gaps(periods, "stretch").union(
        find_gaps(periods.groupBy("stretch").agg(*bounds))
    )
    duration = F.col("end") - F.col("start")
    return gaps.filter(duration > min_gap_micros).select(
        F.timestamp_micros("start").alias("outage_start"),
        F.timestamp_micros("end").alias("outage_end"),
        (duration / _MICROS_PER_SECOND).alias("duration_s"),
    )


def drift(live: DataFrame) -> DataFrame:
    """Compute daily sentiment shares and their total variation distance from the overall shares."""
    label, n = F.lower("prediction"), F.col("n")
    daily_counts = (
        live.filter(F.col("processed_at").isNotNull() & label.isin(*CLASSES))
        .groupBy(utc_date(F.col("processed_at")).alias("processed_day"))
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(label == name).alias(name) for name in CLASSES),
        )
    )
    window = Window.partitionBy()
    overall_shares = {
        name: F.sum(name).over(window) / F.sum(n).over(window) for name in CLASSES
    }
    abs_diffs = [
        F.abs(F.col(name) / n - share) for name, share in overall_shares.items()
    ]
    shares = ((F.col(name) / n).alias(f"{name}_share") for name in CLASSES)
    return daily_counts.select(
        "processed_day", n, *shares, (sum(abs_diffs) / 2).alias("drift")
    )


def detect_alerts(
    metrics: DataFrame, rules: Mapping[str, AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return one alert per run of consecutive samples that breach a metric's rule.

    Samples are ordered by time and id, and each run is keyed by the next healthy sample. That
    sample is looked up within equal-sized range buckets, falling back to the first healthy sample
    in any later bucket.
    """
    name = F.col("metric_name")
    value = F.col("metric_value")
    is_breach = F.coalesce(
        *(F.when(name == n, F.expr(rule.is_bad)) for n, rule in rules.items())
    )
    monitored = metrics.filter(name.isin(*rules)).dropna(
        subset=["metric_time", "metric_value"]
    )
    sort_key = F.struct("metric_time", "id")
    healthy_key = F.when(~is_breach, sort_key).alias("good")
    samples = monitored.select(name, value, sort_key.alias("place"), healthy_key)
    samples = with_range_buckets(samples, "metric_name", "place")

    desc_window = Window.partitionBy(name).orderBy(F.desc("range"))
    fallback_key = F.min(F.min("good")).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = samples.groupBy(name, "range").agg(fallback_key.alias("later_good"))
    next_healthy = F.min("good").over(
        Window.partitionBy(name, "range").orderBy(F.desc("place"))
    )
    keyed_samples = samples.join(buckets, ["metric_name", "range"]).withColumn(
        "cleared", F.coalesce(next_healthy, "later_good")
    )
    lower_is_worse = [n for n, rule in rules.items() if rule.lower_is_worse]
    alerts = (
        keyed_samples.filter("good IS NULL")
        .groupBy(name, "cleared")
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("n"),
            F.when(name.isin(lower_is_worse), F.min(value))
            .otherwise(F.max(value))
            .alias("worst_value"),
        )
    )
    return alerts.selectExpr(
        "metric_name",
        "first.id AS first_id",
        "first.metric_time AS started_at",
        "cleared.metric_time AS cleared_at",
        "n",
        "worst_value",
    )
