"""Queries for the live dashboard panels, based on the live table and the batch metrics.

Failed and duplicate rows are included. Panels with a lookback window take `now`, which defaults to
the latest timestamp in the table so that a stopped stream still shows its last state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows, constant_rows, partition_salt
from starsift.functions.numbers import round_aggregate
from starsift.functions.times import DAY, HOUR, MINUTE, period_start, utc_date
from starsift.operators.quantiles import estimate_quantiles
from starsift.operators.ranking import get_top_n

DEFAULT_RANGE = timedelta(minutes=30)

# Theta sketches of this size are exact up to 2^14 distinct values, and within about 1% above that.
_THETA_SKETCH_LG_NOM_ENTRIES = 14


def filter_time_range(
    live: DataFrame, lookback: timedelta = DEFAULT_RANGE, now: datetime | None = None
) -> DataFrame:
    """Return the rows in the dashboard's time range, inclusive of both bounds."""
    recent = live.filter(
        F.col("processed_at") >= _cutoff_time(live, "processed_at", lookback, now)
    )
    return recent.filter(F.col("processed_at") <= now) if now else recent


def filter_recent(
    df: DataFrame,
    lookback: timedelta,
    time_col: str = "processed_at",
    now: datetime | None = None,
) -> DataFrame:
    """Return the rows with a timestamp strictly after `now - lookback`, up to and including `now`."""
    return df.filter(_is_in_time_range(df, time_col, lookback, now))


def newest(df: DataFrame, limit: int, time_col: str = "processed_at") -> DataFrame:
    """Return the latest rows, ranked in `place`. `id` breaks ties, as a batch shares a timestamp."""
    return get_top_n(df, limit, F.desc_nulls_last(time_col), F.desc("id"))


def with_preview(live: DataFrame, max_chars: int) -> DataFrame:
    """Replace `text` with a `preview` column truncated to `max_chars` characters."""
    return live.withColumn("preview", F.substring("text", 1, max_chars)).drop("text")


def aggregate_by_minute(live: DataFrame, *keys: str) -> DataFrame:
    """Compute count `n`, mean confidence and mean latency by minute and `keys`. Supports streams."""
    return (
        live.filter(F.col("processed_at").isNotNull())
        .groupBy(
            period_start(F.col("processed_at"), MINUTE).alias("minute_start"), *keys
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("confidence").alias("avg_confidence"),
            F.avg("api_latency_ms").alias("avg_latency_ms"),
        )
    )


def count_latest_hours(live: DataFrame, limit: int) -> DataFrame:
    """Count `predictions` per hour for the latest `limit` hours that have data."""
    return (
        live.filter(F.col("processed_at").isNotNull())
        .groupBy(period_start(F.col("processed_at"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("predictions"))
        .orderBy(F.desc("hour_start"))
        .limit(limit)
    )


def aggregate_confidence(predictions: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the row count `n` and `avg_confidence` per group."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg("confidence").alias("avg_confidence")
    )


def rank_sentiments_by_confidence(live: DataFrame) -> DataFrame:
    """Rank sentiments by descending mean confidence, with the rank in `place`."""
    confidence = round_aggregate(F.col("avg_confidence"), 12)
    window = Window.orderBy(
        confidence.desc_nulls_last(), F.asc_nulls_last("prediction")
    )
    return aggregate_confidence(live, "prediction").withColumn(
        "place", F.row_number().over(window)
    )


def select_rating_confidence_points(live: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` points by `id` for the confidence vs. rating scatter plot."""
    confidence = F.col("confidence")
    points = live.filter(F.col("score").isNotNull() & confidence.isNotNull()).orderBy(
        "id"
    )
    return points.limit(limit).select(
        "id",
        F.col("score").alias("rating"),
        F.round(confidence, 2).alias("confidence"),
        "prediction",
    )


def estimate_latency_percentiles(live: DataFrame) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency, along with the exact count and maximum."""
    latencies = live.filter(F.col("processed_at").isNotNull()).select(
        utc_date(F.col("processed_at")).alias("processed_day"),
        F.col("api_latency_ms").alias("value"),
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    daily_stats = estimate_quantiles(latencies, ["processed_day"], percentiles)
    return daily_stats.withColumnRenamed("highest", "max_ms")


def estimate_daily_distinct_counts(live: DataFrame) -> DataFrame:
    """Estimate distinct batches, reviews, products and users per day and overall (period 'all').

    The total is the union of the daily sketches. A theta sketch depends only on the set of input
    values, so duplicates and row order do not affect the estimates.
    """
    ids = {
        "n_batches": F.col("batch_id"),
        "n_reviews": F.col("review_id"),
        "n_products": F.col("product_id"),
        "n_users": F.col("user_id"),
    }
    merge_aggs = [F.sum("n").alias("n")]
    merge_aggs += [
        F.theta_union_agg(name, _THETA_SKETCH_LG_NOM_ENTRIES).alias(name)
        for name in ids
    ]
    daily = (
        live.filter(F.col("processed_at").isNotNull())
        .groupBy(
            utc_date(F.col("processed_at")).alias("day"), partition_salt().alias("lane")
        )
        .agg(
            F.count("*").alias("n"),
            *(_distinct_sketch(c).alias(name) for name, c in ids.items()),
        )
        .groupBy("day")
        .agg(*merge_aggs)
    )
    default_total = constant_rows(live.sparkSession, [{"period": "all", "n": 0}])
    return (
        daily.withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(*merge_aggs)
        .withColumns({name: F.theta_sketch_estimate(name) for name in ids})
    )


def build_dashboard_panels(
    live: DataFrame, metrics: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compute the `figure` of each headline and per-sentiment `panel`, by `label` or for 'all'.

    All panels are computed in one pass over the live table, so they are mutually consistent.
    """
    aggs = {
        "n": F.count("*"),
        "n_labelled": F.count("prediction"),
        "n_5_minutes": F.count_if(
            _is_in_time_range(live, "processed_at", 5 * MINUTE, now)
        ),
        "n_24_hours": F.count_if(_is_in_time_range(live, "processed_at", DAY, now)),
        "n_confidence": F.count("confidence"),
        "confidence": F.sum("confidence"),
        "n_latency": F.count("api_latency_ms"),
        "latency": F.sum("api_latency_ms"),
    }
    label_stats = live.groupBy("prediction").agg(
        *(agg.alias(name) for name, agg in aggs.items()),
        F.max("confidence").alias("best"),
    )
    # Each label also rolls up into the headline totals. The batch metrics always contribute a row,
    # so the headline panels exist even when there are no predictions.
    scopes = explode_rows(
        [
            {"headline": False, "label": F.col("prediction")},
            {"headline": True, "label": "all"},
        ]
    )
    batch_stats = metrics.agg(
        F.lit(True).alias("headline"),
        F.lit("all").alias("label"),
        F.count_distinct("batch_id").alias("batches"),
        F.count("*").alias("reports"),
    )
    totals = (
        label_stats.select("*", scopes)
        .unionByName(batch_stats, allowMissingColumns=True)
        .filter(F.col("label").isNotNull())
        .groupBy("headline", "label")
        .agg(
            *(
                F.coalesce(F.sum(c), F.lit(0)).alias(c)
                for c in [*aggs, "batches", "reports"]
            ),
            F.max("best").alias("best"),
        )
        .withColumn("all_labelled", F.max("n_labelled").over(Window.partitionBy()))
    )
    return (
        totals.select("label", _explode_panels())
        .filter("shown")
        .select("panel", "label", "figure")
    )


def build_range_panels(range_df: DataFrame, confidence_threshold: float) -> DataFrame:
    """Compute the `figure` values of the six time range panels, by minute, prediction or `id`.

    The four aggregate panels are computed in one pass.
    """
    minute = F.col("minute_start")
    label = F.col("prediction")
    figures_sql = """CASE grouping_id()
        WHEN 0 THEN map('sentiment_trend', double(count(*)))
        WHEN 1 THEN map('confidence_trend', avg(confidence))
        ELSE map('sentiment_count', double(count(*)), 'sentiment_confidence', avg(confidence))
    END AS figures"""
    panels = (
        range_df.withColumn("minute_start", period_start(F.col("processed_at"), MINUTE))
        .groupingSets([[minute, label], [minute], [label]], minute, label)
        .agg(F.expr(figures_sql))
        .select(minute, label, F.explode("figures").alias("panel", "figure"))
    )
    low_confidence = range_df.filter(F.col("confidence") < confidence_threshold)
    list_panels = {
        "recent": newest(range_df, 50),
        "low_confidence": newest(low_confidence, 30),
    }
    for name, rows in list_panels.items():
        panel = rows.selectExpr(
            f"'{name}' AS panel", "prediction", "id", "place AS figure"
        )
        panels = panels.unionByName(panel, allowMissingColumns=True)
    return panels.select("panel", minute, label, "id", "figure")


def _explode_panels() -> Column:
    is_headline, n = F.col("headline"), F.col("n")
    n_recent = F.col("n_24_hours")
    n_confidence = F.col("n_confidence")
    avg_confidence = round_aggregate(F.try_divide("confidence", n_confidence), 3)
    panels = [
        ("total", is_headline, n),
        ("last_5_minutes", is_headline, F.col("n_5_minutes")),
        ("avg_confidence", is_headline, avg_confidence),
        (
            "avg_latency",
            is_headline,
            round_aggregate(F.try_divide("latency", "n_latency"), 2),
        ),
        ("max_confidence", is_headline, F.col("best")),
        ("metric_batches", is_headline, F.col("batches")),
        ("metric_rows", is_headline, F.col("reports")),
        ("sentiment_count", ~is_headline, n),
        ("sentiment_pct", ~is_headline, F.try_divide(100 * n, "all_labelled")),
        ("sentiment_count_24h", ~is_headline & (n_recent > 0), n_recent),
        ("sentiment_confidence", ~is_headline & (n_confidence > 0), avg_confidence),
        ("sentiment_confidence_rows", ~is_headline & (n_confidence > 0), n_confidence),
    ]
    return explode_rows(
        {"panel": panel, "shown": is_shown, "figure": value.cast("double")}
        for panel, is_shown, value in panels
    )


def _is_in_time_range(
    df: DataFrame, time_col: str, lookback: timedelta, now: datetime | None
) -> Column:
    is_recent = F.col(time_col) > _cutoff_time(df, time_col, lookback, now)
    return is_recent & (F.col(time_col) <= now) if now else is_recent


def _cutoff_time(
    df: DataFrame, time_col: str, lookback: timedelta, now: datetime | None
) -> Column:
    """Return the cutoff as a literal or bare scalar subquery, for Parquet predicate pushdown."""
    return F.lit(now - lookback) if now else df.agg(F.max(time_col) - lookback).scalar()


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first, because theta sketches ignore empty strings, which are valid ids.
    return F.theta_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _THETA_SKETCH_LG_NOM_ENTRIES
    )
