"""Prepare predictions for storage, compute batch metrics and reconcile the stores."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.times import format_time, parse_time
from starsift.operators.keys import latest_per_key, exclude_keys
from starsift.schemas import LIVE_PREDICTIONS, PREDICTION_KEY


def has_failed() -> Column:
    """Return a predicate matching dead letters, i.e. predictions with a non-empty `error`."""
    return F.coalesce(F.col("error") != "", F.lit(False))


def as_live_rows(predictions: DataFrame) -> DataFrame:
    """Convert scorer output to the live table schema, without the `id` column."""
    parsed = predictions.withColumn("processed_at", parse_time(F.col("processed_at")))
    return parsed.select(*(name for name in LIVE_PREDICTIONS.names if name != "id"))


def as_stored_rows(live: DataFrame) -> DataFrame:
    """Format `processed_at` as a string and rename `id` to `record_id` for storage."""
    formatted = live.withColumn("processed_at", format_time(F.col("processed_at")))
    return formatted.withColumnRenamed("id", "record_id")


def batch_metrics(predictions: DataFrame) -> DataFrame:
    """Compute per-batch metrics in long format.

    The metrics are row count, failure count, mean confidence, mean latency and label counts.
    """
    batch_sql = """map(
        'reviews_per_batch', double(count(*)),
        'failed_inference_count', count(error),
        'average_confidence', coalesce(avg(confidence), 0),
        'avg_api_latency_ms', coalesce(avg(api_latency_ms), 0))"""
    label_sql = "map('sentiment_count', double(count(*)))"
    batch_id = F.col("batch_id")
    label = F.col("prediction")
    return (
        predictions.groupingSets([[batch_id], [batch_id, label]], batch_id, label)
        .agg(
            F.expr(f"IF(grouping(prediction) = 1, {batch_sql}, {label_sql}) AS metrics")
        )
        .select(
            batch_id, label, F.explode("metrics").alias("metric_name", "metric_value")
        )
        .selectExpr(
            "batch_id",
            "metric_name",
            "prediction AS sentiment",
            "metric_value",
            "now() AS metric_time",
        )
    )


def with_origin(merged: DataFrame, stored: DataFrame, upserted: DataFrame) -> DataFrame:
    """Add `origin`: whether the upsert into `stored` 'inserted', 'updated' or 'kept' each row."""
    upserted_keys = upserted.select(*PREDICTION_KEY).distinct()
    changes = with_exists_flag(upserted_keys, stored, "was_stored").select(
        *PREDICTION_KEY,
        F.when(F.col("was_stored"), "updated").otherwise("inserted").alias("origin"),
    )
    return merged.join(changes, list(PREDICTION_KEY), "left").fillna({"origin": "kept"})


def with_exists_flag(
    predictions: DataFrame, other: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `other` has a row for the same review and batch."""
    keys = other.select(*PREDICTION_KEY).distinct().withColumn(flag_col, F.lit(True))
    return predictions.join(keys, list(PREDICTION_KEY), "left").fillna(
        {flag_col: False}
    )


def reconcile(
    live: DataFrame, history: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return keys without exactly one live and one stored row, with row counts and `problem`."""
    tables = {"live_rows": live, "history_rows": history, "failed_rows": dead_letters}
    keys = [
        df.select(*PREDICTION_KEY, F.lit(name).alias("table"))
        for name, df in tables.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, keys)
        .groupBy(*PREDICTION_KEY)
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in tables))
    )
    live_count, history_count, failed_count = map(F.col, tables)
    problem = (
        F.when(live_count == 0, "missing_live")
        .when(history_count + failed_count == 0, "missing_stored")
        .when((history_count > 0) & (failed_count > 0), "both_stores")
        .when((live_count > 1) | (history_count + failed_count > 1), "repeated")
    )
    return counts.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def count_predictions_by_store(
    live: DataFrame, stored: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Count predictions by label in each of the scoring stream's output tables.

    If no rows were lost or duplicated, `live_rows`, `live_messages` and `metric_total` are equal.
    """
    label_counts = metrics.filter(F.col("metric_name") == "sentiment_count")
    counts = [
        live.groupBy("prediction").agg(
            F.count("*").alias("live_rows"),
            F.count_distinct("msg_offset").alias("live_messages"),
        ),
        stored.groupBy("prediction").agg(
            F.count_distinct("review_id").alias("stored_reviews")
        ),
        label_counts.groupBy(F.col("sentiment").alias("prediction")).agg(
            F.sum(F.col("metric_value").cast("long")).alias("metric_total")
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "prediction", "full"), counts
    ).fillna(0)


def pending_failures(dead_letters: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest dead letter and `failures` count for each review not in the history."""
    latest = latest_per_key(
        dead_letters, ["review_id"], "record_id", F.count("*").alias("failures")
    )
    return exclude_keys(latest, history, ["review_id"])
