"""Reports on the history and dead-letter stores, where `processed_at` is a string."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows, once
from starsift.functions.labels import agrees_with_stars
from starsift.functions.numbers import equal_width_bin, round_aggregate
from starsift.functions.times import (
    HOUR,
    format_time,
    parse_time,
    period_start,
    utc_date,
)
from starsift.operators.live import aggregate_confidence
from starsift.operators.ranking import get_top_n

# Inclusive lower bounds of the medium and high confidence bands.
MEDIUM_CONFIDENCE, HIGH_CONFIDENCE = 0.6, 0.8


def with_processed_ts(stored: DataFrame) -> DataFrame:
    """Add `processed_ts`, the timestamp parsed from `processed_at`, or null if parsing fails."""
    return stored.withColumn("processed_ts", once(parse_time(F.col("processed_at"))))


def both_stores(history: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Union the history and dead letters, adding a `store` column that identifies the source."""
    return history.withColumn("store", F.lit("history")).unionByName(
        dead_letters.withColumn("store", F.lit("dead_letters")),
        allowMissingColumns=True,
    )


def summary(history: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return the row count of each store, plus mean confidence and latency.

    Both means include only history rows with a non-null confidence.
    """
    latency = F.when(F.col("confidence").isNotNull(), F.col("api_latency_ms"))
    return (
        both_stores(history, dead_letters.select())
        .agg(
            F.count_if(F.col("store") == "history").alias("total_reviews"),
            F.count_if(F.col("store") == "dead_letters").alias("failed_reviews"),
            round_aggregate(F.avg("confidence"), 3).alias("avg_confidence"),
            round_aggregate(F.avg(latency), 2).alias("avg_latency_ms"),
        )
        .fillna(0.0)
    )


def error_rate(history: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Compute the percentage of stored rows that are dead letters; null if there are no rows."""
    scored = F.col("total_reviews")
    failed = F.col("failed_reviews")
    return summary(history, dead_letters).select(
        scored.alias("scored"),
        failed.alias("failed"),
        F.try_divide(100 * failed, scored + failed).alias("error_pct"),
    )


def sentiment_distribution(history: DataFrame) -> DataFrame:
    """Return the count, percentage and mean confidence per predicted label, ranked by count."""
    n = F.col("n")
    rank_window = Window.orderBy(n.desc(), F.asc_nulls_last("prediction"))
    return aggregate_confidence(history, "prediction").select(
        "prediction",
        n,
        (100 * n / F.sum(n).over(Window.partitionBy())).alias("pct"),
        "avg_confidence",
        F.row_number().over(rank_window).alias("place"),
    )


def count_per_hour(history: DataFrame, since: datetime | None = None) -> DataFrame:
    """Count rows per UTC hour, labelled like '2025-03-01 09:00', optionally starting at `since`."""
    ts = F.col("processed_ts")
    filtered = with_processed_ts(history).filter(
        ts >= since if since else ts.isNotNull()
    )
    counts = filtered.groupBy(period_start(ts, HOUR).alias("hour")).agg(
        F.count("*").alias("n")
    )
    label = F.translate(F.substring(format_time(F.col("hour")), 1, 16), "T", " ")
    return counts.select(label.alias("hour_label"), "n")


def daily_stats(history: DataFrame) -> DataFrame:
    """Return the row count and mean confidence per UTC day."""
    ts = F.col("processed_ts")
    filtered = with_processed_ts(history).filter(ts.isNotNull())
    return aggregate_confidence(filtered, utc_date(ts).alias("processed_day"))


def newest(history: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows with their rank in `place`; invalid timestamps sort last."""
    sort_keys = F.desc_nulls_last("processed_ts"), F.desc("record_id")
    return get_top_n(with_processed_ts(history), limit, *sort_keys)


def dashboard_cards(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute the `figure` values for the six history dashboard cards.

    `recent` is the output of `newest`.
    """
    by_label = aggregate_confidence(history, "prediction")
    cols = ("prediction", "record_id", "score")
    cards = {
        "total": history.selectExpr("count(*) AS figure"),
        "sentiment": by_label.selectExpr("prediction", "n AS figure"),
        "confidence": by_label.selectExpr("prediction", "avg_confidence AS figure"),
        "daily": daily_stats(history).selectExpr("processed_day", "n AS figure"),
        "scatter": history.filter("score IS NOT NULL").selectExpr(
            *cols, "confidence AS figure"
        ),
        "recent": recent.selectExpr(*cols, "place AS figure"),
    }
    tagged = (df.withColumn("card", F.lit(name)) for name, df in cards.items())
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return combined.select(
        "card", "prediction", "processed_day", "record_id", "score", "figure"
    )


def sentiment_by_entity(history: DataFrame) -> DataFrame:
    """Return the count `n` and `share` of each predicted label per product and per user."""
    entities = explode_rows(
        {"entity_kind": kind, "entity_id": F.col(f"{kind}_id")}
        for kind in ("product", "user")
    )
    counts = (
        history.select(entities, "prediction")
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_kind", "entity_id", "prediction")
        .agg(F.count("*").alias("n"))
    )
    # Each window partition has one row per label, regardless of the entity's review count.
    entity_window = Window.partitionBy("entity_kind", "entity_id")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(entity_window))


def accuracy_by_confidence_band(history: DataFrame) -> DataFrame:
    """Compute accuracy against star ratings for the low, medium and high confidence bands."""
    confidence = F.col("confidence")
    score = F.col("score")
    band = (
        F.when(confidence < MEDIUM_CONFIDENCE, "low")
        .when(confidence < HIGH_CONFIDENCE, "medium")
        .otherwise("high")
    )
    return (
        history.filter(confidence.isNotNull() & score.isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(agrees_with_stars(F.col("prediction"), score)).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def calibration(history: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean confidence minus accuracy for each confidence bin that has rated rows."""
    correct_count = F.count_if(agrees_with_stars(F.col("prediction"), F.col("score")))
    return (
        history.filter(F.col("score").isNotNull() & F.col("confidence").between(0, 1))
        .groupBy(equal_width_bin(F.col("confidence"), num_bins, 0.0, 1.0).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("confidence").alias("avg_confidence"),
            (correct_count / F.count("*")).alias("accuracy"),
        )
        .withColumn("overconfidence", F.col("avg_confidence") - F.col("accuracy"))
    )


def failure_reasons(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters and affected batches per `reason`, with first and last seen timestamps.

    `reason` is the error message with its numbers masked.
    """
    return (
        with_processed_ts(dead_letters)
        .groupBy(F.regexp_replace("error", r"\d+", "#").alias("reason"))
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("processed_ts").alias("first_seen"),
            F.max("processed_ts").alias("last_seen"),
        )
    )


def label_transitions(rescored: DataFrame) -> DataFrame:
    """Count `old_prediction` to `prediction` transitions and how often each matches the rating."""
    old = F.col("old_prediction")
    new = F.col("prediction")
    score = F.col("score")
    return rescored.groupBy(
        F.lower(old).alias("old_prediction"), new.alias("new_prediction")
    ).agg(
        F.count("*").alias("n"),
        F.count(score).alias("rated"),
        F.count_if(agrees_with_stars(old, score)).alias("old_correct"),
        F.count_if(agrees_with_stars(new, score)).alias("new_correct"),
    )
