"""Reports over all stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import history
from starsift.operators.distributions import histogram
from starsift.operators.exploration import top_products
from starsift.operators.score_analysis import label_distribution_by_rating
from starsift.sources.files import scratch_folder
from starsift.sources.tables import read_table, save_table


def history_dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 100
) -> DataFrame:
    """Build all six cards from one history snapshot and save its latest rows with all columns."""
    history_df = _read_history(spark, data_dir)
    latest_df = history.newest(history_df, limit).drop("processed_ts")
    return history.dashboard_cards(
        history_df, save_table(latest_df, output or scratch_folder(spark, "newest"))
    )


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored and failed review counts, mean confidence and mean latency."""
    return history.summary(
        _read_history(spark, data_dir), _read_dead_letters(spark, data_dir)
    )


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of stored predictions routed to the dead-letter table."""
    return history.error_rate(
        _read_history(spark, data_dir), _read_dead_letters(spark, data_dir)
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and mean confidence of each predicted sentiment."""
    return history.sentiment_distribution(_read_history(spark, data_dir))


def processed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews processed per hour."""
    return history.count_per_hour(_read_history(spark, data_dir))


def predictions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count and mean confidence per day."""
    return history.daily_stats(_read_history(spark, data_dir))


def latest_predictions(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest `limit` predictions with their text, confidence and star rating."""
    return history.newest(_read_history(spark, data_dir), limit).select(
        "record_id",
        "place",
        "text",
        "prediction",
        "confidence",
        "score",
        "processed_at",
    )


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by star rating and predicted sentiment."""
    return label_distribution_by_rating(
        _read_history(spark, data_dir), "prediction"
    ).drop("share")


def sentiment_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted sentiment distribution per product and per user."""
    return history.sentiment_by_entity(_read_history(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of model confidence with 10 equal-width bins from 0 to 1."""
    return histogram(_read_history(spark, data_dir), "confidence", 10, span=(0.0, 1.0))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scoring latency with 20 equal-width bins from min to max."""
    return histogram(_read_history(spark, data_dir), "api_latency_ms", 20)


def confidence_band_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy against rating-derived labels for each confidence band."""
    return history.accuracy_by_confidence_band(_read_history(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with accuracy against rating-derived labels per confidence bin."""
    return history.calibration(_read_history(spark, data_dir))


def confident_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-confidence predictions with their star ratings for accuracy analysis."""
    confident_df = _read_history(spark, data_dir).filter(
        F.col("confidence") >= history.HIGH_CONFIDENCE
    )
    return confident_df.select("record_id", "score", "prediction", "confidence")


def top_scored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by prediction count."""
    return top_products(_read_history(spark, data_dir), 10)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead-letter records by reason: record count, batch count, first and last seen."""
    return history.failure_reasons(_read_dead_letters(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_reviews")


def _read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "failed_records")
