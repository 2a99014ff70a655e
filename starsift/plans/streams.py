"""Backfills: stream all available rows of a stored table and return the output.

Each backfill writes to a new scratch directory. The functions in `starsift.streaming`, and the
commands built on them, accept a caller-supplied source, output and checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.models.base import SentimentModel
from starsift.operators.inference import with_predictions
from starsift.operators.live import aggregate_confidence
from starsift.plans.preparation import publish
from starsift.plans.scoring import load_default_model
from starsift.sources.csv_files import parse_review_records
from starsift.sources.files import scratch_folder
from starsift.sources.tables import read_repartitioned, read_table, table_path
from starsift.sources.topics import FolderTopic
from starsift.streaming import archive, monitors
from starsift.streaming.redeliveries import DEDUP_COLUMNS, start_deduplication
from starsift.streaming.running import replay, state_sized_for
from starsift.streaming.scoring import ScoringOutput, start_scoring


def read_table_as_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream of several micro-batches."""
    return replay(read_table(spark, data_dir, name), table_path(data_dir, name))


def stream_score_reviews(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Score the topic, write history, dead letters, live rows and metrics; return the live rows."""
    messages_df = read_table_as_stream(spark, data_dir, "review_topic")
    output = _score(messages_df, model or load_default_model(spark, data_dir))
    return output.live().select(
        "msg_offset",
        "batch_id",
        "review_id",
        "product_id",
        "user_id",
        "score",
        "true_label",
        "text",
        "cleaned_text",
        "prediction",
        "class_id",
        "confidence",
        "api_latency_ms",
        "processed_at",
    )


def file_to_live_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Publish the CSV records, score the resulting stream, and aggregate sentiment by rating."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    publish(
        parse_review_records(read_repartitioned(spark, data_dir, "review_csv")), topic
    )
    output = _score(topic.stream(spark), model or load_default_model(spark, data_dir))
    return aggregate_confidence(output.live(), "score", "prediction")


def archive_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's JSON objects regardless of schema, and count the other messages."""
    path, checkpoint = _scratch_stream_paths(spark, "raw-archive")
    messages_df = read_table_as_stream(spark, data_dir, "review_topic")
    archive.await_raw_archive(archive.start_raw_archive(messages_df, path, checkpoint))
    return spark.read.parquet(path)


def archive_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every topic message using the feature event schema."""
    path, checkpoint = _scratch_stream_paths(spark, "typed-archive")
    messages_df = read_table_as_stream(spark, data_dir, "review_topic")
    query = archive.start_typed_archive(
        messages_df, schemas.FEATURE_EVENT, path, checkpoint
    )
    query.awaitTermination()
    return spark.read.parquet(path)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews that were redelivered after producer retries and restarts."""
    path, checkpoint = _scratch_stream_paths(spark, "first-deliveries")
    messages_df = read_table_as_stream(spark, data_dir, "review_topic")
    with state_sized_for(read_table(spark, data_dir, "review_topic")):
        query = start_deduplication(messages_df, path, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(path).select(*DEDUP_COLUMNS)


def stream_sentiment_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute sentiment counts, average confidence and average latency."""
    return _run_monitor(
        spark, data_dir, "realtime_predictions", monitors.sentiment_per_minute
    )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor accuracy against star ratings in 30-minute sliding windows, and flag low accuracy."""
    return _run_monitor(
        spark, data_dir, "realtime_predictions", monitors.accuracy_windows
    )


def stream_product_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Score incoming events, and maintain each product's sentiment counts and latest prediction."""
    watch = partial(
        monitors.product_sentiment, model=model or load_default_model(spark, data_dir)
    )
    return _run_monitor(spark, data_dir, "review_topic", watch)


def _score(messages_df: DataFrame, model: SentimentModel) -> ScoringOutput:
    path, checkpoint = _scratch_stream_paths(messages_df.sparkSession, "scoring")
    output = ScoringOutput(messages_df.sparkSession, path)
    scorer = partial(with_predictions, model=model)
    start_scoring(messages_df, scorer, output, checkpoint).awaitTermination()
    return output


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    table: str,
    watch: Callable[[DataFrame], monitors.Monitor],
) -> DataFrame:
    path, checkpoint = _scratch_stream_paths(spark, "monitor")
    monitor = watch(read_table_as_stream(spark, data_dir, table))
    with state_sized_for(read_table(spark, data_dir, table)):
        query = monitor.start(path, checkpoint)
    query.awaitTermination()
    return monitor.table(path).read()


def _scratch_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    folder = scratch_folder(spark, label)
    return f"{folder}/output", f"{folder}/checkpoint"
