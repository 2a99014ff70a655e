"""Load, reconcile and repair the prediction stores.

Input tables are never modified: jobs that write initialize their store as a copy in `output`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.concurrency import run_together
from starsift.functions.labels import CLASSES, POSITIVE
from starsift.functions.times import format_time
from starsift.models.base import SentimentModel
from starsift.operators import bookkeeping, history, joins
from starsift.operators.bookkeeping import has_failed
from starsift.operators.inference import with_predictions
from starsift.operators.ranking import with_row_number
from starsift.plans.scoring import load_default_model
from starsift.sources import files
from starsift.sources.csv_files import export_submission
from starsift.sources.scans import count_input_files
from starsift.sources.stores import PredictionStore, read_documents, write_documents
from starsift.sources.tables import (
    append_with_ids,
    get_max_id,
    materialize,
    read_or_empty,
    read_repartitioned,
    read_table,
    save_table,
    table_path,
)

_RESULT_COLUMNS = ("prediction", "class_id", "confidence", "error", "api_latency_ms")


def upsert_prediction_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently upsert successful feed rows into the history, keyed by review and batch."""
    history_df = read_table(spark, data_dir, "scored_reviews")
    success_df = read_table(spark, data_dir, "prediction_feed").filter(~has_failed())
    store = _upsert_feed(
        output or files.scratch_folder(spark, "history"), history_df, success_df
    )
    value_cols = [
        c for c in history_df.columns if c not in ("record_id", *schemas.PREDICTION_KEY)
    ]
    merged_df = store.read().select(*schemas.PREDICTION_KEY, *value_cols)
    return bookkeeping.with_origin(merged_df, history_df, success_df)


def route_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each feed row to the history or the dead-letter store, and return the dead letters."""
    output = output or files.scratch_folder(spark, "stores")
    feed = read_table(spark, data_dir, "prediction_feed")
    routes = {
        "scored_reviews": feed.filter(~has_failed()),
        "failed_records": feed.filter(has_failed()),
    }
    upsert_tasks = [
        partial(
            _upsert_feed,
            table_path(output, name),
            read_table(spark, data_dir, name),
            df,
        )
        for name, df in routes.items()
    ]
    history_store, dead_letter_store = run_together(spark, upsert_tasks)
    dead_letters_df = dead_letter_store.read().select(
        *schemas.PREDICTION_KEY, "product_id", "text", *_RESULT_COLUMNS, "processed_at"
    )
    return bookkeeping.with_exists_flag(
        dead_letters_df, history_store.read(), "also_scored"
    )


def append_live_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every feed row, including failures, to the live table that the dashboards read."""
    output = output or files.scratch_folder(spark, "live")
    if not count_input_files(read_or_empty(spark, schemas.LIVE_PREDICTIONS, output)):
        save_table(read_table(spark, data_dir, "realtime_predictions"), output)
    feed = read_table(spark, data_dir, "prediction_feed")
    prev_max_id = get_max_id(spark, output)
    if not feed.isEmpty():
        append_with_ids(bookkeeping.as_live_rows(feed), output, prev_max_id)
    live_df = read_or_empty(spark, schemas.LIVE_PREDICTIONS, output)
    return live_df.withColumn("appended", F.col("id") > prev_max_id)


def append_batch_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append per-batch feed metrics: size, failures, confidence, latency and label counts."""
    output = output or files.scratch_folder(spark, "metrics")
    feed = read_table(spark, data_dir, "prediction_feed")
    metrics_df = bookkeeping.batch_metrics(feed)
    if not feed.isEmpty():
        append_with_ids(metrics_df, output, get_max_id(spark, output))
    return read_or_empty(spark, metrics_df.schema, output)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its latest prediction, using default values for unmatched reviews."""
    reviews_df = read_table(spark, data_dir, "reviews").select(
        "review_id", "product_id", "score"
    )
    return joins.attach_predictions(
        reviews_df, read_table(spark, data_dir, "prediction_feed")
    )


def read_prediction_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history and dead letters as JSON documents, then read both as one typed table."""
    output = output or files.scratch_folder(spark, "documents")

    def round_trip_json(table: str) -> DataFrame:
        write_documents(read_table(spark, data_dir, table), f"{output}/{table}")
        return read_documents(spark, f"{output}/{table}")

    tasks = [
        partial(round_trip_json, table)
        for table in ("scored_reviews", "failed_records")
    ]
    return history.with_processed_ts(
        history.both_stores(*run_together(spark, tasks))
    ).select(
        "store",
        "record_id",
        *schemas.PREDICTION_KEY,
        "product_id",
        "score",
        "text",
        "prediction",
        "confidence",
        "error",
        "api_latency_ms",
        "processed_ts",
    )


def numbered_predictions_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export live predictions as a consecutively numbered CSV submission: 1 if positive, else 0."""
    is_positive = F.col("class_id").eqNullSafe(CLASSES.index(POSITIVE)).cast("int")
    live_df = read_table(spark, data_dir, "realtime_predictions")
    numbered_df = with_row_number(
        live_df.select("id", is_positive.alias("predicted")), "id", "line_no"
    )
    return export_submission(
        numbered_df, output or files.scratch_folder(spark, "submission")
    )


def reconcile_prediction_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate predictions across the live table and the two stores."""
    tables = ("realtime_predictions", "scored_reviews", "failed_records")
    return bookkeeping.reconcile(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def redrive_failed_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Rescore dead letters whose review is not in the history, and upsert the successful rows."""
    history_df = read_table(spark, data_dir, "scored_reviews")
    store = _open_store(output or files.scratch_folder(spark, "history"), history_df)
    pending_df = bookkeeping.pending_failures(
        read_table(spark, data_dir, "failed_records"), store.read()
    )
    rescored_df = with_predictions(
        pending_df, model or load_default_model(spark, data_dir)
    )
    result_df = materialize(
        rescored_df.withColumn("processed_at", format_time(F.now())), "redrive"
    )
    store.upsert(result_df.filter(~has_failed()))
    return result_df.select(
        *schemas.PREDICTION_KEY,
        "failures",
        "prediction",
        "class_id",
        "confidence",
        (~has_failed()).alias("recovered"),
    )


def rescore_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Rescore the history into a new table, and return the label transitions between models."""
    history_df = read_repartitioned(spark, data_dir, "scored_reviews")
    rescored_df = with_predictions(
        history_df.withColumn("old_prediction", F.col("prediction")),
        model or load_default_model(spark, data_dir),
    )
    return history.label_transitions(
        save_table(rescored_df, output or files.scratch_folder(spark, "rescored"))
    )


def _open_store(path: str, initial: DataFrame) -> PredictionStore:
    store = PredictionStore(initial.sparkSession, path)
    store.start_from(initial)
    return store


def _upsert_feed(path: str, initial: DataFrame, feed: DataFrame) -> PredictionStore:
    store = _open_store(path, initial)
    store.upsert(feed.withColumnRenamed("seq", "record_id"))
    return store
