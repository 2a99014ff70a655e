"""Replicate each stored micro-batch of the scoring stream to external databases."""

from pyspark.sql import DataFrame

from starsift import schemas
from starsift.operators.bookkeeping import as_stored_rows, batch_metrics, has_failed
from starsift.sources.databases import MongoDatabase, SqlDatabase
from starsift.sources.stores import to_store_rows

_LIVE_COLUMNS = [*schemas.LIVE_PREDICTIONS.names, "true_label", "cleaned_text"]


def mirror_to_sql(database: SqlDatabase, scored: DataFrame) -> None:
    """Append a batch's live predictions and metrics to SQL tables with auto-generated IDs."""
    database.append(scored.select(*_LIVE_COLUMNS).drop("id"), "realtime_predictions")
    database.append(batch_metrics(scored), "streaming_metrics")


def mirror_to_mongo(database: MongoDatabase, scored: DataFrame) -> None:
    """Upsert a batch's successful and failed rows into the history and dead-letter collections."""
    records_df = as_stored_rows(scored)
    for collection, predicate in (
        ("scored_reviews", ~has_failed()),
        ("failed_records", has_failed()),
    ):
        database.upsert(
            to_store_rows(records_df.filter(predicate)),
            collection,
            schemas.PREDICTION_KEY,
        )
