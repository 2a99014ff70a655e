"""Deduplicate review events, regardless of how often or how late they are redelivered."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.events import parse_events
from starsift.streaming.running import build_checkpointed_writer

# Deduplication key. A review whose text or star rating was edited counts as a new review.
DEDUP_COLUMNS = ("review_id", "product_id", "user_id", "score", "text")


def first_deliveries(events_df: DataFrame) -> DataFrame:
    """Deduplicate review events, keeping a 32-byte hash in state instead of the review text.

    Spark does not deduplicate a stream before shuffling it, so a producer repeatedly sending one
    review would cause data skew. Map-side deduplication of each Arrow batch prevents this.
    """
    hashed_df = events_df.withColumn(
        "_digest", F.unhex(F.sha2(F.to_json(F.struct(*DEDUP_COLUMNS)), 256))
    )
    locally_deduped_df = hashed_df.mapInArrow(
        _deduplicate_arrow_batches, hashed_df.schema
    )
    return locally_deduped_df.dropDuplicates(["_digest"]).drop("_digest")


def start_deduplication(
    messages: DataFrame, path: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Start a query that appends a topic's deduplicated review events to a Parquet table."""
    deduped_df = first_deliveries(parse_events(messages))
    return (
        build_checkpointed_writer(deduped_df, checkpoint, follow)
        .format("parquet")
        .start(path)
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))
