"""Archive topics to Parquet. Spark's file sink guarantees exactly-once writes across restarts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.operators.events import decode_messages, with_payload
from starsift.streaming.running import build_checkpointed_writer

log = logging.getLogger(__name__)

_OBSERVATION_NAME = "archive"


def start_raw_archive(
    messages: DataFrame, path: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Archive all JSON objects regardless of schema, counting dropped messages in query metrics."""
    payload = F.col("payload")
    valid_df = (
        with_payload(messages)
        .observe(_OBSERVATION_NAME, F.count_if(payload.isNull()).alias("dropped"))
        .filter(payload.isNotNull())
        .select("msg_offset", "payload", "field_names")
    )
    return _start_archive(valid_df, path, checkpoint, follow)


def await_raw_archive(query: StreamingQuery, poll_interval_s: int = 5) -> int:
    """Await query termination, logging each batch's dropped message count, and return the total."""
    total_dropped = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_interval_s)
        for progress in query.recentProgress:
            if (
                progress.batchId > last_batch_id
                and _OBSERVATION_NAME in progress.observedMetrics
            ):
                last_batch_id = progress.batchId
                num_dropped = progress.observedMetrics[_OBSERVATION_NAME].dropped
                log.info(
                    "Batch %d: %d messages were not JSON objects",
                    last_batch_id,
                    num_dropped,
                )
                total_dropped += num_dropped
    return total_dropped


def start_typed_archive(
    messages: DataFrame,
    schema: StructType,
    path: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Parse messages with `schema` and archive them. Nonconforming ones become all-null rows."""
    return _start_archive(decode_messages(messages, schema), path, checkpoint, follow)


def _start_archive(
    df: DataFrame, path: str, checkpoint: str, follow: bool
) -> StreamingQuery:
    output_df = df.withColumn("processed_at", F.current_timestamp())
    return (
        build_checkpointed_writer(output_df, checkpoint, follow)
        .format("parquet")
        .start(path)
    )
