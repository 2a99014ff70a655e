"""The main stream: score review events, and store them for analysis and for the dashboards."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.concurrency import run_together
from starsift.operators.bookkeeping import as_stored_rows, batch_metrics, has_failed
from starsift.operators.events import parse_events
from starsift.operators.inference import Scorer
from starsift.operators.reviews import normalize_reviews
from starsift.sources.daily_log import DailyLog
from starsift.sources.stores import PredictionStore
from starsift.sources.tables import table_path
from starsift.streaming.running import build_checkpointed_writer

Mirror = Callable[[DataFrame], None]
"""A secondary sink, called after each scored batch is stored and again if it is replayed."""


class ScoringOutput:
    """The four output tables of the scoring stream. Any report can use their root as `data_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.history = PredictionStore(spark, table_path(output_dir, "scored_reviews"))
        self.dead_letters = PredictionStore(
            spark, table_path(output_dir, "failed_records")
        )
        self.live_log = live_log(spark, table_path(output_dir, "realtime_predictions"))
        metrics_path = table_path(output_dir, "streaming_metrics")
        self.metrics_log = DailyLog(
            spark, metrics_path, schemas.BATCH_METRICS, "metric_time"
        )

    def live(self) -> DataFrame:
        """Return all scored events, including failed ones."""
        return self.live_log.read()

    def live_stream(self) -> DataFrame:
        """Read the live table as a stream for the monitors. Safe to call before the first batch."""
        return self.live_log.table.stream_added()

    def metrics(self) -> DataFrame:
        """Return the metrics for all batches."""
        return self.metrics_log.read()

    def compact(self) -> None:
        """Compact any closed, uncompacted days in the live and metrics tables."""
        self.live_log.compact()
        self.metrics_log.compact()


def live_log(spark: SparkSession, path: str) -> DailyLog:
    """Return the `DailyLog` for the live table at `path`."""
    return DailyLog(spark, path, schemas.SCORED_EVENTS, "processed_at")


def start_scoring(
    messages: DataFrame,
    scorer: Scorer,
    output: ScoringOutput,
    checkpoint: str,
    follow: bool = False,
    mirrors: Sequence[Mirror] = (),
) -> StreamingQuery:
    """Parse, normalize and score a stream of topic messages, writing the results to `output`."""
    events = normalize_reviews(parse_events(messages))
    sink = _BatchSink(scorer, output, mirrors)
    return (
        build_checkpointed_writer(events, checkpoint, follow).foreachBatch(sink).start()
    )


@dataclass(frozen=True)
class _BatchSink:
    """A `foreachBatch` sink that keeps the output tables consistent without a shared transaction.

    Scores are written to the live table first, and the other tables are derived from those rows.
    A replayed batch reuses its stored scores, so no row is scored twice, and the subsequent writes
    are idempotent. The first batch of each day also compacts the previous day.
    """

    scorer: Scorer
    output: ScoringOutput
    mirrors: Sequence[Mirror]

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if events.isEmpty():
            return
        spark, output = events.sparkSession, self.output
        batch_key = _get_query_id(spark), batch_id
        audit_cols = {
            "id": F.col("msg_offset"),
            "batch_id": F.lit(batch_id).cast("long"),
            "processed_at": F.current_timestamp(),
        }
        scored_df = output.live_log.append(
            *batch_key, lambda: self.scorer(events).withColumns(audit_cols)
        )

        records_df = as_stored_rows(scored_df)
        is_failed = has_failed()
        metric_id = F.xxhash64(*map(F.lit, batch_key), "metric_name", "sentiment")
        metrics_df = batch_metrics(scored_df).withColumn("id", metric_id)
        writes = [
            partial(output.history.upsert_batch, records_df.filter(~is_failed)),
            partial(output.dead_letters.upsert_batch, records_df.filter(is_failed)),
            partial(output.metrics_log.append, *batch_key, lambda: metrics_df),
        ]
        run_together(spark, writes)
        for mirror in self.mirrors:
            mirror(scored_df)
        output.compact()


def _get_query_id(spark: SparkSession) -> str:
    """Return the streaming query ID, which changes when a lost checkpoint resets batch IDs."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError(
            "the id of the stream is unknown; leave PYSPARK_PIN_THREAD switched on"
        )
    return query_id
