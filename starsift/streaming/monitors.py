"""Streaming aggregations that update monitoring tables as predictions arrive.

No watermark is set, so late data is always included. State stays small because it holds one entry
per minute, window or product rather than per row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.labels import CLASSES, PROMOTION_THRESHOLD, agrees_with_stars
from starsift.functions.text import is_blank
from starsift.models.base import SentimentModel
from starsift.operators.events import parse_events
from starsift.operators.inference import with_predictions
from starsift.operators.live import aggregate_by_minute
from starsift.sources.running_table import MergeOnReadTable
from starsift.streaming.running import build_checkpointed_writer


@dataclass(frozen=True, eq=False)
class Monitor:
    """A streaming aggregation and its key columns."""

    totals: DataFrame
    key: tuple[str, ...]

    def start(self, path: str, checkpoint: str, follow: bool = False) -> StreamingQuery:
        """Start a query that upserts each batch's updated aggregates into the table at `path`."""
        writer = build_checkpointed_writer(self.totals, checkpoint, follow).outputMode(
            "update"
        )
        return writer.foreachBatch(self.table(path).update).start()

    def table(self, path: str) -> MergeOnReadTable:
        """Return the sink table that `start` maintains at `path`."""
        return MergeOnReadTable(
            self.totals.sparkSession, path, self.totals.schema, self.key
        )


def sentiment_per_minute(live: DataFrame) -> Monitor:
    """Monitor the row count, mean confidence and mean latency per minute and predicted class."""
    metrics_df = aggregate_by_minute(live, "prediction")
    return Monitor(metrics_df, ("minute_start", "prediction"))


def accuracy_windows(
    live: DataFrame,
    length: str = "30 minutes",
    step: str = "5 minutes",
    threshold: float = PROMOTION_THRESHOLD,
) -> Monitor:
    """Monitor accuracy against star ratings in sliding windows, flagging any below `threshold`."""
    score = F.col("score")
    counts_df = (
        live.filter(score.isNotNull())
        .groupBy(F.window("processed_at", length, step))
        .agg(
            F.count("*").alias("n"),
            F.count_if(agrees_with_stars(F.col("prediction"), score)).alias("correct"),
        )
    )
    accuracy = F.col("correct") / F.col("n")
    metrics_df = counts_df.select(
        F.col("window.start").alias("window_start"),
        "n",
        "correct",
        accuracy.alias("accuracy"),
        (accuracy < threshold).alias("below_gate"),
    )
    return Monitor(metrics_df, ("window_start",))


def product_sentiment(messages: DataFrame, model: SentimentModel) -> Monitor:
    """Score topic messages and monitor each product's sentiment counts and latest prediction.

    Predictions are ordered by event time, so a late message never replaces a newer one.
    """
    events_df = (
        parse_events(messages)
        .dropna(subset="product_id")
        .filter(~is_blank(F.col("text")))
    )
    latest_event = F.max(F.struct("event_time", "msg_offset", "prediction"))
    metrics_df = (
        with_predictions(events_df, model)
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(F.col("prediction") == label).alias(f"n_{label}")
                for label in CLASSES
            ),
            latest_event["prediction"].alias("latest_prediction"),
            latest_event["event_time"].alias("latest_event_time"),
        )
    )
    return Monitor(metrics_df, ("product_id",))
