"""Scoring under failure: rejected requests, service outages and a streaming query crash.

The last two are fault-injection tests on real data. Run them before deploying a model or policy change.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import is_blank
from starsift.models.base import SentimentModel
from starsift.models.services import InProcessService, ScoringService
from starsift.operators.bookkeeping import count_predictions_by_store
from starsift.operators.inference import propagate_request_failures, with_predictions
from starsift.operators.remote import RequestPolicy, with_remote_predictions
from starsift.plans.scoring import load_default_model
from starsift.plans.streams import read_table_as_stream
from starsift.sources.files import scratch_folder
from starsift.sources.tables import read_repartitioned
from starsift.streaming.scoring import ScoringOutput, start_scoring


def score_with_fallback(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None = None,
    max_chars: int = 2000,
) -> DataFrame:
    """Score each feed batch as one request, using the fallback for all rows if any text fails."""
    feed_df = read_repartitioned(spark, data_dir, "prediction_feed")
    texts_df = feed_df.select("seq", "batch_id", "review_id", "text")
    predictions_df = with_predictions(
        texts_df, model or load_default_model(spark, data_dir), max_chars
    )
    return propagate_request_failures(
        predictions_df.drop("text", "cleaned_text"), "batch_id"
    ).select(
        "seq",
        "batch_id",
        "review_id",
        "prediction",
        "class_id",
        "confidence",
        "error",
        "request_total",
        "request_failed",
    )


def enrich_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate outages by scoring the corpus through a flaky service and an unreachable one."""
    reviews_df = read_repartitioned(spark, data_dir, "reviews").filter(
        ~is_blank(F.col("text"))
    )
    no_sleep_policy = RequestPolicy(sleep=lambda seconds: None)

    def score_with_service(name: str, service: ScoringService) -> DataFrame:
        return with_remote_predictions(reviews_df, service, no_sleep_policy).select(
            F.lit(name).alias("service"),
            "review_id",
            "prediction",
            "class_id",
            "confidence",
            "attempts",
            "waited_s",
            F.col("error").isNotNull().alias("failed"),
            "call_id",
            "api_latency_ms",
        )

    flaky_service = _FlakyService(InProcessService(load_default_model(spark, data_dir)))
    return score_with_service("flaky", flaky_service).unionByName(
        score_with_service("down", _unreachable_service)
    )


def stream_resume_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the scoring stream, resume from its checkpoint and count the predictions per store.

    The crash is injected at the worst-case point, after the first micro-batch is written but
    before it is committed, so the restarted query replays that batch before continuing.
    """
    scratch_dir = scratch_folder(spark, "resume")
    output = ScoringOutput(spark, f"{scratch_dir}/output")
    messages_df = read_table_as_stream(spark, data_dir, "review_topic")
    scorer = partial(with_predictions, model=load_default_model(spark, data_dir))
    start_query = partial(
        start_scoring, messages_df, scorer, output, f"{scratch_dir}/checkpoint"
    )

    crash_injector = _CrashInjector()
    try:
        start_query(mirrors=[crash_injector]).awaitTermination()
    except StreamingQueryException:
        if not crash_injector.happened:
            raise
    start_query().awaitTermination()
    stored_df = output.history.read().unionByName(output.dead_letters.read())
    return count_predictions_by_store(output.live(), stored_df, output.metrics())


@dataclass
class _FlakyService:
    """Service wrapper that times out on every other call and otherwise returns results reversed."""

    service: ScoringService
    dropped_last: bool = False

    def __call__(self, items: list[dict]) -> list[dict]:
        self.dropped_last = not self.dropped_last
        if self.dropped_last:
            raise TimeoutError("rehearsed timeout")
        return self.service(items)[::-1]


def _unreachable_service(items: list[dict]) -> list[dict]:
    raise ConnectionError("rehearsed outage")


@dataclass
class _CrashInjector:
    happened: bool = False

    def __call__(self, batch_df: DataFrame) -> None:
        self.happened = True
        raise RuntimeError("rehearsed crash")
