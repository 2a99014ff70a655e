"""Test cases that pair each job with its reference SQL statement."""

from collections.abc import Callable
from typing import NamedTuple

from starsift.plans import (
    history,
    preparation,
    preparation_sql,
    resilience,
    resilience_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)


class Case(NamedTuple):
    job: Callable
    statement: str
    open_columns: tuple[str, ...] = ()


# These jobs also return nondeterministic columns that depend on wall-clock time or batching.
_PARTIAL_RESULT_CASES = [
    Case(
        preparation.publish_review_events,
        preparation_sql.PUBLISHED_EVENTS,
        ("event_time",),
    ),
    Case(stores.append_live_predictions, stores_sql.APPENDED_LIVE_ROWS, ("id",)),
    Case(upkeep.compact_live_table, upkeep_sql.LIVE_ROWS_BY_DAY, ("data_file",)),
    Case(stores.append_batch_metrics, stores_sql.BATCH_METRICS, ("metric_time",)),
    Case(
        streams.stream_score_reviews,
        streams_sql.SCORED_EVENTS,
        ("batch_id", "api_latency_ms", "processed_at"),
    ),
    Case(
        streams.archive_raw_events,
        streams_sql.ARCHIVED_FIELD_NAMES,
        ("payload", "processed_at"),
    ),
    Case(
        streams.archive_typed_events,
        streams_sql.ARCHIVED_FEATURE_EVENTS,
        ("processed_at",),
    ),
    Case(resilience.score_with_fallback, resilience_sql.REQUEST_OUTCOMES, ("error",)),
    Case(
        resilience.enrich_in_batches,
        resilience_sql.OUTAGE_OUTCOMES,
        ("call_id", "api_latency_ms"),
    ),
    Case(
        resilience.stream_resume_scoring,
        resilience_sql.UNINTERRUPTED_RUN_COUNTS,
        ("stored_reviews",),
    ),
]
