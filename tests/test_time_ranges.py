"""Tests for dashboard panels and reports with an explicit reference time."""

from datetime import UTC, datetime, timedelta

import pytest

from starsift import schemas
from starsift.operators import history, live
from tests.support import make_df, collect_sorted_tuples

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
HALF_HOUR = timedelta(minutes=30)


@pytest.fixture
def rows(spark):
    """Return live predictions whose IDs are their offsets from noon in minutes."""
    timestamps = {
        minutes: NOON + timedelta(minutes=minutes) for minutes in (-31, -30, -4, 0, 600)
    }
    records = [
        {"id": i, "processed_at": ts, "score": 5} for i, ts in timestamps.items()
    ]
    return make_df(spark, schemas.LIVE_PREDICTIONS, records)


def test_time_range_bounds_are_inclusive(rows):
    assert collect_sorted_tuples(
        live.filter_time_range(rows, HALF_HOUR, NOON), "id"
    ) == [(-30,), (-4,), (0,)]
    assert collect_sorted_tuples(live.filter_time_range(rows, HALF_HOUR), "id") == [
        (600,)
    ]


def test_lookback_window_excludes_lower_bound_and_future_rows(spark, rows):
    assert collect_sorted_tuples(
        live.filter_recent(rows, HALF_HOUR, now=NOON), "id"
    ) == [(-4,), (0,)]
    panels_df = live.build_dashboard_panels(
        rows, make_df(spark, schemas.BATCH_METRICS, []), NOON
    )
    metrics = dict(collect_sorted_tuples(panels_df, "panel", "figure"))
    assert (metrics["last_5_minutes"], metrics["total"]) == (2, 5)


def test_hourly_counts_filter_by_start_time(spark):
    timestamps = [
        "2025-03-01 11:59:59",
        "2025-03-01 12:00:00",
        "2025-03-01T18:29:00+05:30",
        "x",
    ]
    history_df = make_df(spark, "processed_at string", [(ts,) for ts in timestamps])
    assert collect_sorted_tuples(history.count_per_hour(history_df, since=NOON)) == [
        ("2025-03-01 12:00", 2)
    ]
