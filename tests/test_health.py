"""Tests for order-dependent reports whose input rows span multiple ranges."""

from datetime import UTC, datetime, timedelta

import pytest

from starsift import schemas
from starsift.operators import health
from tests.support import make_df, collect_sorted_tuples


def test_outages_exceed_gap_threshold_and_can_span_months(spark):
    start = datetime(1969, 12, 31, 23, 58, tzinfo=UTC)
    rows = [
        {"processed_at": start + timedelta(seconds=s)}
        for s in (0, 0, 300, 600.000001, 1e7)
    ]
    live_df = make_df(spark, schemas.LIVE_PREDICTIONS, [*rows, {}])
    outages_df = health.detect_outages(live_df, timedelta(minutes=5))
    assert collect_sorted_tuples(outages_df, "duration_s") == [
        (300.000001,),
        (9_999_399.999999,),
    ]
