"""Tests for the scalar timestamp, numeric and label functions."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import labels, numbers, times
from tests.support import evaluate


def assert_scalar_results(spark, function, cases, data_type="string"):
    assert evaluate(spark, function, list(cases), data_type) == list(cases.values())


def test_parse_time_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2024-02-29 10:15:00": datetime(2024, 2, 29, 10, 15, tzinfo=UTC),
        "2024-01-01T00:00:00.5Z": datetime(2024, 1, 1, 0, 0, 0, 500_000, UTC),
        "2024-01-01T00:00:00.000001+05:30": datetime(2023, 12, 31, 18, 30, 0, 1, UTC),
        "2024-01-01 20:00:00-08:00": datetime(2024, 1, 2, 4, tzinfo=UTC),
    }
    assert_scalar_results(spark, times.parse_time, cases)


def test_parse_time_returns_null_for_incomplete_or_invalid_timestamps(spark):
    invalid = [
        None,
        "",
        "now",
        "2024-01-01",
        "2023-02-29 10:00:00",
        "2024-1-1 10:00:00",
    ]
    invalid += [
        f"2024-01-01 {t}"
        for t in ("24:00:00", "10:00:60", "10:00:00+0100", "10:00:00\n")
    ]
    assert_scalar_results(
        spark, times.parse_time, dict.fromkeys([*invalid, "0000-01-01 00:00:00"])
    )


@given(
    timestamps=st.lists(
        st.datetimes(datetime(1600, 1, 1), timezones=st.just(UTC)), min_size=50
    )
)
def test_formatting_and_bucketing_match_python(spark, timestamps):
    def build_time_struct(time_col):
        hour = times.period_start(time_col, times.HOUR)
        return F.struct(times.format_time(time_col), times.utc_date(time_col), hour)

    for timestamp, result in zip(
        timestamps, evaluate(spark, build_time_struct, timestamps, "timestamp")
    ):
        assert list(result.values()) == [
            timestamp.isoformat(timespec="microseconds"),
            date(timestamp.year, timestamp.month, timestamp.day),
            timestamp.replace(minute=0, second=0, microsecond=0),
        ]


def test_epoch_year_returns_null_for_millisecond_and_negative_values(spark):
    cases = {
        0: 1970,
        1_704_067_199: 2023,
        253_402_300_799: 9999,
        1_717_977_600_000: None,
    }
    assert_scalar_results(
        spark, times.epoch_year, cases | {-1: None, 2**63 - 1: None}, "long"
    )


def test_parse_integer_returns_null_for_invalid_or_out_of_range_values(spark):
    cases = {" +5 ": 5, "-007": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["2147483648", "4.0", "1,204", "\t5", "5\n", "٥", "", None])
    assert_scalar_results(spark, lambda text: numbers.parse_integer(text, "int"), cases)


def test_decimals_are_truncated_toward_zero(spark):
    cases = {
        "4.9": 4,
        "-1.9": -1,
        " 5 ": 5,
        "1e1": None,
        "five": None,
        "99999999999.5": None,
    }
    assert_scalar_results(
        spark, lambda text: numbers.parse_truncated(text, "int"), cases
    )


def test_rounds_half_up_despite_floating_point_error(spark):
    cases = {0.125: 0.13, 0.12499999999999999: 0.13, 0.1249999: 0.12}
    assert_scalar_results(
        spark, lambda value: numbers.round_aggregate(value, 2), cases, "double"
    )


def test_last_bin_includes_upper_bound(spark):
    cases = {0.0: 1, 0.3: 4, 0.6: 7, 1.0: 10, 1.01: None, -0.1: None, None: None}
    assert_scalar_results(
        spark,
        lambda value: numbers.equal_width_bin(value, 10, 0.0, 1.0),
        cases,
        "double",
    )


def test_out_of_range_star_ratings_are_labelled(spark):
    cases = {
        0: "negative",
        2: "negative",
        3: "neutral",
        4: "positive",
        6: "positive",
        None: None,
    }
    assert_scalar_results(spark, labels.star_label, cases, "int")


def test_polarity_thresholds_are_inclusive(spark):
    cases = {0.05: "positive", 0.0499: "neutral", -0.05: "negative", None: None}
    assert_scalar_results(spark, labels.polarity_label, cases, "double")
    with pytest.raises(ValueError):
        labels.Thresholds(positive=-0.1, negative=0.1)


def test_argmax_returns_first_class_on_tie(spark):
    cases = {
        (0.4, 0.4, 0.2): 0,
        (0.2, 0.4, 0.4): 1,
        (0.1, 0.2, 0.7): 2,
        (0.1, None, 0.7): None,
    }
    assert_scalar_results(
        spark, lambda p: labels.argmax_class([p[0], p[1], p[2]]), cases, "array<double>"
    )
