"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from starsift.operators.inference import propagate_request_failures
from starsift.plans import catalog
from starsift.sources import scans
from tests.support import get_physical_plan, setting

JOBS = catalog.jobs()


@pytest.fixture
def plan_of(spark, data_dir, monkeypatch):
    """Return a function that gets a job's physical plan.

    Small-input repartitioning and automatic broadcast joins are disabled to simulate large tables.
    """
    monkeypatch.setattr(scans, "_SPLIT_BYTES", 1)

    def get_job_plan(name, run=False):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            return get_physical_plan(JOBS[name](spark, data_dir), run)

    return get_job_plan


@pytest.mark.parametrize(
    "name, work",
    [
        ("parse_review_events", "from_json("),
        ("topic_message_audit", "from_json("),
        ("lexicon_sentiment_by_rating", "regexp_extract_all("),
        ("feature_correlations", "regexp_extract_all("),
        ("product_sentiment_scorecard", "infer("),
        ("score_reviews", "_unescape("),
        ("ratings_overview_report", "FileScan"),
        ("word_count_box_stats", "FileScan"),
        ("approx_daily_distincts", "FileScan"),
    ],
)
def test_expensive_operation_appears_once_in_plan(plan_of, name, work):
    assert plan_of(name).count(work) == 1


@pytest.mark.parametrize(
    "name",
    [
        "head_sample",
        "latest_predictions",
        "recent_previews",
        "summary_term_frequencies",
        "top_products",
    ],
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "attach_predictions",
        "classification_report",
        "live_dashboard_refresh",
        "processed_per_hour",
    ],
)
def test_report_scans_prune_text_columns(plan_of, name):
    scan_columns = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(name))
    assert scan_columns and not any("text#" in columns for columns in scan_columns)


def test_time_range_filter_is_pushed_down(spark, plan_of):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert "GreaterThanOrEqual(processed_at" in plan_of("sentiment_trend")


def test_histogram_reuses_exchange_to_compute_bounds(plan_of):
    assert "ReusedExchange" in plan_of("length_histogram", run=True)


def test_skewed_request_key_triggers_adaptive_skew_join(spark):
    predictions_df = spark.range(300_000).select(
        F.expr("IF(id % 3 = 0, -1, id DIV 10)").alias("request"),
        F.md5(F.col("id").cast("string")).alias("prediction"),
        *(
            F.lit(1).alias(name)
            for name in ("class_id", "confidence", "api_latency_ms")
        ),
        F.lit(None).cast("string").alias("error"),
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1m"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k"),
    ):
        assert "skew=true" in get_physical_plan(
            propagate_request_failures(predictions_df, "request"), run=True
        )
