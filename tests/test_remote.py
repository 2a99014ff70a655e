import io
import json
from collections import Counter

import pytest

from starsift.models.services import HttpService
from starsift.operators.remote import RequestPolicy, with_remote_predictions
from starsift.plans.resilience import enrich_in_batches
from tests.support import records, setting, texts, collect_sorted_tuples

NO_SLEEP_POLICY = RequestPolicy(sleep=lambda seconds: None)


def score(spark, values, service, policy=NO_SLEEP_POLICY):
    reviews_df = texts(spark, values).coalesce(1)
    return records(
        with_remote_predictions(reviews_df, service, policy).sortWithinPartitions(
            "review_id"
        )
    )


@pytest.fixture
def echo():
    def echo_reversed(items):
        assert all(set(item) == {"id", "text"} for item in items)
        return [
            {"id": item["id"], "prediction": item["text"]} for item in reversed(items)
        ]

    return echo_reversed


def test_request_batches_span_arrow_batches_and_skip_blank_texts(spark, echo):
    values = [f"text {i}" for i in range(65)]
    values[5:5] = [None, " "]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        rows = score(spark, values, echo)
    assert list(Counter(row["call_id"] for row in rows if row["call_id"]).values()) == [
        32,
        32,
        1,
    ]
    assert [row["prediction"] for row in rows] == [
        *values[:5],
        "unknown",
        "unknown",
        *values[7:],
    ]
    assert (rows[5]["attempts"], rows[6]["call_id"]) == (0, None)


def test_exhausted_retries_use_linear_backoff_and_report_last_error(spark, tmp_path):
    sleep_log, attempts = tmp_path / "waits", []

    def record_sleep(seconds):
        with sleep_log.open("a") as file:
            print(seconds, file=file)

    def raise_timeout(items):
        attempts.append(items)
        raise TimeoutError(f"attempt {len(attempts)}")

    [row] = score(spark, ["a"], raise_timeout, RequestPolicy(sleep=record_sleep))
    assert sleep_log.read_text().split() == ["1.5", "3.0", "4.5"]
    assert (row["attempts"], row["waited_s"], row["error"]) == (
        3,
        9.0,
        "TimeoutError: attempt 3",
    )
    assert (row["prediction"], row["class_id"], row["api_latency_ms"]) == (
        "unknown",
        -1,
        None,
    )


def test_missing_or_error_response_fails_only_affected_row(spark, echo):
    def return_partial_response(items):
        return [
            *echo(items[:1]),
            {"id": items[2]["id"], "prediction": "positive", "error": "no"},
        ]

    succeeded, missing, failed = score(spark, ["a", "b", "c"], return_partial_response)
    assert (succeeded["prediction"], succeeded["error"]) == ("a", None)
    assert missing["prediction"] == "unknown" and "no prediction" in missing["error"]
    assert (failed["prediction"], failed["error"]) == ("unknown", "no")


def test_malformed_response_fails_request_without_failing_job(spark):
    [row] = score(
        spark,
        ["a"],
        lambda items: [{"id": "0", "prediction": "x", "confidence": "high"}],
    )
    assert (row["prediction"], row["attempts"]) == ("unknown", 3)


def test_rows_in_same_request_share_latency(spark, small_data_dir):
    rows = collect_sorted_tuples(
        enrich_in_batches(spark, small_data_dir), "call_id", "failed", "api_latency_ms"
    )
    rows_per_call = Counter(rows)
    assert max(rows_per_call.values()) == 32
    assert len(rows_per_call) == len({call_id for call_id, _, _ in rows})
    for _, failed, latency in rows_per_call:
        assert latency is None if failed else latency == round(abs(latency), 2)


def test_http_service_posts_items_as_json(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.full_url, timeout) == (
            "POST",
            "http://model.example",
            2,
        )
        return io.BytesIO(
            json.dumps({"predictions": json.loads(request.data)["items"]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    items = [{"id": "0", "text": "é"}]
    assert HttpService("http://model.example", 2)(items) == items
