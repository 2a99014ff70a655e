"""Tests for streaming across micro-batches, restarts and crashes. All messages are synthetic."""

import json
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from starsift import schemas
from starsift.models.services import InProcessService
from starsift.operators.inference import with_predictions
from starsift.operators.remote import with_remote_predictions
from starsift.plans import dashboards, history, stores, streams
from starsift.sources.topics import FolderTopic
from starsift.streaming import archive, monitors
from starsift.streaming.redeliveries import start_deduplication
from starsift.streaming.scoring import ScoringOutput, start_scoring
from tests.support import make_df, records, collect_sorted_tuples


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def send(spark, topic):
    def publish(*messages):
        values = [(None, m if isinstance(m, str) else json.dumps(m)) for m in messages]
        topic.publish(
            make_df(spark, "msg_key string, msg_value string", values).coalesce(1)
        )

    return publish


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def output(spark, out):
    return ScoringOutput(spark, out)


@pytest.fixture
def catch_up(spark, topic, model, output, checkpoint):
    def run_scoring(
        scorer=partial(with_predictions, model=model), checkpoint=checkpoint, **options
    ):
        start_scoring(
            topic.stream(spark), scorer, output, checkpoint, **options
        ).awaitTermination()

    return run_scoring


def make_event(review_id, text, **fields):
    return {"review_id": review_id, "text": text, **fields}


def test_output_tables_are_consistent_and_readable_by_reports(
    spark, send, catch_up, output, out
):
    send(
        make_event("a", "bad"),
        make_event("a", " so \n good ", score=5),
        make_event("b", "　"),
        make_event("c", " "),
    )
    catch_up()
    assert collect_sorted_tuples(
        output.live(), "review_id", "text", "true_label", "prediction", "batch_id"
    ) == [
        ("a", "bad", None, "negative", 0),
        ("a", "so good", "positive", "positive", 0),
        ("b", "　", None, "unknown", 0),
    ]
    assert collect_sorted_tuples(output.history.read(), "review_id", "prediction") == [
        ("a", "positive")
    ]
    assert collect_sorted_tuples(
        output.dead_letters.read().dropna(subset="error"), "review_id"
    ) == [("b",)]
    metrics = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            output.metrics(), "metric_name", "sentiment", "metric_value"
        )
    }
    assert (len(metrics), metrics["reviews_per_batch", None]) == (7, 3)
    assert (
        metrics["failed_inference_count", None]
        == metrics["sentiment_count", "unknown"]
        == 1
    )

    [(batch_time,)] = set(collect_sorted_tuples(output.live(), "processed_at"))
    assert collect_sorted_tuples(
        history.predictions_per_day(spark, out), "processed_day"
    ) == [(batch_time.date(),)]
    assert dashboards.latest_live_predictions(spark, out).count() == 3
    assert dashboards.latest_metrics(spark, out).select("id").distinct().count() == 7
    assert collect_sorted_tuples(stores.reconcile_prediction_stores(spark, out)) == [
        ("a", 0, 2, 1, 0, "repeated")
    ]


def test_stream_leaves_no_scratch_data_and_assigns_unique_record_ids(
    spark, send, catch_up, output
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.glob("*/*"))
    for text in ("awful", "good"):
        send(make_event("a", text), make_event("b", text))
        catch_up()
    assert set(scratch_dir.glob("*/*")) == initial_paths
    assert len(set(collect_sorted_tuples(output.history.read(), "record_id"))) == 4


def test_batch_without_valid_events_writes_nothing(send, catch_up, tmp_path):
    send("not json", make_event("a", "\t"))
    catch_up()
    assert not (tmp_path / "out").exists()


def test_recovers_from_crash_between_table_writes_without_rescoring(
    send, catch_up, output, monkeypatch
):
    def fail_if_called(*_):
        raise RuntimeError("made-up crash")

    send(make_event("a", "good"), make_event("b", "　"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(output, "history", SimpleNamespace(upsert_batch=fail_if_called))
        catch_up()
    rows_before_restart = collect_sorted_tuples(output.live())
    catch_up(scorer=fail_if_called)
    assert collect_sorted_tuples(output.live()) == rows_before_restart
    send(make_event("c", "bad"))
    catch_up()
    assert collect_sorted_tuples(output.history.read(), "review_id", "batch_id") == [
        ("a", 0),
        ("c", 1),
    ]
    tables = output.live(), output.dead_letters.read(), output.metrics()
    assert [df.count() for df in tables] == [3, 1, 6 + 5]


def test_checkpoint_loss_does_not_cause_data_loss(
    spark, send, catch_up, model, output, tmp_path
):
    send(make_event("a", "good"))
    catch_up()
    other_topic = FolderTopic(str(tmp_path / "other"))
    other_topic.publish(
        make_df(
            spark,
            "msg_key string, msg_value string",
            [("b", json.dumps(make_event("b", "x")))],
        )
    )
    scorer = partial(with_remote_predictions, service=InProcessService(model))
    start_scoring(
        other_topic.stream(spark), scorer, output, str(tmp_path / "new")
    ).awaitTermination()
    for df in (output.live(), output.history.read()):
        assert collect_sorted_tuples(df, "review_id", "batch_id", "prediction") == [
            ("a", 0, "positive"),
            ("b", 0, "neutral"),
        ]


def test_backfill_runs_multiple_batches_with_one_timestamp_per_batch(
    spark, small_data_dir
):
    live_df = streams.stream_score_reviews(spark, small_data_dir)
    batch_times = set(collect_sorted_tuples(live_df, "batch_id", "processed_at"))
    assert sorted(batch_id for batch_id, _ in batch_times) == [0, 1, 2]


def test_raw_archive_counts_dropped_messages_and_resumes_from_checkpoint(
    spark, topic, send, out, checkpoint
):
    dropped_counts = []
    for messages in [({"a": 1}, "[1]", "{cut"), ({"a": 1}, {})]:
        send(*messages)
        query = archive.start_raw_archive(topic.stream(spark), out, checkpoint)
        dropped_counts.append(archive.await_raw_archive(query))
    assert dropped_counts == [2, 0]
    archived_df = spark.read.parquet(out).dropna()
    assert collect_sorted_tuples(archived_df, "payload") == [
        ('{"a": 1}',),
        ('{"a": 1}',),
        ("{}",),
    ]


def test_typed_archive_resumes_from_checkpoint(spark, topic, send, out, checkpoint):
    for message in ({"label": 1}, "junk"):
        send(message)
        query = archive.start_typed_archive(
            topic.stream(spark), schemas.FEATURE_EVENT, out, checkpoint
        )
        query.awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(out), "label") == [(None,), (1.0,)]


def test_deduplication_state_persists_across_restart(
    spark, topic, send, out, checkpoint
):
    original = make_event("a", "good", user_id="u")
    distinct_events = [
        original | {"text": "Good"},
        original | {"product_id": ""},
        make_event("a", "good", product_id="u"),
    ]
    for messages in (
        [original] * 300,
        [original | {"summary": "sent again"}, *distinct_events],
    ):
        send(*messages)
        start_deduplication(topic.stream(spark), out, checkpoint).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(out), "summary") == [(None,)] * 4


def test_late_event_is_counted_without_replacing_latest_sentiment(
    spark, topic, send, model, out, checkpoint
):
    for text, event_time in [
        ("good", "2025-03-02 00:00:00"),
        ("bad", "2020-01-01 00:00:00"),
        ("x", None),
    ]:
        send(make_event("a", text, product_id="p", event_time=event_time))
        monitor = monitors.product_sentiment(topic.stream(spark), model)
        monitor.start(out, checkpoint).awaitTermination()
    latest_event_time = datetime(2025, 3, 2, tzinfo=UTC)
    assert collect_sorted_tuples(monitor.table(out).read()) == [
        ("p", 1, 1, 1, "positive", latest_event_time)
    ]


@pytest.mark.parametrize(
    "watch, windows",
    [(monitors.sentiment_per_minute, 1), (monitors.accuracy_windows, 6)],
)
def test_monitors_count_late_rows_exactly_once_after_batch_replay(
    spark, tmp_path, out, checkpoint, watch, windows
):
    source_path = str(tmp_path / "live")
    for batch_id, year in enumerate([2020, 2025, 2020]):
        row = {"score": 5, "processed_at": datetime(year, 1, 1, 0, 7, 30, tzinfo=UTC)}
        make_df(spark, schemas.LIVE_PREDICTIONS, [row]).write.mode("append").parquet(
            source_path
        )
        monitor = watch(
            spark.readStream.schema(schemas.LIVE_PREDICTIONS).parquet(source_path)
        )
        monitor.start(out, checkpoint).awaitTermination()
        if batch_id == 1:
            # Simulate a crash after the batch was written but before it was committed.
            for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
    rows = records(monitor.table(out).read(), monitor.key[0])
    assert [row["n"] for row in rows] == [2] * windows + [1] * windows
