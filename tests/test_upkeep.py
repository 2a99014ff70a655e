"""Tests for pruning, compaction and incremental refresh of date-partitioned tables."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from starsift import schemas
from starsift.plans import dashboards, upkeep, upkeep_sql
from starsift.sources import files, versioned_table
from starsift.sources.stores import PredictionStore
from starsift.sources.tables import read_table
from starsift.streaming.scoring import ScoringOutput
from tests.support import assert_matches_sql, make_df, collect_sorted_tuples

FEED_SCHEMA = (
    "seq long, review_id string, batch_id long, product_id string, processed_at string"
)


@pytest.fixture
def log(spark, tmp_path):
    return ScoringOutput(spark, str(tmp_path)).live_log


@pytest.fixture
def append(spark, log):
    def append_batch(batch_id, *day_minute_pairs):
        timestamps = [
            pair and datetime(2025, 3, pair[0], 0, pair[1], tzinfo=UTC)
            for pair in day_minute_pairs
        ]
        rows = [
            {"id": 10 * batch_id + i, "processed_at": ts}
            for i, ts in enumerate(timestamps)
        ]
        log.append(
            "writer", batch_id, lambda: make_df(spark, schemas.LIVE_PREDICTIONS, rows)
        )

    return append_batch


def get_files_by_day(df):
    files_by_day = defaultdict(set)
    for path in df.inputFiles():
        files_by_day[path.split("/")[-2][-2:]].add(path)
    return files_by_day


def test_panels_prune_partitions_outside_time_range(spark, append, tmp_path):
    append(0, (1, 0), (2, 0), (3, 0), (4, 10), None)
    assert set(get_files_by_day(dashboards.sentiment_trend(spark, str(tmp_path)))) == {
        "03",
        "04",
    }
    append(1, (4, 45))
    assert set(get_files_by_day(dashboards.sentiment_trend(spark, str(tmp_path)))) == {
        "04"
    }
    start = datetime(2025, 3, 2, tzinfo=UTC)
    point_in_time_df = dashboards.range_dashboard(spark, str(tmp_path), start, start)
    assert set(get_files_by_day(point_in_time_df)) == {"02"}
    assert dashboards.recent_previews(spark, str(tmp_path), start).count() == 4


def test_compaction_handles_crash_replay_and_late_data(log, append, monkeypatch):
    append(0, (1, 0), (2, 0), (3, 0), None)
    append(1, (1, 5), (2, 5), (3, 5))
    expected_rows = collect_sorted_tuples(log.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        log.compact()
    assert log.compact() == ["2025-03-01", "2025-03-02"] and log.compact() == []
    append(1, (1, 5), (2, 5), (3, 5))
    assert collect_sorted_tuples(log.read()) == expected_rows

    before = get_files_by_day(log.read())
    append(2, (1, 9))
    assert log.compact() == ["2025-03-01"] and log.read().count() == 8
    after = get_files_by_day(log.read())
    assert len(after["01"]) == 1 and (after["02"], after["03"]) == (
        before["02"],
        before["03"],
    )


def test_appends_are_compacted_and_streamed_exactly_once(
    log, append, monkeypatch, tmp_path
):
    monkeypatch.setattr(versioned_table, "_MERGE_FACTOR", 3)
    monkeypatch.setattr(versioned_table, "_COMMITS_PER_FOLDER", 4)
    for batch_id in range(10):
        append(batch_id, (1, batch_id))
    assert len(log.table.version().folders) == 2

    streamed_rows = []
    writer = log.table.stream_added().writeStream.option(
        "checkpointLocation", f"{tmp_path}/seen"
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df, "id"))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (
        streamed_rows
        == collect_sorted_tuples(log.read(), "id")
        == [(10 * batch_id,) for batch_id in range(10)]
    )


def test_compaction_writes_one_file_per_closed_partition(spark, small_data_dir):
    compacted_df = upkeep.compact_live_table(spark, small_data_dir)
    file_partitions = set(
        collect_sorted_tuples(compacted_df, "data_file", "stored_day", "closed")
    )
    closed_days = [day for _, day, is_closed in file_partitions if is_closed]
    assert len({file for file, _, _ in file_partitions}) == len(file_partitions)
    assert len(set(closed_days)) == len(closed_days) > 1


def test_refresh_rewrites_only_changed_partitions_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_feed(*rows):
        feed_rows = [
            (seq, review_id, 0, "p", f"2025-03-0{day} 12:00:00")
            for seq, review_id, day in rows
        ]
        return make_df(spark, FEED_SCHEMA, feed_rows).to(schemas.PREDICTION_FEED)

    store = PredictionStore(spark, f"{tmp_path}/history")
    aggregates_path = f"{tmp_path}/figures"
    initial_df = upkeep.upsert_and_refresh_aggregates(
        store, make_feed((1, "a", 1), (2, "b", 2), (3, "c", 3)), aggregates_path
    )
    updates_df = make_feed((4, "a", 2), (5, "c", 3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "upsert", lambda _: 1 / 0)
        upkeep.upsert_and_refresh_aggregates(store, updates_df, aggregates_path)
    refreshed_df = upkeep.upsert_and_refresh_aggregates(
        store, updates_df, aggregates_path
    )
    assert [
        (day.day, n)
        for day, n in collect_sorted_tuples(refreshed_df, "processed_day", "n")
    ] == [(2, 2), (3, 1)]
    assert get_files_by_day(refreshed_df)["03"] == get_files_by_day(initial_df)["03"]
    assert get_files_by_day(
        upkeep.upsert_and_refresh_aggregates(store, updates_df, aggregates_path)
    ) == get_files_by_day(refreshed_df)


def test_incremental_refresh_matches_reference_sql(spark, odd_dir, tmp_path):
    store = PredictionStore(spark, f"{tmp_path}/history")
    store.start_from(read_table(spark, odd_dir, "scored_reviews"))
    for batch_filter in ("seq < 60", "seq >= 60"):
        feed_df = read_table(spark, odd_dir, "prediction_feed").filter(batch_filter)
        aggregates_df = upkeep.upsert_and_refresh_aggregates(
            store, feed_df, f"{tmp_path}/figures"
        )
    assert_matches_sql(aggregates_df, upkeep_sql.REFRESH_DAILY_AGGREGATES, odd_dir)
