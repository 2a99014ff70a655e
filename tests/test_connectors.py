"""Tests for the Kafka and database connectors, using mocked I/O and placeholder addresses."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from starsift import schemas
from starsift.sources.databases import MongoDatabase, SqlDatabase
from starsift.sources.topics import FolderTopic, from_kafka, open_topic
from starsift.streaming.mirrors import mirror_to_mongo, mirror_to_sql
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def scored(spark):
    base_row = {
        "review_id": "a",
        "batch_id": 3,
        "processed_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    rows = [
        {"id": 1, "text": "old"},
        {"id": 2, "text": "new"},
        {"id": 3, "error": "timeout"},
    ]
    return make_df(spark, schemas.SCORED_EVENTS, [base_row | row for row in rows])


@pytest.fixture
def saves(monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, **options: calls.append((self._df, options)),
    )
    return calls


def test_open_topic_resolves_kafka_and_folder_uris():
    options = open_topic(
        "kafka://a.example:9092,b.example:9092/reviews", "latest"
    ).reader_options()
    assert options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("reviews", "latest")
    assert open_topic("hdfs:///topics/reviews") == FolderTopic("hdfs:///topics/reviews")
    with pytest.raises(ValueError):
        open_topic("kafka://a.example:9092")


def test_kafka_publish_sends_keyed_messages_with_acks_all(spark, saves):
    open_topic("kafka://a.example/t").publish(
        make_df(spark, schemas.TOPIC_MESSAGES, [(0, "k", "v")])
    )
    [(published_df, options)] = saves
    assert (published_df.columns, collect_sorted_tuples(published_df)) == (
        ["key", "value"],
        [("k", "v")],
    )
    assert (options["format"], options["topic"], options["kafka.acks"]) == (
        "kafka",
        "t",
        "all",
    )


def test_from_kafka_makes_offsets_unique_and_replaces_invalid_utf8(spark):
    schema = "partition int, offset long, value binary, key binary, timestamp timestamp"
    rows = collect_sorted_tuples(
        from_kafka(
            make_df(spark, schema, [(0, 5, b"a"), (1, 5, b"\xff"), (0, 6, b"c")])
        )
    )
    assert len({row[0] for row in rows}) == 3
    assert [row[2] for row in rows] == ["a", "\N{REPLACEMENT CHARACTER}", "c"]


def test_mongo_mirror_upserts_one_document_per_key_and_collection(scored, saves):
    mirror_to_mongo(MongoDatabase("mongodb://db.example/reviews"), scored)
    assert {
        options["collection"]: collect_sorted_tuples(df, "text", "error")
        for df, options in saves
    } == {
        "scored_reviews": [("new", None)],
        "failed_records": [(None, "timeout")],
    }
    assert {options["idFieldList"] for _, options in saves} == {"review_id,batch_id"}


def test_sql_mirror_writes_all_rows_without_id_column(scored, monkeypatch):
    written_tables = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda self, _, table, *args: written_tables.update({table: self._df}),
    )
    mirror_to_sql(SqlDatabase("jdbc:postgresql://db.example/reviews"), scored)
    assert {table: df.count() for table, df in written_tables.items()} == {
        "realtime_predictions": 3,
        "streaming_metrics": 5,
    }
    assert all("id" not in df.columns for df in written_tables.values())


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    def fake_jdbc(self, url, table, *partition_args, properties):
        return partition_args or make_df(spark, "low long, high long", [(10, 99)])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    database = SqlDatabase("jdbc:postgresql://db.example/reviews", connections=4)
    assert database.read(spark, "realtime_predictions") == ("id", 10, 99, 4)
