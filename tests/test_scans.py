"""Tests for adapting parallelism to table size and file layout."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from starsift.sources import scans
from starsift.streaming.running import (
    build_checkpointed_writer,
    replay,
    state_sized_for,
)
from tests.support import get_physical_plan, collect_sorted_tuples

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(
    "kilobytes, row_groups, shuffled",
    [(10, 1, False), (1000, 1, True), (1000, 2, True), (1000, 100, False)],
)
def test_repartitions_only_when_scan_underutilizes_cores(
    spark, tmp_path, monkeypatch, kilobytes, row_groups, shuffled
):
    table = pa.table({"noise": [os.urandom(1000) for _ in range(kilobytes)]})
    pq.write_table(
        table, tmp_path / "table.parquet", row_group_size=kilobytes // row_groups
    )
    monkeypatch.setattr(scans, "_UNSPLIT_BYTES", 10_000)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    plan = get_physical_plan(scans.spread(spark.read.parquet(str(tmp_path))))
    assert ("Exchange" in plan) == shuffled


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    path, batches = str(tmp_path / "table"), []
    spark.range(60, numPartitions=6).write.parquet(path)
    writer = build_checkpointed_writer(
        replay(spark.read.parquet(path), path), str(tmp_path / "progress"), False
    )
    query = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df))
    ).start()
    query.awaitTermination()
    assert list(map(len, batches)) == [20, 20, 20]
    assert path in query.lastProgress.sources[0].description


def test_state_sizing_overrides_shuffle_partitions_temporarily(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with state_sized_for(spark.range(10)):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_partitions
