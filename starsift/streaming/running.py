"""Utilities for starting streaming queries and replaying stored tables as streams."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starsift.sources import files
from starsift.sources.scans import count_input_files, estimate_scan_parallelism

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CONF_LOCK = threading.Lock()

# Split large backfills into more micro-batches to limit reprocessing after a restart.
_MAX_FILES_PER_BATCH = 10_000


def build_checkpointed_writer(
    df: DataFrame, checkpoint: str, follow: bool
) -> DataStreamWriter:
    """Return a writer that resumes from `checkpoint`, using `availableNow` unless `follow` is set."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer if follow else writer.trigger(availableNow=True)


def replay(table: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Stream the Parquet table at `path` in about `num_batches` micro-batches for a backfill.

    Micro-batches consist of whole files. A table with enough files is read in place; otherwise it
    is first repartitioned into a scratch directory.
    """
    spark = table.sparkSession
    num_files = count_input_files(table)
    if num_files < num_batches:
        num_files = num_batches * math.ceil(
            estimate_scan_parallelism(table) / num_batches
        )
        path = files.scratch_folder(spark, "replay")
        table.repartition(num_files).write.parquet(path)
    reader = spark.readStream.schema(table.schema)
    files_per_batch = min(math.ceil(num_files / num_batches), _MAX_FILES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@contextmanager
def state_sized_for(table: DataFrame) -> Iterator[None]:
    """Cap state partitions at the table's scan parallelism for queries started in this context.

    Adaptive query execution does not coalesce state partitions, and each writes files every batch.
    """
    conf = table.sparkSession.conf
    with _CONF_LOCK:
        original_value = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            min(int(original_value), estimate_scan_parallelism(table)),
        )
        try:
            yield
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)
