"""Stores for successful prediction history and dead-letter records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.keys import latest_per_key
from starsift.schemas import PREDICTION_KEY, STORE_ROWS, STORED_PREDICTIONS
from starsift.sources import files
from starsift.sources.versioned_table import (
    VersionedTable,
    group_by_partition,
    filter_partition_folders,
)

# Each store partition holds a block of 2^10 consecutive batches.
_BLOCK_BITS = 10

_KEY = list(PREDICTION_KEY)
_ROWS_PER_PARTITION = 2**33


class PredictionStore:
    """A versioned table with one prediction per review and batch, each with a unique `record_id`.

    Upserts are atomic. They read only the partitions of the incoming batches and rewrite only
    those with matching keys, so their cost is independent of the size of the rest of the store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, STORE_ROWS, F.shiftright("batch_id", _BLOCK_BITS)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.table.read()

    def start_from(self, seed_df: DataFrame) -> None:
        """Seed the store if it has no commits, preserving each row's `record_id`."""
        if self.table.version().number < 0:
            seed_dirs = self.table.rewrite(to_store_rows(seed_df))
            _, max_ids = _get_first_batch_and_max_ids(
                self.table.read_folders(seed_dirs), {}
            )
            self.table.commit(seed_dirs, **max_ids)

    def upsert(self, predictions_df: DataFrame) -> None:
        """Insert new rows and fully replace those with matching keys; see `to_store_rows`.

        Updated rows keep their IDs and inserted rows get IDs above the current maximum, so replays
        are idempotent.
        """
        self._upsert(predictions_df, is_one_batch=False)

    def upsert_batch(self, predictions_df: DataFrame) -> None:
        """Upsert a single batch, whose rows need no rebalancing across partitions."""
        self._upsert(predictions_df, is_one_batch=True)
        self.table.merge_appends()

    def _upsert(self, predictions_df: DataFrame, is_one_batch: bool) -> None:
        """Deduplicate and write rows once, reusing the files in partitions with no key matches."""
        table, version = self.table, self.table.version()
        df = _assign_ids_above(
            to_store_rows(predictions_df), version.notes.get("record_id") or 0
        )
        staged_dirs = table.write(df) if is_one_batch else table.rewrite(df)
        if not staged_dirs:
            return
        source_df = table.read_folders(staged_dirs)
        min_batch_id, max_ids = _get_first_batch_and_max_ids(source_df, version.notes)
        if not version.folders or min_batch_id > version.notes["batch_id"]:
            table.commit(staged_dirs, **max_ids)
            return

        target_df = table.read_folders(
            filter_partition_folders(
                version.folders, set(group_by_partition(staged_dirs))
            )
        )
        matched_df = target_df.select(*_KEY, F.col("record_id").alias("old_id")).join(
            source_df, _KEY, "semi"
        )
        matched_partitions = table.partitions_of(matched_df)
        target_dirs = filter_partition_folders(version.folders, matched_partitions)
        source_dirs = filter_partition_folders(staged_dirs, matched_partitions)
        if matched_partitions:
            unchanged_df = table.read_folders(target_dirs).join(
                matched_df, _KEY, "anti"
            )
            upserts_df = table.read_folders(source_dirs).join(matched_df, _KEY, "left")
            upserts_df = upserts_df.withColumn(
                "record_id", F.coalesce("old_id", "record_id")
            )
            merged_dirs = table.rewrite(
                unchanged_df.unionByName(upserts_df.drop("old_id"))
            )
            staged_dirs = sorted(set(staged_dirs) - set(source_dirs)) + merged_dirs
        table.commit(staged_dirs, target_dirs, **max_ids)


def to_store_rows(predictions_df: DataFrame) -> DataFrame:
    """Deduplicate by key and conform to the store schema, filling missing columns with nulls.

    Keeps the row with the highest `record_id`, which is the row's position in its source.
    """
    return latest_per_key(
        predictions_df.to(STORE_ROWS), PREDICTION_KEY, "record_id"
    ).to(STORE_ROWS)


def write_documents(df: DataFrame, path: str) -> None:
    """Export store rows as JSON Lines, omitting null fields."""
    files.safe_overwrite_writer(df, path).format("json").save()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's JSON documents, filling missing fields with nulls."""
    return spark.read.schema(STORED_PREDICTIONS).json(path)


def _assign_ids_above(df: DataFrame, max_id: int) -> DataFrame:
    """Assign IDs above `max_id` without a shuffle, interleaving partitions to keep gaps small."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    new_id = max_id + 1 + row_index * num_partitions + F.spark_partition_id()
    return df.coalesce(num_partitions).withColumn("record_id", new_id)


def _get_first_batch_and_max_ids(
    df: DataFrame, prev_max_ids: dict
) -> tuple[int | None, dict]:
    """Return the minimum batch ID in `df` and the maximum IDs across `df` and `prev_max_ids`."""
    id_columns = "record_id", "batch_id"
    max_exprs = (
        F.greatest(F.max(name), F.lit(prev_max_ids.get(name))) for name in id_columns
    )
    min_batch_id, *max_values = df.agg(F.min("batch_id"), *max_exprs).first()
    return min_batch_id, dict(zip(id_columns, max_values))
