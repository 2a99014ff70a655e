"""Parquet I/O for named input tables, intermediate results and append-only logs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.sources import files
from starsift.sources.daily_log import DailyLog
from starsift.sources.scans import spread
from starsift.sources.versioned_table import VersionedTable, is_versioned


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table, plain or versioned, with its declared schema."""
    schema = schemas.TABLES[name]
    path = table_path(data_dir, name)
    if is_versioned(spark, path):
        return VersionedTable(spark, path, schema).read()
    return _read(spark, schema, path)


def read_span(
    spark: SparkSession,
    data_dir: str,
    name: str,
    lookback: timedelta,
    end: datetime | None = None,
) -> DataFrame:
    """Read at least the rows within `lookback` of `end`, pruning `DailyLog` partitions by date."""
    schema = schemas.TABLES[name]
    path = table_path(data_dir, name)
    if is_versioned(spark, path):
        return DailyLog(spark, path, schema, schemas.TIME_COLUMNS[name]).read_span(
            lookback, end
        )
    return _read(spark, schema, path)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed for CPU-heavy text processing; see `spread`."""
    return spread(read_table(spark, data_dir, name))


def read_or_empty(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the paths that exist, or return an empty DataFrame if none do."""
    if existing_paths := [path for path in paths if files.exists(spark, path)]:
        return _read(spark, schema, *existing_paths)
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a lookup or model table as Arrow, or return None if it exceeds `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame backed by the saved files."""
    files.safe_overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize an expensive result in shared scratch storage so it survives executor loss."""
    return save_table(df, files.scratch_folder(df.sparkSession, label))


@contextmanager
def temporary_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes intermediate results, which are deleted on exit."""
    with files.temporary_folder(spark, label) as temp_dir:
        yield lambda df: save_table(df, f"{temp_dir}/{uuid.uuid4().hex}")


def get_max_id(spark: SparkSession, path: str, id_column: str = "id") -> int:
    """Return the maximum ID in a table, or 0 if there is none."""
    ids_df = read_or_empty(spark, StructType().add(id_column, "long"), path)
    return ids_df.agg(F.max(id_column)).first()[0] or 0


def append_with_ids(
    df: DataFrame, path: str, after: int, id_column: str = "id"
) -> None:
    """Append rows with unique IDs greater than `after`. IDs may have gaps to avoid a shuffle."""
    new_id = F.monotonically_increasing_id() + (after + 1)
    files.appending(df.select(new_id.alias(id_column), "*")).parquet(path)


def _read(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read only the declared columns, dropping any added by partition discovery."""
    return spark.read.schema(schema).parquet(*paths).to(schema.toNullable())
