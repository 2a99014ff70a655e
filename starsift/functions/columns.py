"""General helpers for building expressions."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that it is evaluated exactly once per row.

    The optimizer inlines a plain column's expression into the filters and array lambdas that
    reference it, which repeats a JSON parse per predicate or a text split per word. It cannot
    inline the output of a generator.
    """
    return F.explode(F.array(expr))


def partition_salt(num_buckets: int = 128) -> Column:
    """Return a salt that is constant within each partition.

    Every task builds a sketch per group, and with a million tasks one reducer cannot merge them
    all. Grouping by the salt first merges them in two stages without creating extra sketches.
    """
    return F.spark_partition_id() % num_buckets


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def constant_rows(spark: SparkSession, rows: list[dict[str, object]]) -> DataFrame:
    """Create a small literal DataFrame (e.g. empty report cells) without using Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))
