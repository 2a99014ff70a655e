"""What the corpus operators share: unique ids, saved steps, and Python inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.operators import python_rows
from starsift.session import SHUFFLE_CLEANUP_CONF, changed_settings
from starsift.sources.tables import temporary_tables

WHITE_SPACE = r"\x20\x09-\x0D"

# About 100 MB in memory, for an id and a number a row.
MAX_BROADCAST_ROWS = 2_000_000

Save = Callable[[DataFrame], DataFrame]
"""Writes a step down and returns it as read back; see `saved_steps`."""

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Make an id name one row, so that results can be joined back by it.

    Rows without an id are left out. Of rows that share one, that whose JSON form sorts first
    stays. Only the ids are shuffled unless some do repeat.
    """
    named = df.where(F.col(id_column).isNotNull())
    rows_per_id = named.groupBy(id_column).count()
    if (rows_per_id.agg(F.max("count")).first()[0] or 0) <= 1:
        return named
    rows = named.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    return (
        rows.groupBy("id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def exclude_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose `doc_id` is not in a saved table of them."""
    ids = broadcast_if_small(dropped.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def broadcast_if_small(decisions: DataFrame) -> DataFrame:
    """Send a saved table of ids and numbers to the texts if it is small; else both are shuffled."""
    return (
        F.broadcast(decisions) if decisions.count() <= MAX_BROADCAST_ROWS else decisions
    )


def utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


@contextmanager
def saved_steps(spark: SparkSession, label: str) -> Iterator[Save]:
    """A function that writes a step to shared scratch space and reads it back.

    A lost executor then costs no more than the current step. The shuffle files of a step are
    released once it is written, and the steps themselves on leaving.
    """
    with changed_settings(spark, SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark, label
    ) as save:
        yield save


def use_small_batches(spark: SparkSession) -> None:
    """Send long texts to Python a few megabytes at a time, unless the session says otherwise."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 1024,
) -> DataFrame:
    """`python_rows.map_rows` for rows that may hold long texts."""
    use_small_batches(df.sparkSession)
    return python_rows.map_rows(df, function, schema, rows_per_batch)


def map_values(value: Column, function: Callable, data_type: str) -> Column:
    """Apply a Python function to one column. The other columns stay in the JVM."""
    use_small_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def run(values: pa.Array) -> pa.Array:
        return pa.array(
            [function(item) for item in python_rows.python_values(values)], arrow_type
        )

    run.__name__ = function.__name__
    return F.arrow_udf(run, data_type)(value)
