"""Helpers for building small test tables and comparing Spark results against DuckDB."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Omitted fields are null."""
    rows = [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by `make_arrow_table`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def texts(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Build a reviews DataFrame from the given texts, using each index as the `review_id`."""
    return make_df(spark, "review_id long, text string", list(enumerate(values)))


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(record.values()) for record in records(selected_df, *selected_df.columns)
    ]


def evaluate(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"i int, value {data_type}", list(enumerate(values)))
    return [
        row["result"]
        for row in records(df.withColumn("result", column_fn(df.value)), "i")
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, ignored_columns=()
) -> None:
    """Assert `df` has `ignored_columns` and otherwise matches the SQL result in any row order."""
    expected = run_sql(statement, data_dir)
    actual = df.drop(*ignored_columns).toArrow()
    assert set(ignored_columns) <= set(df.columns)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            _is_close(left[name], right[name]) for name in right
        ), f"{left} != {right}"


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the initial physical plan, or execute and return the final plan if `run` is set."""
    execution = df._jdf.queryExecution()
    if run:
        execution.toRdd().count()
    return execution.executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
    return value


def _row_sort_key(record: dict) -> tuple:
    values = [_normalize_value(value) for value in record.values()]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [
        round(value, 7) for value in values if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return _normalize_value(left) == _normalize_value(right)
