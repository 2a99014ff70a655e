"""Run a small Python step over the rows of each partition, where no built-in function will do."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 1024,
) -> DataFrame:
    """Stream the rows of each partition, in order, through a generator. They travel as Arrow."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        for results in batched(function(rows), rows_per_batch):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    run.__name__ = function.__name__
    return df.mapInArrow(run, schema)


def python_values(column: pa.Array) -> list:
    """Python values, with NumPy arrays for lists. NumPy is faster, but has no null for numbers."""
    if column.null_count and pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
