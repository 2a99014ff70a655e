"""Estimate file scan sizes and repartition small scans to improve parallelism."""

import math

from pyspark.sql import DataFrame

from starsift.sources import files

# Spark's default upper and lower bounds for the file split size.
_SPLIT_BYTES = 128 * 2**20
_UNSPLIT_BYTES = 4 * 2**20

# Below this much compressed text, task overhead outweighs the gain from parallelism.
_MIN_TASK_BYTES = 128 * 2**10


def spread(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan only if it would otherwise leave most cores idle."""
    spark = df.sparkSession
    size_bytes = _scan_bytes(df)
    num_tasks = estimate_scan_parallelism(df)
    if (
        size_bytes >= spark.sparkContext.defaultParallelism * _SPLIT_BYTES
        or 2 * count_input_files(df) > num_tasks
    ):
        return df
    num_row_groups = sum(files.row_groups(spark, path) for path in df.inputFiles())
    num_splits = max(
        count_input_files(df),
        min(num_row_groups, math.ceil(size_bytes / _UNSPLIT_BYTES)),
    )
    return df.repartition(num_tasks) if 0 < 2 * num_splits <= num_tasks else df


def estimate_scan_parallelism(df: DataFrame) -> int:
    """Estimate a scan's task count: one per core it can use, or one per full split if greater."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _scan_bytes(df)
    return max(
        1,
        min(num_cores, math.ceil(size_bytes / _MIN_TASK_BYTES)),
        size_bytes // _SPLIT_BYTES,
    )


def count_input_files(df: DataFrame) -> int:
    """Count a scan's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def _scan_bytes(df: DataFrame) -> int:
    """Return the input size in bytes from plan statistics, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
