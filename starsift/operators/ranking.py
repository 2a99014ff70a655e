"""Top-N selection, row numbering and range partitioning without a global sort."""

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.tables import materialize


def get_top_n(df: DataFrame, limit: int, *order_cols: Column) -> DataFrame:
    """Return the top `limit` rows with a 1-based rank in `place`. The ordering must have no ties.

    Each task keeps only its local top rows, so the window processes at most `limit` rows.
    """
    top_rows = df.orderBy(*order_cols).limit(limit)
    return top_rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_cols))
    )


def with_row_number(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by a unique, non-null numeric column.

    Rows are split into range buckets of similar size, which are numbered in parallel. The bounds
    are literals in the plan, so task retries are deterministic. `df` is read three times.
    """
    n_buckets = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = df.approxQuantile(
        order_col, [i / n_buckets for i in range(1, n_buckets)], 0.1 / n_buckets
    )
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_range"
    ).transform(df)

    bucket_sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets = list(
        accumulate((bucket_sizes.get(i, 0) for i in range(len(splits) - 2)), initial=0)
    )
    offset = F.get(F.lit(offsets), F.col("_range").cast("int")).cast("long")
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_col)
    )
    return bucketed.withColumn(output_col, offset + local_row_number).drop("_range")


def with_range_buckets(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition rows into buckets of similar size and add the ordered bucket id as `range`.

    The result is materialized so that all consumers and retried tasks see the same buckets.
    """
    bucketed = df.repartitionByRange(*order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    return materialize(bucketed, "ranges")
