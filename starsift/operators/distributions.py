"""Distributed histograms, box plots and confidence intervals that avoid collecting all values."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import constant_rows, once
from starsift.functions.numbers import equal_width_bin
from starsift.operators.quantiles import QUARTILES


def histogram(
    df: DataFrame,
    column: str,
    num_bins: int,
    span: tuple[float, float] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute an equal-width histogram with columns `bin` (1-based), `lo`, `hi` and `n`.

    Empty bins are included. Rows are weighted by the `weight` column, if given. Values outside
    `span` are excluded. Without a span, the bins range from the minimum to the maximum value, and
    the result is empty if there are no values.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = df.select(
        F.col(column).cast("double").alias("value"), row_weight.alias("n")
    )
    if span:
        bounds = F.struct(F.lit(span[0]).alias("low"), F.lit(span[1]).alias("high"))
    else:
        # Include the sum so this subquery reads the same columns as the count below. If `df` is
        # an aggregate, Spark can then reuse its shuffle instead of scanning again.
        stats = F.struct(
            F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n")
        )
        bounds = counts.agg(stats).scalar()
    low = F.col("span.low")
    high = F.col("span.high")
    bin_number = F.col("bin")
    empty_bins = constant_rows(
        df.sparkSession, [{"bin": i + 1, "n": 0} for i in range(num_bins)]
    )
    return (
        counts.withColumn("span", once(bounds))
        .select(equal_width_bin(F.col("value"), num_bins, low, high).alias("bin"), "n")
        .unionByName(empty_bins)
        .groupBy(bin_number)
        .agg(F.sum("n").alias("n"))
        .withColumn("span", once(bounds))
        .select(
            bin_number.cast("int"),
            (low + (bin_number - 1) * (high - low) / num_bins).alias("lo"),
            (low + bin_number * (high - low) / num_bins).alias("hi"),
            "n",
        )
        .filter(F.col("lo").isNotNull())
    )


def box_stats(df: DataFrame, group_col: str) -> DataFrame:
    """Compute box plot statistics for a non-null, low-cardinality `value`, such as a word count.

    For each group, return `n`, exact `QUARTILES`, the most extreme values within 1.5 interquartile
    ranges of the box as `whisker_lo` and `whisker_hi`, and the number of `outliers` beyond them.
    """
    counts = df.groupBy(group_col, "value").agg(F.count("*").alias("copies"))
    quartiles = F.percentile("value", list(QUARTILES.values()), F.col("copies"))
    stats = counts.withColumn(
        "box", quartiles.over(Window.partitionBy(group_col))
    ).withColumns({name: F.col("box")[i] for i, name in enumerate(QUARTILES)})
    value = F.col("value")
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return stats.groupBy(group_col).agg(
        F.sum("copies").alias("n"),
        *(F.first(name).alias(name) for name in QUARTILES),
        F.min(F.when(is_inlier, value)).alias("whisker_lo"),
        F.max(F.when(is_inlier, value)).alias("whisker_hi"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("outliers"),
    )


def bootstrap_means(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    num_resamples: int = 1000,
    ci_level: float = 0.95,
    num_buckets: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Compute `n`, `mean` and a bootstrap CI (`ci_lo`, `ci_hi`) of non-null `value` per group.

    Uses the bucketed Poisson bootstrap of Chamandy et al., "Estimating Uncertainty for Massive
    Data Streams" (2012). Rows are pre-aggregated into random buckets, and each resample gives every
    bucket a Poisson(1) weight, so the resampling cost is independent of the row count. All draws
    are derived from hashes, so they are deterministic across partitionings and retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(num_buckets)).alias(
        "bucket"
    )
    bucket_stats = (
        df.filter(F.col("value").isNotNull())
        .groupBy(group_col, bucket)
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    # Resample 0 gives every bucket a weight of 1, reproducing the original sample.
    is_original = F.col("resample") == 0
    poisson_weight = _sample_unit_poisson(
        F.xxhash64(F.lit(seed), group_col, "bucket", "resample")
    )
    sample_size, total = (
        F.sum(F.col("times") * F.col(name)) for name in ("n", "total")
    )
    mean = F.least(F.greatest(total / sample_size, F.min("low")), F.max("high"))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    means = (
        bucket_stats.repartition(min(num_buckets, parallelism), "bucket")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("times", F.when(is_original, 1).otherwise(poisson_weight))
        .filter(F.col("times") > 0)
        .groupBy(group_col, "resample")
        .agg(sample_size.alias("n"), mean.alias("mean"))
    )
    ci = F.percentile(
        F.when(~is_original, F.col("mean")), [(1 - ci_level) / 2, (1 + ci_level) / 2]
    )
    return means.groupBy(group_col).agg(
        F.max(F.when(is_original, F.col("n"))).alias("n"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        ci[0].alias("ci_lo"),
        ci[1].alias("ci_hi"),
    )


def _sample_unit_poisson(random_bits: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) sample using the inverse CDF."""
    max_k = 12
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(max_k))
    thresholds = [int((probability - 0.5) * 2**64) for probability in cdf]
    sample = F.when(random_bits < thresholds[0], 0)
    for k in range(1, max_k):
        sample = sample.when(random_bits < thresholds[k], k)
    return sample.otherwise(max_k)
