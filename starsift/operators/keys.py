"""Deduplication, aggregation and joins for skewed keys that must be reduced before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hot key is salted into this many buckets, one per bit of a long. Adaptive query execution splits
# a bucket further if it is still too large.
_SALT_BUCKETS = 64


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_col: str, *aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_col` and adding any `aggs`."""
    non_key_struct = F.expr(f"struct(* EXCEPT ({', '.join(key)}))")
    latest = df.groupBy(*key).agg(
        F.max_by(non_key_struct, order_col).alias("_last"), *aggs
    )
    return latest.select("*", "_last.*").drop("_last")


def exclude_keys(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`, as in a left anti join."""
    # Spark optimizes away a `distinct` on the right side of an anti join. Filtering on a count
    # forces it to keep the deduplication.
    counts = other.groupBy(*key).agg(F.count("*").alias("_matches"))
    return (
        df.join(counts, list(key), "left")
        .filter(F.col("_matches").isNull())
        .drop("_matches")
    )


def with_salt(df: DataFrame, *salt: Column | str) -> DataFrame:
    """Add the salt bucket `_lane` by hashing the `salt` columns, which should vary within a key."""
    return df.withColumn(
        "_lane", F.pmod(F.xxhash64(*salt), F.lit(_SALT_BUCKETS)).cast("int")
    )


def aggregate_salted_groups(
    salted: DataFrame, key: Sequence[str], *aggs: Column, having: Column | None = None
) -> DataFrame:
    """Aggregate by key and replicate each group's result across its non-empty salt buckets."""
    groups = salted.groupBy(*key).agg(
        *aggs, F.expr("bit_or(shiftleft(1L, _lane)) AS _lanes")
    )
    if having is not None:
        groups = groups.filter(having)
    buckets = F.expr(
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), lane -> getbit(_lanes, lane) = 1)"
    )
    return groups.withColumn("_lane", F.explode(buckets)).drop("_lanes")


def with_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    *aggs: Column,
    salt: Column | str,
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to spread each group across tasks.

    Rows with a null in the key, or in a group that fails `having`, are dropped. If `how` is
    "left", they are kept with null aggregates.
    """
    salted = with_salt(df, salt)
    groups = aggregate_salted_groups(salted, key, *aggs, having=having)
    return salted.join(groups, [*key, "_lane"], how).drop("_lane")


def join_in_lanes(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame, with salting, to a table of any size that has one row per key."""
    salted = with_salt(df, salt)
    salted_lookup = salted.select(*key, "_lane").distinct().join(table, list(key))
    return salted.join(salted_lookup, [*key, "_lane"], how).drop("_lane")
