"""Mix sources to target weights, rounding fractional copies by the pivotal method.

All documents in a source have the same expected number of copies, such as 1.4. Rounding them
independently would add sampling error to the source's total. Instead, pairs of pending documents
transfer probability until one has an integer count, preserving their combined word count and each
document's inclusion probability (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998). Each block leaves one pending document, which is
passed to the next level of a tree reduction.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import (
    WHITE_SPACE,
    Save,
    broadcast_if_small,
    map_rows,
    deduplicate_by_id,
    saved_steps,
)
from starsift.operators.keys import join_in_lanes
from starsift.sources.tables import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_ROW_BITS = 33
_ALLOCATION_SCHEMA = (
    "doc_id long, source string, size long, source_size long, target double, "
    "whole long, fraction double, blocks long"
)


class _Allocation(NamedTuple):
    """A document's allocation: `whole` copies, plus one more with probability `fraction`."""

    doc_id: int
    source: str | None
    size: int
    source_size: int
    target: float
    whole: int
    fraction: float
    blocks: int
    block: int
    draw: float


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute the number of copies of each document for a mix the same size as the corpus.

    Sizes are word counts. `weights` is either a mapping from source to weight (0 if omitted) or a
    list cycled over the sources in code point order, nulls last. Targets are proportional to
    weight and capped at `max_copies` times the source size, with the excess redistributed among
    the other sources.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` and `copies`. Each source is within
    half a document of its target. Results are deterministic for a given `seed` and `fan_in` (block
    size), regardless of partitioning. Null text has size 0, and a null source forms its own group.
    Null and duplicate ids are handled by `deduplicate_by_id`. Empty input returns an empty
    DataFrame.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"[^{WHITE_SPACE}]+")
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    with saved_steps(docs.sparkSession, "mixing") as save:
        doc_sizes = save(
            docs.select("doc_id", join_key, word_count.cast("long").alias("size"))
        )
        totals = F.sum("size").alias("source_size"), F.count("*").alias("blocks")
        sources = _with_source_weights(
            doc_sizes.groupBy("origin").agg(*totals), weights, save
        )
        targets = sources.withColumn("target", _target_word_count(sources, max_copies))
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        pending = join_in_lanes(doc_sizes, targets, ["origin"], salt="doc_id").select(
            *("doc_id", "origin.source", "size", "source_size", "target"),
            F.floor(sampling_rate).alias("whole"),
            (sampling_rate % 1).alias("fraction"),
            "blocks",
        )
        finalized, n_blocks = [], sources.agg(F.max("blocks")).first()[0] or 1
        while not finalized or n_blocks > 1:
            level = materialize(
                _round_blocks(pending, fan_in, seed, len(finalized)), "mix-level"
            )
            finalized.append(level.filter("fraction = 0"))
            pending, n_blocks = level.filter("fraction > 0"), -(-n_blocks // fan_in)
    plan = reduce(DataFrame.unionByName, finalized)
    return plan.drop("fraction", "blocks").withColumnRenamed("whole", "copies")


def mix(
    docs: DataFrame, weights: Weights, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Resample documents to the copy counts from `plan_mix`, preserving ids and all columns."""
    docs = deduplicate_by_id(docs)
    copy_counts = (
        plan_mix(docs, weights, max_copies, seed)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(copy_counts), "doc_id"
    )
    return rows.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _with_source_weights(sources: DataFrame, weights: Weights, save: Save) -> DataFrame:
    """Add a `weight` column for each source. Scales to any number of sources."""
    source_col = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source_col.eqNullSafe(source), float(w))
            for source, w in weights.items()
        ]
        return save(sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0))))

    # These ids encode the sorted partition's index in the high bits and the row offset in the rest.
    ordered = sources.orderBy(source_col.asc_nulls_last())
    ordered = save(ordered.withColumn("place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    rank = F.get(F.lit(list(offsets)), partition_id) + F.col("place") % 2**_ROW_BITS
    weight_index = (rank % len(weights)).cast("int")
    return ordered.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )


def _target_word_count(sources: DataFrame, max_copies: int) -> Column:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining = F.sum(F.col("source_size") - F.when(is_capped, cap).otherwise(0))
        new_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return F.least(cap.cast("double"), weight * scale)
        scale = new_scale


def _round_blocks(
    allocations: DataFrame, fan_in: int, seed: int, level: int
) -> DataFrame:
    """Apply pivotal rounding within each block for one level of the tree reduction.

    Once a source has a single block, its last pending allocation rounds to the nearest integer.
    """

    def round_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(
            map(_Allocation._make, rows), attrgetter("source", "block")
        ):
            pending = None
            for allocation in block:
                if not allocation.size:
                    yield _finalize_allocation(
                        allocation, allocation.draw < allocation.fraction
                    )
                elif pending is None:
                    pending = allocation
                else:
                    finalized, pending = _round_pair(pending, allocation)
                    yield finalized
            if pending and pending.blocks == 1:
                yield _finalize_allocation(pending, pending.fraction >= 0.5)
            elif pending:
                yield pending[:-2]

    def hash_doc_id(purpose: str) -> Column:
        return F.xxhash64("doc_id", F.lit(f"{purpose} {seed} {level}"))

    bucketed = allocations.withColumn(
        "blocks", F.ceil(F.col("blocks") / fan_in)
    ).withColumns(
        {
            "block": F.pmod(hash_doc_id("block"), "blocks"),
            "draw": hash_doc_id("draw") / 2.0**64 + 0.5,
        }
    )
    blocks = bucketed.repartition("source", "block")
    ordered = blocks.sortWithinPartitions("source", "block", F.desc("size"), "doc_id")
    return map_rows(ordered, round_partition, _ALLOCATION_SCHEMA)


def _round_pair(first: _Allocation, second: _Allocation) -> tuple[tuple, _Allocation]:
    """Apply one pivotal rounding step and return the finalized and pending allocations.

    One document receives as much of the pair's fractional word allocation as possible. The
    recipient is chosen at random so that each document's expected word count is preserved.
    """
    first_words = first.fraction * first.size
    total = first_words + second.fraction * second.size
    upper_bound = min(first.size, total)
    lower_bound = max(total - second.size, 0)
    first_is_recipient = (
        lower_bound + second.draw * (upper_bound - lower_bound) < first_words
    )
    recipient, donor = (first, second) if first_is_recipient else (second, first)
    if total >= recipient.size:
        remaining_fraction = min((total - recipient.size) / donor.size, 1.0)
        return _finalize_allocation(recipient, True), donor._replace(
            fraction=remaining_fraction
        )
    return _finalize_allocation(donor, False), recipient._replace(
        fraction=total / recipient.size
    )


def _finalize_allocation(allocation: _Allocation, round_up: bool) -> tuple:
    return allocation._replace(whole=allocation.whole + round_up, fraction=0.0)[:-2]
