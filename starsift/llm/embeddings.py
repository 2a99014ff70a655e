"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order. A vector's
signature is its nearest pivots, ordered by distance. The vector is added to the inverted lists of
its top pivots, and each pivot's list is partitioned by a second pivot, which gives millions of
short lists instead of a few thousand long ones. Vectors in the same list that share enough pivots
are candidate pairs, and are verified by exact cosine similarity.

Identical vectors are indexed once, long lists are split into blocks, and tasks emit counts and
spanning edges rather than all pairs. A dense cluster of near duplicates would still take quadratic
work. However, vectors within half the threshold angle of a pivot all match each other, and match
no vector that is equally close to another pivot. Edges within a dense cluster are therefore just
counted, and its members are compared only with vectors outside all dense clusters.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows
from starsift.llm.components import connected_components, union_roots
from starsift.llm.frames import map_rows, deduplicate_by_id, saved_steps
from starsift.operators.keys import join_in_lanes, with_group_aggregates
from starsift.sources.tables import materialize

_IS_VALID_EMBEDDING = """
    forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x <> 0)
"""
_INVERTED_LIST_KEY = ["dimensions", "first_pivot", "second_pivot"]

# Pivot similarities are single precision. This margin is well above their rounding error.
_MARGIN = 1e-4


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are chosen from a sample of at most `sample_size` vectors. Two vectors are a candidate
    pair if they share two of their top `listed` pivots and `min_shared` of their top `nearest`.
    Increasing `listed` improves recall but shuffles more data. `block_size` bounds task memory and
    does not affect results.
    """

    sample_size: int = 8192
    nearest: int = 16
    listed: int = 8
    min_shared: int = 4
    block_size: int = 512


def find_near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for rows with `vec_id` and `embedding`.

    Candidate pairs from the index match if their double-precision cosine similarity is at least
    `min_cosine`. `n_links` is the number of direct matches, and `component_id` is the smallest id
    in the connected component. Vectors that are null, empty or zero, or contain a null or
    non-finite value, never match, and neither do vectors of different dimensions. Null and
    duplicate ids are handled by `deduplicate_by_id`. Empty input gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vectors = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id")
    with saved_steps(vectors.sparkSession, "embeddings") as save:
        aggregates = F.min("vec_id").cast("long").alias("node"), F.count("*").alias(
            "copies"
        )
        grouped = with_group_aggregates(
            vectors.filter(_IS_VALID_EMBEDDING),
            ["embedding"],
            *aggregates,
            salt="vec_id",
        )
        canonical_embedding = F.when(
            F.col("vec_id") == F.col("node"), F.col("embedding")
        )
        members = save(grouped.withColumn("embedding", canonical_embedding))
        distinct_vectors = members.filter("vec_id = node").select(
            "node", "copies", "embedding"
        )

        pivots = _choose_pivots(distinct_vectors, index.sample_size, min_cosine)
        signatures = save(
            _compute_signatures(distinct_vectors, pivots, index, min_cosine)
        )
        dense_clusters = save(_link_dense_clusters(signatures, index.block_size))
        tiles = _build_block_pairs(signatures, dense_clusters, distinct_vectors, index)
        edges = save(_verify(tiles, index, min_cosine)).unionByName(dense_clusters)
        components = connected_components(edges.selectExpr("node AS a", "root AS b"))

        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        matched = degrees.join(components, "node", "left")
        labelled = join_in_lanes(
            members, matched, ["node"], salt="vec_id", how="left"
        ).selectExpr(
            "vec_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
        duplicates = materialize(labelled.filter("n_links > 0"), "linked-vectors")
    return vectors.join(duplicates, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def _choose_pivots(
    distinct_vectors: DataFrame, sample_size: int, min_cosine: float
) -> dict[int, np.ndarray]:
    """Sample unit pivots for each vector dimension, at least twice the threshold angle apart.

    If pivots were closer, even matching vectors would rank them in a different order.
    """
    sample = distinct_vectors.orderBy(F.xxhash64("node")).limit(sample_size).toArrow()
    vectors_by_dim = defaultdict(list)
    for vector in sample.sort_by("node")["embedding"].to_numpy():
        vectors_by_dim[len(vector)].append(vector)

    max_cosine = math.cos(2 * math.acos(min_cosine))
    pivots = {}
    for dim, vectors in vectors_by_dim.items():
        candidates = _normalize_vectors(vectors).astype(np.float32)
        selected = np.ones(len(candidates), bool)
        for rows in batched(range(len(candidates)), 256):
            too_close = candidates[list(rows)] @ candidates[: rows[-1]].T > max_cosine
            for row, is_close in zip(rows, too_close):
                selected[row] = not (is_close[:row] & selected[:row]).any()
        pivots[dim] = candidates[selected]
    return pivots


def _compute_signatures(
    distinct_vectors: DataFrame,
    pivots: dict[int, np.ndarray],
    index: PivotIndex,
    min_cosine: float,
) -> DataFrame:
    """Compute each vector's nearest pivots and `centre`, the pivot within half the threshold angle.

    If there are too few pivots to distinguish vectors, all get the same signature, so every pair
    is compared.
    """
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    centre_cosine = math.cos(math.acos(min_cosine) / 2) + _MARGIN

    def rank_pivots(vectors: list[np.ndarray]) -> Iterator[tuple]:
        pivot_matrix = broadcast_pivots.value.get(
            len(vectors[0]), np.zeros((1, len(vectors[0])))
        )
        cosines = _normalize_vectors(vectors).astype(np.float32) @ pivot_matrix.T
        if len(pivot_matrix) <= index.nearest:
            nearest = np.tile(np.arange(index.nearest), (len(vectors), 1))
        else:
            top_k = np.argpartition(cosines, -index.nearest)[:, -index.nearest :]
            nearest = np.take_along_axis(
                top_k, np.argsort(-np.take_along_axis(cosines, top_k, 1)), 1
            )
        centres = np.where(
            cosines.max(axis=1) >= centre_cosine, cosines.argmax(axis=1), None
        )
        return zip(nearest.tolist(), centres.tolist())

    def generate_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for dim, group in groupby(rows, lambda row: len(row[2])):
            for batch in batched(group, 256):
                for row, signature_and_centre in zip(
                    batch, rank_pivots([row[2] for row in batch])
                ):
                    yield *row[:2], dim, *signature_and_centre

    schema = "node long, copies long, dimensions int, signature array<int>, centre int"
    return map_rows(distinct_vectors, generate_signatures, schema)


def _link_dense_clusters(signatures: DataFrame, block_size: int) -> DataFrame:
    """Link clusters of over `block_size` vectors that share a centre, in `_verify`'s schema."""
    aggs = (
        F.count("*").alias("size"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    clustered = signatures.filter("centre IS NOT NULL")
    dense_clusters = with_group_aggregates(
        clustered,
        ["dimensions", "centre"],
        *aggs,
        salt="node",
        having=F.col("size") > block_size,
    )
    return dense_clusters.selectExpr("node", "rows - copies AS n_links", "root")


def _build_block_pairs(
    signatures: DataFrame,
    dense_clusters: DataFrame,
    distinct_vectors: DataFrame,
    index: PivotIndex,
) -> DataFrame:
    """Return the vectors in each block pair (tile) of each inverted list, sorted by tile.

    Most lists fit in one block. Blocks of dense-cluster vectors are numbered after blocks of
    unclustered vectors and are not paired with each other. Embeddings are joined in only for lists
    that have pairs to compare.
    """
    list_keys = explode_rows(
        {"first_pivot": F.col("leading")[i], "second_pivot": F.col("leading")[j]}
        for i, j in combinations(range(index.listed), 2)
    )
    postings = (
        signatures.join(dense_clusters, "node", "left")
        .withColumn("leading", F.sort_array(F.slice("signature", 1, index.listed)))
        .select("node", F.isnull("root").alias("is_loose"), "dimensions", list_keys)
    )
    is_unclustered = F.col("is_loose")
    counts = F.count_if(is_unclustered).alias("n_loose"), F.count_if(
        ~is_unclustered
    ).alias("n_crowded")
    has_pairs = F.expr("n_loose > 0 AND n_loose + n_crowded > 1")
    candidates = with_group_aggregates(
        postings, _INVERTED_LIST_KEY, *counts, salt="node", having=has_pairs
    )

    unclustered_blocks, dense_blocks = (
        F.ceil(F.col(name) / index.block_size) for name in ("n_loose", "n_crowded")
    )
    node_hash = F.xxhash64("node")
    vectors_with_signatures = signatures.select("node", "signature").join(
        distinct_vectors, "node"
    )
    blocked = candidates.join(vectors_with_signatures, "node").withColumns(
        {
            "block": F.when(
                is_unclustered, F.pmod(node_hash, unclustered_blocks)
            ).otherwise(unclustered_blocks + F.pmod(node_hash, dense_blocks)),
            "other": F.explode(
                F.sequence(
                    F.lit(0),
                    unclustered_blocks + dense_blocks * is_unclustered.cast("int") - 1,
                )
            ),
        }
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    tiles = blocked.select(
        *_INVERTED_LIST_KEY,
        *tile_key,
        "block",
        "node",
        "copies",
        "signature",
        "embedding",
    )
    return tiles.repartition(*_INVERTED_LIST_KEY, "low", "high").sortWithinPartitions(
        *_INVERTED_LIST_KEY, "low", "high"
    )


def _verify(tiles: DataFrame, index: PivotIndex, min_cosine: float) -> DataFrame:
    """Verify candidates, returning each matched node's `n_links` and union-find `root` per tile."""

    def verify_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, second_pivot, low, high), tile in groupby(
            rows, itemgetter(slice(5))
        ):
            *columns, vectors = zip(*(row[5:] for row in tile))
            blocks, nodes, copies, signatures = map(np.array, columns)
            left = np.flatnonzero(blocks == low)
            right = np.flatnonzero(blocks == high)
            is_candidate = _candidate_pair_mask(
                signatures[left], signatures[right], second_pivot, index
            )
            if low == high:
                is_candidate &= left[:, None] < right
            if not is_candidate.any():
                continue
            unit_vectors = _normalize_vectors(vectors)
            is_match = is_candidate & (
                unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            )
            n_links = np.zeros(len(nodes), np.int64)
            n_links[left] += is_match @ copies[right]
            n_links[right] += copies[left] @ is_match
            roots, (a, b) = np.arange(len(nodes)), np.nonzero(is_match)
            union_roots(roots, left[a], right[b])
            yield from np.column_stack([nodes, n_links, nodes[roots]])[
                n_links > 0
            ].tolist()

    return map_rows(tiles, verify_tiles, "node long, n_links long, root long")


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, second_pivot: int, index: PivotIndex
) -> np.ndarray:
    """Return a mask of signature pairs that share enough pivots and are assigned to this list.

    A pair can appear in many inverted lists. It is verified only in the list keyed by the two
    lowest pivot ids that both vectors are indexed under.
    """
    pivots, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = inverse[: len(left)], inverse[len(left) :]

    def count_shared_pivots(
        prefix_length: int, weights: np.ndarray | int
    ) -> np.ndarray:
        membership = np.zeros((len(pivots), len(right)), np.uint8)
        membership[right[:, :prefix_length], np.arange(len(right))[:, None]] = 1
        return (membership * weights)[left[:, :prefix_length]].sum(
            axis=1, dtype=np.uint8
        )

    is_assigned = (
        count_shared_pivots(index.listed, (pivots < second_pivot)[:, None]) == 1
    )
    return is_assigned & (count_shared_pivots(index.nearest, 1) >= index.min_shared)


def _normalize_vectors(vectors: list[np.ndarray]) -> np.ndarray:
    """L2-normalise vectors in double precision, scaling first to avoid overflow and underflow."""
    scaled = np.array(vectors, np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
