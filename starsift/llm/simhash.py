"""Detect near-duplicate texts using SimHash and a hierarchical index in Gray code order.

Fingerprints within Hamming distance `d` match on at least one of `d + 1` bit blocks, so one index
is built per block, with fingerprints rotated to make that block the prefix. The upper levels are
Spark tables, sharded by block value and split into bounded-size pages by Gray rank. Within a task,
a `GrayIndex` provides the levels below a page. The search is exact and does not shuffle any text.
"""

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import explode_rows
from starsift.llm.components import connected_components, union_roots
from starsift.llm.frames import (
    map_values,
    deduplicate_by_id,
    saved_steps,
    utf8,
    exclude_ids,
)
from starsift.llm.gray_index import GrayIndex
from starsift.operators.keys import join_in_lanes
from starsift.sources.tables import materialize

_BITS = 64
_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1 << 17,
) -> DataFrame:
    """Cluster documents by `text`, returning `doc_id`, `fingerprint` (long) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and each component is
    labelled with its smallest id. Null and blank texts have fingerprint zero and are matched
    normally. Null and duplicate ids are handled by `deduplicate_by_id`. Empty input returns an
    empty DataFrame. `page_size` limits how many fingerprints a task indexes at once and does not
    affect the result.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    bits = fingerprint(F.col("text"), shingle_words)
    fingerprints = materialize(
        docs.select("doc_id", bits.alias("fingerprint")), "fingerprints"
    )
    with saved_steps(docs.sparkSession, "simhash") as save:
        min_id = F.min("doc_id").cast("long").alias("node")
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(min_id), "distinct-fingerprints"
        )
        pages = save(_build_pages(nodes, max_distance, page_size))
        components = connected_components(_find_links(pages, max_distance))
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    labelled = join_in_lanes(fingerprints, labels, ["fingerprint"], salt="doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = components.filter("doc_id <> component_id").select("doc_id")
    return exclude_ids(docs, materialize(duplicate_ids, "near-copies"))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: each bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    is counted, and a text with fewer than `shingle_words` words forms a single shingle.
    """

    def simhash(data: bytes) -> int:
        words = data.lower().split()
        shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
        bit_counts = np.zeros(_BITS, np.int64)
        n_shingles = 0
        for shingles in batched(map(b" ".join, zip(*shifted)), _SHINGLES_PER_STEP):
            hashes = b"".join(
                [xxhash.xxh64_digest(shingle, _SEED) for shingle in shingles]
            )
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(shingles)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    return map_values(utf8(text), simhash, "long")


def gray_rank(bits: Column) -> Column:
    """Return a bit pattern's rank in the reflected Gray code, as an order-preserving long."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(-(2 ** (_BITS - 1)))


def _build_pages(nodes: DataFrame, max_distance: int, page_size: int) -> DataFrame:
    """Split shards into Gray-ordered pages, with masks of the ones and zeros all members share.

    The sort produces evenly sized range partitions, so a skewed shard is spread over many tasks.
    """
    boundaries = [
        _BITS * block // (max_distance + 1) for block in range(max_distance + 2)
    ]
    rotations = []
    for start, end in pairwise(boundaries):
        wrapped = F.shiftrightunsigned("fingerprint", _BITS - start)
        bits = F.shiftleft("fingerprint", start).bitwiseOR(wrapped)
        shard = F.shiftrightunsigned(bits, _BITS - (end - start))
        rotations.append({"block": start, "shard": shard, "bits": bits})
    entries = nodes.select("node", explode_rows(rotations)).withColumn(
        "rank", gray_rank(F.col("bits"))
    )
    page = F.expr(f"monotonically_increasing_id() div {page_size}")
    paged = entries.orderBy("block", "rank").withColumn("page", page)
    pages = paged.groupBy("block", "shard", "page").agg(
        F.bit_and("bits").alias("ones"),
        F.bit_and(F.bitwise_not("bits")).alias("zeros"),
        F.sort_array(F.collect_list(F.struct("rank", "bits", "node"))).alias("members"),
    )
    return pages.select(
        "block", "shard", "page", "ones", "zeros", "members.bits", "members.node"
    )


def _find_links(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges to connect all fingerprints within `max_distance` of each other."""
    masks = pages.select("block", "shard", "page", "ones", "zeros")
    other_masks = masks.toDF("block", "shard", "other", "other_ones", "other_zeros")
    distance_lower_bound = F.expr(
        "bit_count((ones & other_zeros) | (zeros & other_ones))"
    )
    candidate_pairs = masks.join(other_masks, ["block", "shard"]).filter(
        (F.col("page") < F.col("other")) & (distance_lower_bound <= max_distance)
    )
    members = pages.select("block", "shard", "page", "bits", "node")
    other_members = members.toDF("block", "shard", "other", "other_bits", "other_node")
    cross_page = (
        candidate_pairs.join(members, ["block", "shard", "page"])
        .join(other_members, ["block", "shard", "other"])
        .select("bits", "node", "other_bits", "other_node")
    )
    searches = cross_page.unionByName(
        members.select("bits", "node"), allowMissingColumns=True
    )

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_pages(batch, max_distance) for batch in batches)

    return searches.mapInArrow(search_pages, "a long, b long")


def _search_pages(searches: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Search each page against its paired page, or against itself if it is unpaired."""
    bits, nodes = (
        pa.concat_arrays([searches[name], searches[f"other_{name}"].drop_null()])
        for name in ("bits", "node")
    )
    is_paired = searches["other_bits"].is_valid().to_numpy(zero_copy_only=False)
    left = np.arange(len(searches))
    right = np.where(is_paired, len(searches) + np.cumsum(is_paired) - 1, left)
    index = GrayIndex(
        bits.flatten().to_numpy().view(np.uint64), bits.value_lengths().to_numpy()
    )

    nodes = nodes.flatten().to_numpy()
    roots = np.arange(len(nodes))
    for a, b in index.near_pairs(left, right, max_distance):
        union_roots(roots, a, b)
    is_linked = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_linked], "b": nodes[roots][is_linked]})
