import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starsift.llm import jobs, simhash
from starsift.llm.components import connected_components
from starsift.llm.gray_index import GrayIndex
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import evaluate, make_df, collect_sorted_tuples


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_brute_force(texts, max_distance):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = find_connected_components(fingerprints, edges)
    return [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    ]


def generate_near_duplicates(seed, n):
    rng = random.Random(seed)
    words = generate_text(seed, 300).split()
    for _ in range(n):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        yield " ".join(words)


def test_job_matches_brute_force(spark, small_data_dir):
    expected = cluster_brute_force(read_document_texts(small_data_dir), 4)
    actual = collect_sorted_tuples(jobs.simhash_components(spark, small_data_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]


@pytest.mark.parametrize("max_distance, page_size", [(4, 3), (0, 1000)])
def test_clusters_edit_chains_and_edge_case_texts_across_pages(
    spark, max_distance, page_size
):
    texts = [
        *generate_near_duplicates(1, 60),
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(2, 40),
        *["same words"] * 50,
    ]
    actual = simhash.near_duplicates(
        documents(spark, texts), 4, max_distance, page_size
    )
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_sorted_tuples(actual)
    ]
    assert unsigned == cluster_brute_force(dict(enumerate(texts)), max_distance)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3, 50)
    rows = [
        (5, text),
        (5, text),
        (7, text.upper()),
        (None, "no id"),
        (9, "other"),
        (9, "words"),
    ]
    docs = add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (5, text),
        (9, "other"),
    ]


def test_gray_rank_follows_gray_code_order(spark):
    ranks = sorted(
        [0, 1, 2, 3, 2**63 - 1, 2**63, 2**64 - 1, *random.sample(range(2**62), 20)]
    )
    codes = np.array([n ^ (n >> 1) for n in ranks], np.uint64).view(np.int64).tolist()
    assert evaluate(spark, simhash.gray_rank, codes, "long") == [
        n - 2**63 for n in ranks
    ]


def test_gray_index_finds_exactly_the_pairs_within_hamming_distance():
    rng = np.random.default_rng(0)
    fingerprints = np.sort(rng.integers(0, 2**18, 1500, dtype=np.uint64)) * np.uint64(
        2**46 + 1
    )
    index = GrayIndex(fingerprints, np.array([1, 700, 799]))
    actual = index.near_pairs(*np.triu_indices(3), max_distance=6)
    is_near = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 6, 1)
    assert sorted(pair for a, b in actual for pair in zip(a, b)) == list(
        zip(*np.nonzero(is_near))
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(-20, 20)] + [(500, i) for i in range(300, 500)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)] + [
        (7, 7)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_tuples(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
