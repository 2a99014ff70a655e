import math

import numpy as np
import pytest

from starsift.llm import embeddings, jobs
from starsift.llm.embeddings import PivotIndex, find_near_duplicates
from tests.llm.corpora import find_connected_components, add_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def cluster_brute_force(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, components[i]) for i in range(len(vectors))
    ]


def search(spark, vectors, **index_options):
    df = add_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))).repartition(3)
    )
    return collect_sorted_tuples(
        find_near_duplicates(df, index=PivotIndex(**index_options))
    )


@pytest.mark.parametrize("dimensions", [8, 64])
def test_high_recall_at_threshold_without_false_positives(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    base = normalize_vectors(rng.normal(size=(2500, dimensions)))
    vectors = np.vstack(
        [base, rotate_vectors(rng, base[:1000], rng.uniform(0.94, 0.96, 1000))]
    )
    actual = np.array(search(spark, vectors))
    expected = np.array(cluster_brute_force(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.95 * expected[:, 1].sum() > 800


def test_counts_near_and_exact_duplicates_across_blocks(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(
        rng, np.tile(base[0], (200, 1)), np.linspace(0.985, 0.9999, 200)
    )
    angles = np.arange(8) * 0.2
    chain = np.outer(np.cos(angles), base[1]) + np.outer(np.sin(angles), base[2])
    vectors = rng.permutation(
        np.vstack([base, cluster, np.tile(cluster[0], (30, 1)), 5 * chain])
    )
    assert search(spark, vectors, block_size=60) == cluster_brute_force(vectors)


def test_counts_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_verify = embeddings._verify

    def spy_verify(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(embeddings, "_verify", spy_verify)
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    cluster = rotate_vectors(rng, np.tile(base[0], (3000, 1)), np.full(3000, 0.999))
    actual = search(spark, np.vstack([cluster, base[1:]]), block_size=50)
    assert actual == [(i, 2999, 0) if i < 3000 else (i, 0, i) for i in range(3099)]
    assert tile_row_counts[0] < 2 * 28 * 3099


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    assert collect_sorted_tuples(
        find_near_duplicates(make_df(spark, VECTORS_SCHEMA, rows))
    ) == [
        *((i, 0, i) for i in range(14)),
        *((i, 2, 20) for i in (20, 21, 22)),
        (23, 0, 23),
        (24, 0, 24),
    ]


def test_job_matches_brute_force(spark, data_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = cluster_brute_force(np.array([vector for _, vector in rows]))
    actual = collect_sorted_tuples(jobs.embedding_components(spark, data_dir))
    assert actual == [(i, n, component, i == component) for i, n, component in expected]
