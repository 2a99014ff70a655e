from collections import Counter, defaultdict
from itertools import cycle

import pytest

from starsift.llm import jobs, mixing
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import make_df, records, setting, collect_sorted_tuples


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixture(rows, texts):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    assert [(row["doc_id"], row["size"]) for row in rows] == list(word_counts.items())
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row["copies"] - rate) < 1 and row["copies"] <= 3 for row in source_rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_job_meets_targets_within_half_a_document(spark, data_dir):
    rows = records(jobs.source_mix(spark, data_dir), "doc_id")
    assert_valid_mixture(rows, read_document_texts(data_dir))
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)


def test_deep_tree_is_deterministic_for_skewed_capped_and_edge_case_sources(spark):
    sources = ["hot", "hot", "hot", "Zed", "～", "\U0001f600", "", None]
    rows = [(i, "w " * (i % 37), None, sources[i % 8]) for i in range(600)]
    rows += [
        (600 + i, text, None, f"odd{i}") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    docs = add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    plan = records(mixing.plan_mix(docs, (5, 2, 1), fan_in=7), "doc_id")
    assert_valid_mixture(plan, {row[0]: row[1] for row in rows})
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            records(mixing.plan_mix(docs.repartition(5), (5, 2, 1), fan_in=7), "doc_id")
            == plan
        )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(i, "w " * (1 + 49 * (i % 2)), None, "ab"[i // 4000]) for i in range(8000)]
    plan = mixing.plan_mix(
        make_df(spark, DOCUMENTS_SCHEMA, rows), {"a": 0.15, "b": 0.85}
    )
    means = [
        row[2]
        for row in collect_sorted_tuples(plan.groupBy("source", "size").avg("copies"))
    ]
    assert means == pytest.approx([0.3, 0.3, 1.7, 1.7], abs=0.035)


def test_mix_replicates_and_drops_whole_rows(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        (1, long_text, None, None),
        (1, long_text, None, None),
        (2, long_text, None, "x"),
        (None, "w"),
    ]
    docs = add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    mixed_df = mixing.mix(docs, {None: 1})
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "text", "copies")) == {
        (1, long_text, "extra"): 2
    }
