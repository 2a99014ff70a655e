import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jobs, substrings
from starsift.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import make_df, records, collect_sorted_tuples


def compute_expected_dedup(texts, min_bytes):
    seen = set()
    for doc_id, text in texts.items():
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=60
    )
)
def test_suffix_array_matches_naive_sort(parts):
    data = b"".join(parts)
    assert suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_repeated_passages_job_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in map(
            dict.values, compute_expected_dedup(read_document_texts(data_dir), 100)
        )
    ]
    assert collect_sorted_tuples(jobs.repeated_passages(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "min_bytes, group_size", [(100, 4096), (100, 3), (11, 20), (1, 10**6)]
)
def test_dedup_handles_shared_passages_overlaps_and_edge_cases(
    spark, min_bytes, group_size
):
    rng = random.Random(0)
    passage = generate_text(1, 60)
    texts = [
        f"{generate_text(i, i % 7)}{passage[i % 30 :]}{generate_text(i % 5, 9)}"
        for i in range(60)
    ]
    texts += [f"<{n}{generate_text(99, 50)[:n]}{n}>" for n in (99, 99, 100, 101, 100)]
    texts += [
        (generate_text(p, 40)[:p] * 200)[: n + p]
        for p in range(1, 70, 3)
        for n in (100, 170)
    ]
    texts += ["".join(rng.choices("xy", [9, 1], k=400)) for _ in range(20)]
    texts += [*EDGE_CASE_TEXTS, "é" * 51, "c" * 100, "d" * 101, passage + passage]
    deduped_df = substrings.remove_repeats(
        documents(spark, texts), min_bytes, group_size
    )
    assert records(deduped_df, "doc_id") == list(
        compute_expected_dedup(dict(enumerate(texts)), min_bytes)
    )


def test_duplicate_rows_retain_one_copy_of_text(spark):
    text = generate_text(2, 40)
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(-4, text), (-4, text), (None, text), (2**62, text)]
    )
    deduped_df = substrings.remove_repeats(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (-4, text.encode()),
        (2**62, b""),
    ]


def test_segments_each_text_once_and_deduplicates_across_chunks_and_buckets(
    spark, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    find_segments = substrings._find_segments

    def find_segments_spy(data, min_bytes):
        call_count.add(1)
        return find_segments(data, min_bytes)

    monkeypatch.setattr(substrings, "_find_segments", find_segments_spy)
    monkeypatch.setattr(substrings, "_SEGMENTS_PER_FLUSH", 40)
    monkeypatch.setattr(substrings, "_ANCHORS_PER_BUCKET", 50)
    texts = [
        f"{generate_text(i, 30)} {generate_text(100 + i % 7, 40)} {generate_text(200 + i, 30)}"
        for i in range(50)
    ]
    deduped_df = substrings.remove_repeats(documents(spark, texts))
    assert records(deduped_df, "doc_id") == list(
        compute_expected_dedup(dict(enumerate(texts)), 100)
    )
    assert call_count.value == len(texts)
