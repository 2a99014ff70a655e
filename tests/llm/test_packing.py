import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import jobs, packing
from starsift.llm.tokenizing import load_encoder
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import make_df, records, collect_sorted_tuples

PIECE_COLUMNS = "doc_id", "piece", "start", "length", "ids_crc32"
EDGE_CASE_FRAGMENTS = [" ", "  ", "\n", "'s", "\x1c", "\x85", "<|endoftext|>"]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_encoder(Path(get_tokenizer_path()).read_text())


def get_packed_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_job_packs_every_token_once_into_nearly_full_sequences(
    spark, data_dir, plain_ids
):
    expected = []
    for doc_id, text in read_document_texts(data_dir).items():
        ids = np.array([*plain_ids(text), 2], "<u4")
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = jobs.packed_sequences(spark, data_dir)
    lengths = get_packed_lengths(packed_df)
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == expected
    assert max(lengths) <= 1024 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 1024
    )


def test_packing_round_trips_edge_case_and_duplicate_documents(spark, plain_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
        (20, "a<|endoftext|>b"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(2)
    )
    packed_df = packing.pack(
        packing.tokenize_and_split(docs, get_tokenizer_path(), 2, 64), 64
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(packing.assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for row in records(packed_df, "doc_id", "piece"):
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")
        restored[row["doc_id"]] += ids[row["offset"] :][: row["length"]].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*plain_ids(text), 2]
    assert restored == expected and max(get_packed_lengths(packed_df)) == 64


def test_fills_sequences_that_best_fit_decreasing_would_underfill(spark):
    lengths = [3, 3, 2, 2, 2, 2] * 50
    pieces = make_df(spark, "length long, offset string", [(n, "old") for n in lengths])
    assert get_packed_lengths(packing.pack(pieces, 7)) == [7] * 100


@pytest.mark.parametrize("length", [None, 0, 8])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 7"):
        packing.pack(make_df(spark, "length long", [(length,)]), 7)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_includes_longest_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for combination, repeats in packing.plan_sequences(Counter(lengths), 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subset_sums = {
                sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            }
            assert combination <= remaining and longest in combination
            max_fill = longest + max(s for s in subset_sums if s <= 30 - longest)
            assert sum(combination.elements()) == max_fill
            remaining -= combination
    assert not remaining


@settings(max_examples=500)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_fast_encoder_matches_reference_tokenizer(encode, plain_ids, fragments):
    assert encode("".join(fragments)).tolist() == plain_ids("".join(fragments))


def test_encoder_supports_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Some Words, split otherwise."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert load_encoder(Path(path).read_text())(text).tolist() == expected
