"""Tests for the ONNX adapter, using a synthetic model that sums token weights to get logits."""

import numpy as np
import pytest

from starsift.models.locations import open_model
from starsift.models.transformer import TransformerModel
from starsift.operators.inference import PROBABILITY_COLUMNS, with_probabilities
from tests.support import texts, collect_sorted_tuples

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

WEIGHTS = {
    "[PAD]": (9, 0, 0),
    "[UNK]": (0, 0, 0),
    "tast": (0, 1, 0),
    "##y": (0, 0, 2),
    "##less": (2, 0, 0),
}


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message, so that the tests do not need the `onnx` package."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(8 * field_number + 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    vocabulary = {token: i for i, token in enumerate(WEIGHTS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_padding(pad_id=0)
    tokenizer.save(str(export_dir / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    weight_matrix = np.array(list(WEIGHTS.values()), np.float32)
    cast_to_float_attr = encode_protobuf((1, "to"), (3, 1), (20, 2))
    masked_sum_attr = encode_protobuf((1, "equation"), (4, "btc,bt->bc"), (20, 3))
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "weights"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, "attention_mask"), (2, "mask"), (4, "Cast"), (5, cast_to_float_attr)
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, "weights"),
                (1, "mask"),
                (2, "logits"),
                (4, "Einsum"),
                (5, masked_sum_attr),
            ),
        ),
        (
            5,
            encode_protobuf(
                (1, len(weight_matrix)),
                (1, 3),
                (2, 1),
                (8, "table"),
                (9, weight_matrix.tobytes()),
            ),
        ),
        (11, encode_value_info("input_ids", 7)),
        (11, encode_value_info("attention_mask", 7)),
        (12, encode_value_info("logits", 1)),
    )
    (export_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 17))))
    )
    return str(export_dir)


def test_inference_truncates_pads_and_preserves_row_alignment(spark, export):
    cases = {
        "tasty tasty": (0, 2, 4),
        "": (0, 0, 0),
        "x " * 511 + "tastless tasty": (0, 1, 0),
        "tastless": (2, 1, 0),
    }
    model = TransformerModel(export, texts_per_run=3)
    scored_df = with_probabilities(texts(spark, list(cases)).coalesce(1), model)
    for row, logits in zip(
        collect_sorted_tuples(scored_df, "review_id", *PROBABILITY_COLUMNS),
        cases.values(),
        strict=True,
    ):
        assert row[1:] == pytest.approx(np.exp(logits) / np.exp(logits).sum())


def test_open_model_loads_onnx_export_from_uri(spark, export):
    model = open_model(spark, f"onnx:file://{export}", max_tokens=2)
    scored_df = with_probabilities(texts(spark, ["tasty tastless tastless"]), model)
    assert collect_sorted_tuples(scored_df, "model_label") == [("positive",)]
