"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LONG_RUN = 1024


def load_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text as token ids without truncating or adding special tokens.

    `tokenizer_json` is the content of the tokenizer file. Plain byte-level BPE uses `tiktoken`,
    which produces the same ids five times as fast. Texts fall back to `tokenizers` if they contain
    an added token, or a very long word or whitespace run, on which `tiktoken` takes quadratic time.
    """
    config = json.loads(tokenizer_json)

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    added_tokens = [token["content"] for token in config["added_tokens"]]
    encoding = _byte_level_encoding(config, added_tokens)

    def encode(text: str) -> np.ndarray:
        if (
            encoding is None
            or any(token in text for token in added_tokens)
            or _has_long_run(text)
        ):
            (encoded,) = get_tokenizer().encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoded.ids, TOKEN_ID)
        return encoding.encode_to_numpy(text, disallowed_special=()).astype(
            TOKEN_ID, copy=False
        )

    return encode


def _byte_level_encoding(
    config: dict, added_tokens: list[str]
) -> tiktoken.Encoding | None:
    """Build the equivalent `tiktoken` encoding for a plain byte-level BPE, or return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported))
    ):
        return None
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return None
    # `tiktoken` applies merges in token id order, so the ids must match the merge order.
    vocabulary = model["vocab"]
    merge_ids = [vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if not pre_tokenizer.get("use_regex", True) or merge_ids != sorted(set(merge_ids)):
        return None

    # The file stores visible bytes as is and maps the rest to code points starting at U+0100.
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_bytes = {256 + index: byte for index, byte in enumerate(remapped)}
    ranks = {
        token.translate(to_bytes).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in added_tokens
    }
    if len(ranks) != 256 + len(merge_ids):
        return None
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _has_long_run(text: str) -> bool:
    chunks = (
        text[end - _LONG_RUN : end] for end in range(_LONG_RUN, len(text), _LONG_RUN)
    )
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)
