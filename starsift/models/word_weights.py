"""A linear bag-of-words model: each in-vocabulary word adds its weights to the three logits.

Words are lowercased runs of ASCII letters. Only the first `max_tokens` words are used.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starsift.models.base import MAX_TOKENS, BatchModel, Predict
from starsift.sources.tables import collect_if_small

MAX_WORDS = 2_000_000

WEIGHT_COLUMNS = ("w_neg", "w_neu", "w_pos")

# This token's row holds the bias for each class. If it is missing, the default bias classifies a
# text with no in-vocabulary words as neutral.
START_TOKEN = "<start>"
_DEFAULT_START = (0.0, 0.5, 0.0)


def word_weight_model(
    weights: DataFrame,
    name: str = "word-weights",
    version: str = "1",
    max_tokens: int = MAX_TOKENS,
    max_words: int = MAX_WORDS,
) -> BatchModel:
    """Build a model from a table of `w_neg`, `w_neu` and `w_pos` keyed by a unique `token`.

    The table is sent to the executors, so scoring needs no shuffle and supports streaming. Raises
    `ValueError` if the table has more than `max_words` rows.
    """
    weights_table = collect_if_small(
        weights.select("token", *WEIGHT_COLUMNS), max_words
    )
    if weights_table is None:
        raise ValueError(f"a model may have at most {max_words} word weights")
    return WordWeights(name, version, max_tokens, weights_table)


@dataclass(frozen=True, eq=False)
class WordWeights(BatchModel):
    """A bag-of-words model whose weights are held in memory on each worker."""

    name: str
    version: str
    max_tokens: int
    weights: pa.Table

    def load(self) -> Predict:
        vocabulary = self.weights["token"].combine_chunks()
        weights = [self.weights[column].to_numpy() for column in WEIGHT_COLUMNS]
        bias_row = vocabulary.index(START_TOKEN).as_py()
        bias = (
            _DEFAULT_START if bias_row < 0 else [weight[bias_row] for weight in weights]
        )

        def predict(texts: pa.Array) -> np.ndarray:
            normalized = pc.ascii_lower(
                pc.replace_substring_regex(texts, "[^A-Za-z ]+", " ")
            )
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
            row_ids = pc.list_parent_indices(words).to_numpy()
            token_ids = (
                pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
            )
            positions = np.arange(len(row_ids)) - words.offsets.to_numpy()[row_ids]
            is_scored = (token_ids >= 0) & (positions < self.max_tokens)
            row_ids, token_ids = row_ids[is_scored], token_ids[is_scored]
            sums = [
                np.bincount(row_ids, weight[token_ids], len(texts))
                for weight in weights
            ]
            return np.column_stack(sums) + bias

        return predict
