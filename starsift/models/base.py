"""Model interface for the scoring operators, and Python batch inference on executors."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import CLASSES

# Default maximum number of input tokens per text.
MAX_TOKENS = 512

Predict = Callable[[pa.Array], np.ndarray]
"""Maps non-null texts to one row of negative, neutral and positive logits each."""

_INFERENCE_SCHEMA = (
    "negative double, neutral double, positive double, error string, latency_ms double"
)


class SentimentModel(ABC):
    """A named, versioned three-class model that truncates its input to `max_tokens`."""

    name: str
    version: str
    max_tokens: int

    @abstractmethod
    def with_inference(self, df: DataFrame, text: Column) -> DataFrame:
        """Add an `inference` struct column with one logit per class, `error` and `latency_ms`.

        The logits are null if the text is null or inference fails. On failure, `error` holds the
        error message.
        """


class BatchModel(SentimentModel):
    """A model that runs in Python workers on Arrow batches containing only the text column."""

    batch_size = 10_000

    @abstractmethod
    def load(self) -> Predict:
        """Return the prediction function. Called once per task; an error here fails the job."""

    def with_inference(self, df: DataFrame, text: Column) -> DataFrame:
        def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = self.load()
            for texts in batches:
                yield _infer_batch(predict, texts, self.batch_size)

        # Latency varies between runs. Marking the UDF nondeterministic prevents double evaluation.
        return df.withColumn(
            "inference",
            F.arrow_udf(infer, _INFERENCE_SCHEMA).asNondeterministic()(text),
        )


def describe_error(error: Exception) -> str:
    """Format an exception as a non-empty message for an `error` column."""
    return f"{type(error).__name__}: {error}"


def _infer_batch(predict: Predict, texts: pa.Array, batch_size: int) -> pa.StructArray:
    """Run inference in batches, bisecting failed batches to isolate the failing texts."""
    start_time = time.perf_counter()
    logits = np.full((len(texts), len(CLASSES)), np.nan)
    errors: list[str | None] = [None] * len(texts)
    non_null_rows = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
    pending = [
        non_null_rows[i : i + batch_size]
        for i in range(0, len(non_null_rows), batch_size)
    ]
    while pending:
        rows = pending.pop()
        try:
            batch_logits = np.asarray_chkfinite(predict(texts.take(rows)))
            logits[rows] = batch_logits.reshape(len(rows), len(CLASSES))
        except Exception as error:
            if len(rows) > 1:
                pending.extend(np.array_split(rows, 2))
            else:
                errors[rows[0]] = describe_error(error)
    latency_ms = round((time.perf_counter() - start_time) * 1000, 2)
    columns = [pa.array(column, from_pandas=True) for column in logits.T]
    columns += [pa.array(errors, pa.string()), pa.repeat(latency_ms, len(texts))]
    return pa.StructArray.from_arrays(columns, [*CLASSES, "error", "latency_ms"])
