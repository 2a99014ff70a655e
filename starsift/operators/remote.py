"""Score reviews with an external service, using small batched requests from the executors."""

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.text import is_blank
from starsift.models.base import describe_error
from starsift.models.services import ScoringService
from starsift.operators.inference import BLANK_TEXT_ERROR, with_fallback

_RESPONSE_FIELDS = {
    "cleaned_text": pa.string(),
    "prediction": pa.string(),
    "class_id": pa.int32(),
    "confidence": pa.float64(),
    "error": pa.string(),
}
_OUTCOME_FIELDS = {
    **_RESPONSE_FIELDS,
    "api_latency_ms": pa.float64(),
    "attempts": pa.int32(),
    "waited_s": pa.float64(),
    "call_id": pa.string(),
}


@dataclass(frozen=True)
class RequestPolicy:
    """Batch size and retry settings. Backoff after a failure is linear: `backoff_s * attempt`."""

    size: int = 32
    attempts: int = 3
    backoff_s: float = 1.5
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.size < 1 or self.attempts < 1:
            raise ValueError("a call needs room for one text and at least one attempt")


def with_remote_predictions(
    reviews: DataFrame, service: ScoringService, policy: RequestPolicy = RequestPolicy()
) -> DataFrame:
    """Add the service's prediction for `text`, with the call's latency, attempts and backoff time.

    Only the text column leaves the JVM, and blank texts are not sent. A row gets the fallback
    prediction and an `error` if its text is blank, retries are exhausted or the response omits it.
    """

    def call_service(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (text for batch in batches for text in batch.to_pylist())
        for chunk in _chunk_texts(texts, policy.size):
            yield pa.array(
                _score_chunk(chunk, service, policy), pa.struct(_OUTCOME_FIELDS)
            )

    score_udf = F.arrow_udf(
        call_service, from_arrow_type(pa.struct(_OUTCOME_FIELDS))
    ).asNondeterministic()
    request_text = F.when(~is_blank(F.col("text")), F.make_valid_utf8("text"))
    scored = reviews.withColumn("_outcome", score_udf(request_text))
    columns = {name: F.col("_outcome")[name] for name in _OUTCOME_FIELDS}
    return with_fallback(scored.withColumns(columns).drop("_outcome"))


def _chunk_texts(
    texts: Iterable[str | None], chunk_size: int
) -> Iterator[list[str | None]]:
    """Split a partition into chunks with `chunk_size` non-null texts. The last may have fewer."""
    chunk, non_null_count = [], 0
    for text in texts:
        chunk.append(text)
        non_null_count += text is not None
        if non_null_count == chunk_size:
            yield chunk
            chunk, non_null_count = [], 0
    if chunk:
        yield chunk


def _score_chunk(
    chunk: list[str | None], service: ScoringService, policy: RequestPolicy
) -> list[dict]:
    # Use the index within the chunk as the id, because review ids may be duplicated.
    items = [
        {"id": str(i), "text": text} for i, text in enumerate(chunk) if text is not None
    ]
    outcomes = _call_with_retries(items, service, policy) if items else {}
    blank_outcome = {"error": BLANK_TEXT_ERROR, "attempts": 0, "waited_s": 0.0}
    return [outcomes.get(str(i), blank_outcome) for i in range(len(chunk))]


def _call_with_retries(
    items: list[dict], service: ScoringService, policy: RequestPolicy
) -> dict[str, dict]:
    """Call the service, retrying on failure, and return each item's outcome keyed by id."""
    call_metadata = {"call_id": uuid.uuid4().hex, "waited_s": 0.0}
    for attempt in range(1, policy.attempts + 1):
        call_metadata["attempts"] = attempt
        start_time = time.perf_counter()
        try:
            results = _parse_response(items, service(items))
            call_metadata["api_latency_ms"] = round(
                (time.perf_counter() - start_time) * 1000, 2
            )
            break
        except Exception as error:
            results = [{"error": describe_error(error)}] * len(items)
            call_metadata["waited_s"] += policy.backoff_s * attempt
            policy.sleep(policy.backoff_s * attempt)
    return {item["id"]: result | call_metadata for item, result in zip(items, results)}


def _parse_response(items: list[dict], response: list[dict]) -> list[dict]:
    """Return one typed result per item. A malformed response raises, which fails the attempt."""
    by_id = {str(result["id"]): result for result in response}
    results = pa.array(
        [by_id.get(item["id"], {}) for item in items], pa.struct(_RESPONSE_FIELDS)
    ).to_pylist()
    for result in results:
        missing_error = (
            None
            if result["prediction"]
            else "the answer has no prediction for this text"
        )
        result["error"] = result["error"] or missing_error
    return results
