"""Scoring services: models invoked through batch requests rather than loaded by the caller."""

import json
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starsift.functions.labels import CLASSES
from starsift.functions.text import clean_one_for_model
from starsift.models.base import BatchModel, Predict

ScoringService = Callable[[list[dict]], list[dict]]
"""Takes items (`id`, `text`) and returns results in any order, or raises an exception.

Each result contains the item's `id`, `prediction`, `class_id` and `confidence`, and optionally
`cleaned_text` or `error`.
"""


@dataclass(frozen=True)
class HttpService:
    """An HTTP client that POSTs `{"items": [...]}` and expects `{"predictions": [...]}`."""

    url: str
    timeout_s: float = 30.0

    def __call__(self, items: list[dict]) -> list[dict]:
        body = json.dumps({"items": items}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
            return json.load(response)["predictions"]


@dataclass
class InProcessService:
    """A service that runs a model in-process, for testing clients without a network."""

    model: BatchModel

    @cached_property
    def _predict(self) -> Predict:
        return self.model.load()

    def __call__(self, items: list[dict]) -> list[dict]:
        texts = [clean_one_for_model(item["text"]) for item in items]
        logits = self._predict(pa.array(texts, pa.string()))
        confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        results = zip(
            items, texts, logits.argmax(axis=1).tolist(), confidences.tolist()
        )
        return [
            {
                "id": item["id"],
                "cleaned_text": text,
                "prediction": CLASSES[class_id],
                "class_id": class_id,
                "confidence": confidence,
            }
            for item, text, class_id, confidence in results
        ]
