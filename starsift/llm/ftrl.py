"""Sparse multinomial logistic regression, calibrated with temperature scaling.

Training uses FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(KDD 2013). Calibration follows Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


class Example(NamedTuple):
    """A training example: a sparse feature vector and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with elastic-net regularisation and per-coordinate learning rates.

    `alpha` and `beta` control the learning rates. `l1` keeps a weight at exactly zero until its
    accumulated gradient exceeds `l1` in magnitude, and `l2` shrinks the non-zero weights.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train the model and return a weight matrix of shape `(n_features, n_classes)`."""
        linear_terms = np.zeros((n_features, n_classes), np.float32)
        gradient_norms = np.zeros_like(linear_terms)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z = linear_terms.take(features, 0)
                norms = gradient_norms.take(features, 0)
                weights = self._leader(z, norms)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                new_norms = np.sqrt(norms**2 + gradient**2)
                linear_terms[features] = (
                    z + gradient - (new_norms - norms) / self.alpha * weights
                )
                gradient_norms[features] = new_norms
        return self._leader(linear_terms, gradient_norms)

    def _leader(self, linear_terms: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the linearised past losses plus regularisation."""
        soft_thresholded = linear_terms - np.clip(linear_terms, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + norms) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: Sequence[np.ndarray], labels: Sequence[int]) -> float:
    """Return the temperature that minimises log loss on held-out labels, or 1 if there are none."""
    if not labels:
        return 1.0
    logits, rows = np.array(logits, np.float64), np.arange(len(labels))

    def log_loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[rows, labels] + 1e-300).mean()

    return float(min(_TEMPERATURES, key=log_loss))
