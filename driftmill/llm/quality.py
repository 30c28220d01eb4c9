"""Quality classifier: a temperature-scaled two-layer network over pooled random-indexing vectors.

Word vectors are learned from the whole corpus. Executors pool them for a bounded sample of labelled
texts, and only those small vectors are collected to fit the network. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from driftmill.llm.ragged import from_bytes, to_bytes
from driftmill.llm.random_indexing import WordVectors
from driftmill.llm.texts import Columns, map_slices, text_score
from driftmill.llm.training import Adam, Weights, sample_labelled_docs, sigmoid

_BATCH_SIZE = 256
# Every Nth example of each class is held out from training for temperature calibration.
_CALIBRATION_STEP = 5


def _forward_pass(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["first"] + weights["first_bias"], 0)
    return hidden, hidden @ weights["second"] + weights["second_bias"]


def _fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    hidden: int,
    steps: int,
) -> Weights:
    """Minimise log loss over mini-batches drawn in proportion to ``sample_weights``."""
    rng = np.random.default_rng(0)
    mean = inputs.mean(axis=0)
    scale = max(float((inputs - mean).std()), 1e-6)
    weights = {
        "first": rng.normal(0, 0.1 / inputs.shape[1] ** 0.5, (inputs.shape[1], hidden)),
        "first_bias": np.zeros(hidden),
        "second": rng.normal(0, 1 / hidden**0.5, hidden),
        "second_bias": np.zeros(1),
    }
    optimiser = Adam(weights, rate=0.003, decay=0.3)
    for batch in rng.choice(
        len(labels), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
    ):
        batch_inputs = (inputs[batch] - mean) / scale
        activations, logits = _forward_pass(weights, batch_inputs)
        d_logits = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        d_hidden = np.outer(d_logits, weights["second"]) * (activations > 0)
        gradients = (
            batch_inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ activations,
            d_logits.sum(keepdims=True),
        )
        optimiser.step(dict(zip(weights, gradients)))
    weights["first"] /= scale
    weights["first_bias"] -= mean @ weights["first"]
    return weights


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Return the temperature that minimises weighted log loss, or 1 if either class is missing.

    Targets are Laplace-smoothed so that a perfectly classified sample does not drive the
    temperature to zero.
    """
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        return 1.0
    targets = np.where(labels == 1, 1 - 1 / (counts[1] + 2), 1 / (counts[0] + 2))

    def loss(temperature: float) -> float:
        return sample_weights @ (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 32, 32, 401), key=loss))


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text is high quality, or ``prior`` if ``weights`` is None."""

    vectors: WordVectors
    weights: Weights | None
    temperature: float
    prior: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each non-null text."""
        if self.weights is None:
            return np.full(len(texts), self.prior)
        pooled = self.vectors.pool(texts)
        return sigmoid(
            _forward_pass(self.weights, pooled)[1] / self.temperature
        ) * pooled.any(axis=1)

    def score(self, text: str = "text") -> Column:
        """Return a probability column, scoring each row independently on its full text.

        A trained network returns 0 for a text that is null or has no words.
        """
        return text_score(self.probabilities, text)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    labelled_per_class: int = 10_000,
    hidden: int = 32,
    steps: int = 1000,
) -> QualityClassifier:
    """Learn word vectors from all ``docs`` and train the network on ``labels.quality``.

    At most ``labelled_per_class`` documents are sampled per class, and weighted to restore the
    class proportions. If either class is missing, every text gets the smoothed prior of label 1.
    """
    vectors = WordVectors.learn(docs)
    sample = sample_labelled_docs(docs, labels, "quality", labelled_per_class)

    def pool_batch(batch: pa.RecordBatch) -> Columns:
        offsets = np.arange(batch.num_rows + 1) * vectors.width
        return (
            batch["label"],
            batch["key"],
            to_bytes(vectors.pool(batch["text"]), offsets),
        )

    if not sample.class_sizes.all():
        return QualityClassifier(vectors, None, 1.0, sample.prior)
    pooled = map_slices(
        sample.rows, pool_batch, "label int, key long, vector binary"
    ).toArrow()
    pooled = pooled.sort_by([("label", "ascending"), ("key", "ascending")])
    targets = pooled["label"].to_numpy()
    inputs = from_bytes(pooled["vector"], np.float64)[0].reshape(len(targets), -1)
    sample_weights = (sample.class_sizes / np.bincount(targets))[targets]
    rank_in_class = np.arange(1, len(targets) + 1) - np.searchsorted(targets, targets)
    is_held_out = rank_in_class % _CALIBRATION_STEP == 0

    weights = _fit_network(
        inputs[~is_held_out],
        targets[~is_held_out],
        sample_weights[~is_held_out],
        hidden,
        steps,
    )
    _, logits = _forward_pass(weights, inputs[is_held_out])
    temperature = fit_temperature(
        logits, targets[is_held_out], sample_weights[is_held_out]
    )
    return QualityClassifier(vectors, weights, temperature, sample.prior)
