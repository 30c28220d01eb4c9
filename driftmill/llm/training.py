"""Shared training utilities for the text classifiers: bounded sampling and gradient descent."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from driftmill.llm.texts import sanitize_text
from driftmill.session import materialize

Weights = dict[str, np.ndarray]


class LabelledSample(NamedTuple):
    """Distinct rows of ``text``, ``label`` and a hash ``key``, with class sizes before sampling."""

    rows: DataFrame
    class_sizes: np.ndarray

    @property
    def prior(self) -> float:
        """The positive class prior, smoothed so that it is 0.5 when there are no labels."""
        return float((self.class_sizes[1] + 0.5) / (self.class_sizes.sum() + 1))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> LabelledSample:
    """Sample up to ``per_class`` documents per class, deterministically by a hash of ``doc_id``.

    Labels other than 0 and 1 and labels without a matching document are ignored. Conflicting labels
    for an id resolve to 1, and multiple texts resolve to the one that sorts first.
    """
    doc_labels = labels.where(col(label_col).cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(col(label_col).cast("int")).alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sizes = dict(doc_labels.groupBy("label").count().collect())
    negatives, positives = (
        doc_labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", sanitize_text())
        .join(broadcast(negatives.unionByName(positives)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sample_df = materialize(
        texts.select("text", "label", xxhash64("text").alias("key")).distinct()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return LabelledSample(
        sample_df.coalesce(parallelism), np.array([sizes.get(0, 0), sizes.get(1, 0)])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *x.shape), x.dtype) for name, x in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] *= 1 - self._rate * self._decay
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
