"""Word vectors by random indexing (Kanerva et al., 2000), trained in one pass over a corpus.

Every word feature has a fixed, sparse, random *index vector*. Its *context vector* is the sum of
the index vectors of its neighbours, over all its occurrences. Integer addition is
order-independent, so the result does not depend on partitioning.

A word has three features: its spelling, hashed into a fixed number of slots; its shape (length and
character classes); and the distance to its previous occurrence in the text. The last two also
generalise to out-of-vocabulary words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from driftmill.llm.ragged import parent_indices
from driftmill.llm.texts import sum_slices, sanitize_text
from driftmill.llm.words import split_words

NUM_FEATURES = 3

_NONZEROS = 4
# A sixth class covers all other ASCII characters. Non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 5)
        for byte in range(128)
    ]
    + [0] * 128
)
_LENGTH_BANDS = (2, 5, 16)
_NUM_WORD_SHAPES = 6**3 * (len(_LENGTH_BANDS) + 1)
# Recency bin edges, in words. A word counts as new unless its distance is below the last edge.
_DISTANCE_BANDS = (2, 4, 16, 64)


def _features(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return slot indices with shape (feature, word), and the word offsets of each text."""
    words = split_words(texts)
    hashes = words.hashes()
    shapes = np.digitize(words.lengths, _LENGTH_BANDS)
    for byte_offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = (
            shapes * 6 + _BYTE_TO_CHAR_CLASS[words.original[words.starts + byte_offset]]
        )

    sorted_keys = np.sort(
        hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    )
    gaps = np.full(len(hashes), _DISTANCE_BANDS[-1])
    gaps[sorted_keys[1:].astype(np.uint32)] = np.minimum(
        np.diff(sorted_keys), _DISTANCE_BANDS[-1]
    )
    positions = np.arange(len(hashes)) - words.offsets[parent_indices(words.offsets)]
    recency = np.digitize(
        np.where(gaps > positions, _DISTANCE_BANDS[-1], gaps), _DISTANCE_BANDS
    )
    spelling = (hashes % np.uint64(slots)).astype(np.int64)
    return (
        np.stack([spelling, slots + shapes, slots + _NUM_WORD_SHAPES + recency]),
        words.offsets,
    )


def _sum_context_vectors(
    docs: pa.RecordBatch, slots: int, index: np.ndarray
) -> np.ndarray:
    features, offsets = _features(docs["text"], slots)
    bigram_starts = np.flatnonzero(np.diff(parent_indices(offsets)) == 0)
    nonzero_dims = np.nonzero(index)[1].reshape(len(index), _NONZEROS).T
    sums = np.zeros(index.size, np.int64)
    for feature in features:
        bigrams = feature[bigram_starts] * len(index) + feature[bigram_starts + 1]
        bigrams, counts = np.unique(bigrams, return_counts=True)
        left, right = np.divmod(bigrams, len(index))
        for slot, neighbour in ((left, right), (right, left)):
            for dim in nonzero_dims[:, neighbour]:
                np.add.at(
                    sums, slot * index.shape[1] + dim, counts * index[neighbour, dim]
                )
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table: per feature slot, the sum of its L2-normalised context and index vectors."""

    table: np.ndarray
    slots: int

    @classmethod
    def learn(cls, docs: DataFrame, dims: int = 32, slots: int = 16384) -> WordVectors:
        """Sum context vectors over a corpus. Model size depends only on ``dims`` and ``slots``."""
        rng = np.random.default_rng(0)
        pattern = np.pad(np.resize([1, -1], _NONZEROS), (0, dims - _NONZEROS))
        total_slots = slots + _NUM_WORD_SHAPES + len(_DISTANCE_BANDS) + 1
        index = rng.permuted(np.tile(pattern.astype(np.int8), (total_slots, 1)), axis=1)
        sum_contexts = partial(_sum_context_vectors, slots=slots, index=index)
        cells = (
            sum_slices(docs.select(sanitize_text()), sum_contexts)
            .where(col("total") != 0)
            .toArrow()
        )
        context = np.zeros(index.shape)
        context.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
        return cls(
            (_l2_normalize(context) + _l2_normalize(index)).astype(np.float32), slots
        )

    @property
    def width(self) -> int:
        """The dimension of a pooled vector."""
        return NUM_FEATURES * self.table.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each feature's vectors over each text. Texts without words get zeros."""
        features, offsets = _features(texts, self.slots)
        pooled = np.zeros((len(texts), self.width))
        for i in np.flatnonzero(np.diff(offsets)):
            slot_ids = features[:, offsets[i] : offsets[i + 1]].T
            for start in range(0, len(slot_ids), 4096):
                pooled[i] += (
                    self.table.take(slot_ids[start : start + 4096], 0)
                    .sum(axis=0)
                    .ravel()
                )
        return pooled / np.maximum(np.diff(offsets), 1)[:, None]
