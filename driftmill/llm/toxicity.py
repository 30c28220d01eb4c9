"""A toxicity classifier that runs a recurrent network over overlapping windows of a text.

A text's score is the maximum over its windows, so a single insult is not diluted in a long text.
The input for each word has a word-level and a character-level part. The latter comes from its
*grams*: its byte 5-grams and its candidate stems (prefixes). Each part is a learnt embedding plus a
scalar *evidence* feature: the log ratio of toxic to clean training frequency for the word, or the
maximum such ratio over its grams.

Labels are per document (multiple-instance learning), so training alternates between two phases: the
executors find the highest-scoring window of every sampled text, then the network is fitted to those
windows. They are the only text collected to the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from driftmill.llm import ragged
from driftmill.llm.recurrent import AttentionGru
from driftmill.llm.texts import Columns, map_slices, text_score
from driftmill.llm.training import Adam, LabelledSample, sample_labelled_docs, sigmoid
from driftmill.llm.words import hash_spans, mix64, pack_short_spans, split_words
from driftmill.session import materialize

WINDOW, STRIDE = 32, 24

# Words longer than _WORD_BYTES are split into several tokens, which bounds the size of a window.
_WORD_BYTES, _GRAM_BYTES = 32, 5
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_GRAM_SLOTS = 1 << 20
_GRAM_VECTORS = 1 << 15
_EMBEDDING = 8
_SEPARATOR_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Additive smoothing for evidence: treat every feature as also occurring in this many average texts.
_PRIOR_TEXTS = 4
_TRAINING_SLICE_BYTES = 512 << 10
_BATCH_PER_CLASS, _WINDOWS_AT_ONCE = 48, 512
# Regularisation against overfitting: the assumed rate of spurious toxic labels, the standard
# deviation of the training input noise, and the fraction of windows whose embeddings are dropped.
_LABEL_NOISE = 0.1
_INPUT_NOISE = 0.3
_DROPOUT = 0.5
_FEATURE_COUNTS_SCHEMA = "is_word boolean, feature long, clean long, toxic long"
_MOST_TOXIC_SCHEMA = "label int, key long, words array<binary>, evidence binary"


class _EncodedTexts(NamedTuple):
    """Dictionary-encoded texts, with the hash and grams of each dictionary word."""

    tokens: np.ndarray
    offsets: np.ndarray
    words: pa.Array
    hashes: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray


def _tokenize(texts: pa.Array) -> pa.ListArray:
    words = split_words(pc.utf8_lower(texts), _SEPARATOR_BYTES)
    data = np.frombuffer(
        words.data.tobytes().translate(None, _SEPARATOR_BYTES), np.uint8
    )
    token_counts = -(-words.lengths // _WORD_BYTES)
    starts = np.repeat(ragged.lengths_to_offsets(words.lengths)[:-1], token_counts)
    offsets = np.append(
        starts + _WORD_BYTES * ragged.concat_ranges(0, token_counts), len(data)
    )
    return ragged.to_lists(
        ragged.to_bytes(data, offsets),
        ragged.lengths_to_offsets(token_counts)[words.offsets],
    )


def _encode_words(word_lists: pa.ListArray) -> _EncodedTexts:
    encoded = pc.dictionary_encode(word_lists.flatten())
    data, byte_offsets = ragged.from_bytes(
        pc.binary_join_element_wise(b"", encoded.dictionary, b"", b" ")
    )
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    widths = np.minimum(lengths, _GRAM_BYTES)
    ngram_counts = lengths - widths + 1
    # A stem excludes the two padding spaces and at least the last byte of the word.
    stem_counts = np.maximum(
        np.minimum(lengths - 3, _LONGEST_STEM) - _SHORTEST_STEM + 1, 0
    )
    gram_offsets = ragged.lengths_to_offsets(ngram_counts + stem_counts)
    grams = np.empty(gram_offsets[-1], np.uint64)
    grams[ragged.concat_ranges(gram_offsets[:-1], ngram_counts)] = pack_short_spans(
        data,
        ragged.concat_ranges(starts, ngram_counts),
        np.repeat(widths, ngram_counts),
    )
    grams[ragged.concat_ranges(gram_offsets[:-1] + ngram_counts, stem_counts)] = (
        ~pack_short_spans(
            data,
            np.repeat(starts + 1, stem_counts),
            ragged.concat_ranges(_SHORTEST_STEM, stem_counts),
        )
    )
    return _EncodedTexts(
        encoded.indices.to_numpy(),
        ragged.lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        encoded.dictionary,
        hash_spans(data, starts, lengths).view(np.int64),
        mix64(grams).view(np.int64) & (_GRAM_SLOTS - 1),
        gram_offsets,
    )


def _encode_per_text(texts: pa.Array) -> tuple[_EncodedTexts, np.ndarray]:
    """Return an encoding with one entry per (text, word) pair, and each entry's text index."""
    encoded = _encode_words(_tokenize(texts))
    tokens, pair_keys = pd.factorize(
        ragged.parent_indices(encoded.offsets) << 32 | encoded.tokens
    )
    text_ids, word_ids = np.divmod(pair_keys, 1 << 32)
    counts = np.diff(encoded.gram_offsets)[word_ids]
    grams = encoded.grams[ragged.concat_ranges(encoded.gram_offsets[word_ids], counts)]
    word_fields = (
        encoded.words.take(word_ids),
        encoded.hashes[word_ids],
        grams,
        ragged.lengths_to_offsets(counts),
    )
    return _EncodedTexts(tokens, encoded.offsets, *word_fields), text_ids


def overlapping_windows(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows as rows padded with -1, and the window offsets of each text.

    The last window is aligned to the end of its text. A text without tokens has no windows.
    """
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - WINDOW, 0)
    counts = -(-last_starts // STRIDE) + (lengths > 0)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_ids] + np.minimum(
        STRIDE * ragged.concat_ranges(0, counts), last_starts[text_ids]
    )
    positions = starts[:, None] + np.arange(WINDOW)
    windows = np.where(
        positions < offsets[text_ids + 1, None], tokens.take(positions, mode="clip"), -1
    )
    return windows, ragged.lengths_to_offsets(counts)


def _count_features(rows: pa.RecordBatch) -> Columns:
    """Count each word and gram in clean and toxic texts, deduplicating words within a text."""

    def count_by_label(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        codes, uniques = pd.factorize(features)
        counts = np.bincount(2 * codes + labels, minlength=2 * len(uniques))
        return np.stack([uniques, counts[::2], counts[1::2]])

    encoded, text_ids = _encode_per_text(rows["text"])
    labels = rows["label"].to_numpy()[text_ids]
    words = count_by_label(encoded.hashes, labels)
    grams = count_by_label(
        encoded.grams, np.repeat(labels, np.diff(encoded.gram_offsets))
    )
    return np.repeat([True, False], [words.shape[1], grams.shape[1]]), *np.hstack(
        [words, grams]
    )


def _build_inputs(evidence: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
    """Build the input vector of each word, with a trailing row of zeros for padding."""
    return np.pad(np.hstack([evidence, embeddings]), ((0, 1), (0, 0)))


class ToxicityClassifier:
    """Predicts the probability that a text is toxic."""

    def __init__(
        self, word_counts: pa.Table, gram_counts: pa.Table, hidden: int
    ) -> None:
        def to_count_matrix(table: pa.Table) -> np.ndarray:
            return np.column_stack([table["clean"], table["toxic"]]).astype(np.float32)

        # The last row of each word table is reserved for out-of-vocabulary words.
        self._words = pd.Index(word_counts["feature"].to_numpy())
        self._word_counts = np.pad(to_count_matrix(word_counts), ((0, 1), (0, 0)))
        self._gram_counts = np.zeros((_GRAM_SLOTS, 2), np.float32)
        self._gram_counts[gram_counts["feature"].to_numpy()] = to_count_matrix(
            gram_counts
        )
        totals = self._gram_counts.sum(axis=0, dtype=np.float64) + 1
        self._prior_counts = (_PRIOR_TEXTS * totals / totals.sum()).astype(np.float32)
        self._word_vectors = np.zeros((len(self._word_counts), _EMBEDDING), np.float32)
        self._gram_vectors = np.zeros((_GRAM_VECTORS, _EMBEDDING), np.float32)
        self._random = np.random.default_rng(0)
        self._network = AttentionGru(2 + 2 * _EMBEDDING, hidden, 2, self._random)

    def fit(self, sample: LabelledSample, searches: int, steps: int) -> None:
        """Alternate between finding each text's top-scoring window and training on the results."""
        output_bias = self._network.weights["offset"]
        if not sample.class_sizes.all():
            output_bias[:] = 1e4 if sample.class_sizes[1] else -1e4
            return
        optimiser = Adam(self._network.weights, rate=0.01)
        # Every window of a clean text is clean, so negatives from earlier searches can be reused.
        hard_negatives = []
        for _ in range(searches):
            top_windows = map_slices(
                sample.rows,
                self._worst_windows,
                _MOST_TOXIC_SCHEMA,
                _TRAINING_SLICE_BYTES,
            )
            top_windows = top_windows.toArrow().sort_by("key")
            clean, toxic = (
                top_windows.filter(pc.equal(top_windows["label"], label))
                for label in (0, 1)
            )
            hard_negatives.append(clean)
            for step in range(steps if len(clean) and len(toxic) else 0):
                self._learn(
                    hard_negatives[step % len(hard_negatives)], toxic, optimiser
                )
        # Correct for the class prior: the batches were balanced, but the corpus is not.
        output_bias += math.log(sample.prior / (1 - sample.prior))

    def _counts(self, encoded: _EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        vocab_ids = self._words.get_indexer(encoded.hashes)
        return self._word_counts.take(vocab_ids, 0), self._gram_counts.take(
            encoded.grams, 0
        )

    def _evidence(
        self, encoded: _EncodedTexts, word_counts: np.ndarray, gram_counts: np.ndarray
    ) -> np.ndarray:
        """Return each dictionary word's log count ratio and the maximum over its grams."""

        def log_ratio(counts: np.ndarray) -> np.ndarray:
            ratios = 1 + np.maximum(counts, 0) / self._prior_counts
            return np.log(ratios[:, 1] / ratios[:, 0])

        gram_evidence = np.maximum.reduceat(
            log_ratio(gram_counts), encoded.gram_offsets[:-1]
        )
        return np.column_stack([log_ratio(word_counts), gram_evidence])

    def _embeddings(self, encoded: _EncodedTexts) -> np.ndarray:
        """Concatenate each dictionary word's embedding with the mean embedding of its grams."""
        vectors = self._gram_vectors.take(encoded.grams & (_GRAM_VECTORS - 1), 0)
        means = np.add.reduceat(vectors, encoded.gram_offsets[:-1])
        means /= np.diff(encoded.gram_offsets)[:, None]
        vocab_ids = self._words.get_indexer(encoded.hashes)
        return np.hstack([self._word_vectors.take(vocab_ids, 0), means])

    def _logits(
        self, encoded: _EncodedTexts, evidence: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        inputs = _build_inputs(evidence, self._embeddings(encoded))
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            tokens = windows[batch].T
            logits[batch] = self._network.logits(
                inputs.take(tokens, 0).mT.copy(), tokens >= 0
            )
        return logits

    def _worst_windows(self, rows: pa.RecordBatch) -> Columns:
        """Find each text's top-scoring window, using leave-one-out counts to avoid leakage."""
        encoded, text_ids = _encode_per_text(rows["text"])
        labels, (word_counts, gram_counts) = rows["label"].to_numpy(), self._counts(
            encoded
        )
        word_counts[np.arange(len(word_counts)), labels[text_ids]] -= 1
        text_ids = np.repeat(text_ids, np.diff(encoded.gram_offsets))
        pair_ids = pd.factorize(text_ids << 32 | encoded.grams)[0]
        gram_counts[np.arange(len(gram_counts)), labels[text_ids]] -= np.bincount(
            pair_ids
        )[pair_ids]
        evidence = self._evidence(encoded, word_counts, gram_counts)

        windows, offsets = overlapping_windows(encoded.tokens, encoded.offsets)
        order = np.lexsort(
            (-self._logits(encoded, evidence, windows), ragged.parent_indices(offsets))
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        top_windows = windows[order[offsets[non_empty]]]
        tokens = top_windows[top_windows >= 0]
        token_offsets = ragged.lengths_to_offsets((top_windows >= 0).sum(axis=1))
        return (
            rows["label"].take(non_empty),
            rows["key"].take(non_empty),
            ragged.to_lists(encoded.words.take(tokens), token_offsets),
            ragged.to_bytes(evidence[tokens], 2 * token_offsets),
        )

    def _learn(self, clean: pa.Table, toxic: pa.Table, optimiser: Adam) -> None:
        """Run one training step on a class-balanced batch, updating embeddings with plain SGD."""
        samples = [
            x.take(self._random.choice(len(x), _BATCH_PER_CLASS))
            for x in (clean, toxic)
        ]
        batch = pa.concat_tables(samples)
        encoded = _encode_words(ragged.whole(batch["words"]))
        labels = batch["label"].to_numpy()
        evidence = ragged.from_bytes(batch["evidence"], np.float32)[0].reshape(-1, 2)
        positions = overlapping_windows(np.arange(len(evidence)), encoded.offsets)[0].T
        inputs = _build_inputs(evidence, self._embeddings(encoded)[encoded.tokens])[
            positions
        ]
        inputs += _INPUT_NOISE * self._random.standard_normal(inputs.shape, np.float32)
        keep_embeddings = self._random.random(len(labels)) >= _DROPOUT
        inputs[:, ~keep_embeddings, 2:] = 0
        gradients, d_inputs = self._network.gradients(
            inputs.mT.copy(), positions >= 0, labels, _LABEL_NOISE
        )
        optimiser.step(gradients)

        d_embeddings = np.zeros((len(encoded.hashes), 2 * _EMBEDDING), np.float32)
        mask = (positions >= 0) & keep_embeddings
        np.add.at(d_embeddings, encoded.tokens[positions[mask]], d_inputs.mT[mask, 2:])
        d_words, d_gram_means = np.hsplit(d_embeddings, 2)
        vocab_ids = self._words.get_indexer(encoded.hashes)
        counts = np.diff(encoded.gram_offsets)
        self._word_vectors[vocab_ids[vocab_ids >= 0]] -= d_words[vocab_ids >= 0]
        d_grams = np.repeat(
            d_gram_means / counts[:, None].astype(np.float32), counts, axis=0
        )
        np.subtract.at(self._gram_vectors, encoded.grams & (_GRAM_VECTORS - 1), d_grams)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability of each non-null text, or 0 if it has no words."""
        encoded = _encode_words(_tokenize(texts))
        windows, offsets = overlapping_windows(encoded.tokens, encoded.offsets)
        logits = self._logits(
            encoded, self._evidence(encoded, *self._counts(encoded)), windows
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, ragged.parent_indices(offsets), logits)
        return sigmoid(max_logits)

    def score(self, text_col: str = "text") -> Column:
        """Return a toxicity probability column, scoring each row independently on its full text.

        A text that is null or has no letters or digits scores 0.
        """
        return text_score(self.probabilities, text_col)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_per_class: int = 8000,
    vocabulary: int = 50_000,
    hidden: int = 8,
    searches: int = 3,
    steps: int = 100,
) -> ToxicityClassifier:
    """Train a classifier for ``labels.toxic`` on up to ``labelled_per_class`` documents per class.

    The ``vocabulary`` words with the highest toxic document frequency get word-level features; all
    words get character-level features. Every score is 0 if there are no toxic examples, and 1 if
    there are only toxic examples.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", labelled_per_class)
    counts = map_slices(
        sample.rows, _count_features, _FEATURE_COUNTS_SCHEMA, _TRAINING_SLICE_BYTES
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("clean", "toxic"))
    counts = materialize(counts.groupBy("is_word", "feature").agg(*agg_exprs))
    word_counts = counts.where("is_word").orderBy(
        desc("toxic"), desc("clean"), "feature"
    )
    gram_counts = counts.where("NOT is_word").toArrow()
    model = ToxicityClassifier(
        word_counts.limit(vocabulary).toArrow(), gram_counts, hidden
    )
    model.fit(sample, searches, steps)
    return model
