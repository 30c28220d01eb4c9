"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Classes are learned by exchange clustering. Frequent words are clustered individually. Rare words
have too little context for that, so they are bucketed by suffix, which also assigns a class to
out-of-vocabulary words. A clustering *unit* is either a frequent word or a suffix bucket.

Emission probabilities use the exact corpus count of every word, however rare. Those counts grow
with the corpus and stay distributed, as do the bigrams. Only per-unit tables are collected and
broadcast: a hash and a class for each frequent word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from driftmill.llm.corpus_counts import CHUNK_BYTES, map_with_corpus_counts
from driftmill.llm.exchange import exchange_classes
from driftmill.llm.ragged import segment_sums
from driftmill.llm.texts import Columns, map_slices, sanitize_text
from driftmill.llm.words import mix64, pack_short_spans, split_words
from driftmill.session import materialize

# Hash and unit id of the end-of-text token. Suffix buckets take the next unit ids.
_END_TOKEN_ID = 0
_ENDING_BYTES, _ENDING_GROUPS = 3, 2047
_FIRST_WORD_ID = 1 + _ENDING_GROUPS
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, perplexity double"""


class _Tokens(NamedTuple):
    keys: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray
    uncounted: np.ndarray

    def units(self, free_words: pd.Index) -> np.ndarray:
        vocab_idx = free_words.get_indexer(self.keys.view(np.int64))
        return np.where(vocab_idx < 0, self.endings, vocab_idx + _FIRST_WORD_ID)


def _tokens(docs: pa.Table | pa.RecordBatch) -> _Tokens:
    words = split_words(docs["text"])
    suffix_lens = np.minimum(words.lengths, _ENDING_BYTES)
    suffix_hashes = mix64(
        pack_short_spans(
            words.data, words.starts + words.lengths - suffix_lens, suffix_lens
        )
    )
    buckets = 1 + (suffix_hashes % _ENDING_GROUPS).astype(np.int32)
    keys, buckets = (
        np.insert(x, words.offsets[1:], _END_TOKEN_ID)
        for x in (words.hashes(), buckets)
    )
    offsets = words.offsets + np.arange(len(words.offsets))
    is_held_out = np.repeat(np.asarray(docs["held_out"]), np.diff(offsets))
    return _Tokens(keys, buckets, offsets, keys[is_held_out])


def _count_words(docs: pa.RecordBatch) -> Columns:
    tokens = _tokens(docs)
    codes, unique_hashes = pd.factorize(tokens.keys.view(np.int64))
    suffix_buckets = np.empty(len(unique_hashes), np.int32)
    suffix_buckets[codes] = tokens.endings
    return unique_hashes, suffix_buckets, np.bincount(codes)


def _count_bigrams(docs: pa.RecordBatch, free_words: Broadcast[pd.Index]) -> Columns:
    units = _tokens(docs).units(free_words.value)
    n_units = _FIRST_WORD_ID + len(free_words.value)
    pairs, counts = np.unique(np.roll(units, 1) * n_units + units, return_counts=True)
    return *np.divmod(pairs, n_units), counts


@dataclass(frozen=True)
class _ClassBigramModel:
    free_words: Broadcast[pd.Index]
    classes: Broadcast[np.ndarray]
    # log10(P(next class | previous class) / smoothed token count of the next class).
    steps: np.ndarray
    tokens: int
    distinct: int

    def score(self, docs: pa.Table, tokens: _Tokens, counts: np.ndarray) -> Columns:
        classes = self.classes.value[tokens.units(self.free_words.value)]
        lengths = np.diff(tokens.offsets)
        n_known = segment_sums((counts > 0).astype(np.int64), tokens.offsets)
        log_count_sums = segment_sums(np.log10(counts + 1.0), tokens.offsets)
        base_score = log_count_sums - lengths * np.log10(
            self.tokens + self.distinct + 1.0
        )
        score = log_count_sums + segment_sums(
            self.steps[np.roll(classes, 1), classes], tokens.offsets
        )
        train_tokens = np.full(docs.num_rows, self.tokens)
        perplexity = 10 ** (-score / lengths)
        return (
            docs["doc_id"],
            docs["held_out"],
            lengths,
            n_known,
            train_tokens,
            base_score,
            score,
            perplexity,
        )


def _estimate_transitions(bigrams: np.ndarray, is_used: np.ndarray) -> np.ndarray:
    """Estimate class transitions by Witten-Bell interpolation of bigrams with add-one unigrams."""
    unigrams = bigrams.sum(axis=0) + is_used
    n_successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
    smoothed = bigrams + n_successors * unigrams / unigrams.sum()
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _train(
    docs: DataFrame, classes: int, min_count: int, sweeps: int
) -> _ClassBigramModel:
    word_counts = map_slices(
        docs, _count_words, "word long, ending int, count long", CHUNK_BYTES
    )
    word_counts = materialize(
        word_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    frequent_words = word_counts.where(
        (col("ending") != _END_TOKEN_ID) & (col("count") >= min_count)
    )
    vocab = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    hashes, suffix_buckets, counts = (column.to_numpy() for column in vocab.columns)

    n_tokens, n_distinct = np.zeros((2, _FIRST_WORD_ID + len(vocab)), np.int64)
    for bucket, *totals in (
        word_counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        n_tokens[bucket], n_distinct[bucket] = totals
    n_tokens[_FIRST_WORD_ID:], n_distinct[_FIRST_WORD_ID:] = counts, 1
    np.subtract.at(n_tokens, suffix_buckets, counts)
    np.subtract.at(n_distinct, suffix_buckets, 1)

    broadcast = docs.sparkSession.sparkContext.broadcast
    index = broadcast(pd.Index(hashes, np.int64))
    count_bigrams = partial(_count_bigrams, free_words=index)
    bigrams = map_slices(
        docs, count_bigrams, "first int, second int, count long", CHUNK_BYTES
    )
    assignments, class_bigrams = exchange_classes(bigrams, n_tokens, classes, sweeps)

    # Apply add-one smoothing, reserving one unseen word in each class that has suffix buckets.
    class_counts = np.bincount(assignments, n_tokens + n_distinct, classes)
    class_counts[np.unique(assignments[1:_FIRST_WORD_ID])] += 1
    class_counts[_END_TOKEN_ID] = n_tokens[_END_TOKEN_ID] + 1
    transitions = _estimate_transitions(class_bigrams, class_counts > 0) / np.maximum(
        class_counts, 1
    )
    transitions = np.log10(
        transitions, out=np.zeros_like(transitions), where=transitions > 0
    )
    return _ClassBigramModel(
        index,
        broadcast(assignments),
        transitions,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def score_with_word_classes(
    docs: DataFrame,
    held_out: Column | None = None,
    classes: int = 64,
    min_count: int = 20,
    sweeps: int = 3,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Words that occur at least ``min_count`` times in training are clustered individually.

    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training) and ``train_tokens`` (training set size). ``score`` is the text's log10 probability,
    ``perplexity`` its per-token perplexity, and ``base_score`` its log10 probability under an
    add-one unigram model.

    A null or empty text has only the end-of-text token. Duplicate rows are each counted. Scores are
    finite even with an empty training set. ``chunk_bytes`` bounds memory use per task.
    """
    if classes < 2:
        raise ValueError(
            "there must be a class for the end of a text and one for words"
        )
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    input_df = docs.select(sanitize_text(), is_held_out.alias("held_out"), "doc_id")
    train_df = input_df.where("NOT held_out").drop("doc_id")
    model = _train(train_df, classes, min_count, sweeps)
    return map_with_corpus_counts(
        input_df, _tokens, model.score, _SCORE_SCHEMA, chunk_bytes=chunk_bytes
    )
