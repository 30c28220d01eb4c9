"""Exchange clustering and class-based scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from driftmill.llm.exchange import (
    BigramShard,
    exchange_classes,
    log_likelihood,
    reassign_words,
)
from driftmill.llm.language_model import score_with_word_classes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, split_ascii_words
from tests.support import make_df, collect_tuples

WORD_CLASSES = ("article", "noun", "verb")


def sentence(seed):
    rng = random.Random(seed)
    return [f"{word_class}{rng.randrange(12)}" for word_class in WORD_CLASSES * 10]


def class_bigrams(word_bigrams, classes, count):
    membership = np.eye(count)[classes]
    return membership.T @ word_bigrams @ membership


def test_word_reassignment_matches_brute_force():
    rng = np.random.default_rng(0)
    text = np.repeat(rng.integers(12, size=300), rng.integers(1, 3, 300))
    bigrams = np.zeros((12, 12), np.int64)
    np.add.at(bigrams, (np.roll(text, 1), text), 1)
    classes = np.append(0, rng.integers(1, 4, 11))
    for word in range(1, 12):
        counts = np.column_stack([bigrams[word], bigrams[:, word]]).ravel()
        shard = BigramShard(np.full(24, word), np.arange(24), counts)
        reassigned = reassign_words(shard, classes, class_bigrams(bigrams, classes, 4))
        options = [
            np.where(np.arange(12) == word, target, classes) for target in (1, 2, 3)
        ]
        best = max(
            log_likelihood(class_bigrams(bigrams, option, 4)) for option in options
        )
        assert log_likelihood(class_bigrams(bigrams, reassigned, 4)) == pytest.approx(
            best
        )


def test_clustering_recovers_true_word_classes(spark):
    tags = np.tile(np.arange(4), 3000)
    text = np.where(
        tags, 12 * tags - np.random.default_rng(0).integers(12, size=len(tags)), 0
    )
    counts = Counter(zip(np.roll(text, 1), text))
    rows = [(*pair, count) for pair, count in counts.items()]
    bigrams = make_df(spark, "first int, second int, count long", rows)
    classes, totals = exchange_classes(bigrams, np.bincount(text), 8, sweeps=3)
    word_tags = (np.arange(37) + 11) // 12
    assert all(
        len(set(word_tags[classes == class_id])) == 1 for class_id in set(classes)
    )
    assert totals.sum() == len(text)


def test_held_out_sentences_outscore_unigram_baseline_and_reordered_text(spark):
    texts = [
        *map(sentence, range(220)),
        *(sorted(sentence(seed)) for seed in range(200, 220)),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    scored = score_with_word_classes(docs, col("doc_id") >= 200, classes=6).toPandas()
    scored = scored.sort_values("doc_id")
    fluent, reordered = scored[200:220], scored[220:]
    assert (fluent["score"] > 0.8 * fluent["base_score"]).all()
    assert fluent["perplexity"].max() < 15 < 100 < reordered["perplexity"].min()


def test_frequent_words_are_clustered_individually_in_large_vocabulary(spark):
    # Synthetic words that share a suffix; each always follows the same one of two articles.
    pairs = [f"{('a', 'the')[n % 2]} word{n}-ing" for n in range(5000)]
    swapped = [f"{('the', 'a')[n % 2]} word{n}-ing" for n in range(4500, 5000)]
    texts = [pairs[4500:], swapped, pairs[:4500], *[pairs] * 20]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    scored = score_with_word_classes(docs, col("doc_id") < 2, classes=8, sweeps=1)
    (_, fluent_ppl), (_, swapped_ppl) = collect_tuples(
        scored.where("held_out"), "doc_id", "perplexity"
    )
    assert 10 * fluent_ppl < swapped_ppl


def test_counts_are_exact_regardless_of_partitioning(spark, at_scale):
    rows = [*EDGE_CASE_ROWS, *((n, " ".join(sentence(n % 20))) for n in range(60))]
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    tokenized_docs = [[*split_ascii_words(text), None] for _, text in rows]
    counts = Counter(
        x
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for x in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out_mask):
        base_score = math.fsum(
            math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(x in counts for x in tokens),
                total,
                base_score,
            )
        )

    docs = documents(spark, rows)
    held_out = col("doc_id") % 3 == 0
    actual = collect_tuples(
        score_with_word_classes(docs, held_out, sweeps=1, chunk_bytes=5000)
    )
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(
            expected_row[5], rel=1e-9
        )
        assert -math.inf < row[6] < 0
    assert (
        collect_tuples(score_with_word_classes(docs.coalesce(1), held_out, sweeps=1))
        == actual
    )


def test_scoring_reuses_shuffle_exchange(spark):
    scored = score_with_word_classes(documents(spark, [(1, "a b"), (2, "b")]), sweeps=0)
    scored.collect()
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "never seen")]], ids=["no rows", "all aside"]
)
def test_handles_empty_training_set(spark, rows):
    scored = score_with_word_classes(
        documents(spark, rows), lit(True), sweeps=1
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        x.n_known == x.base_score == 0 and -math.inf < x.score < 0 for x in scored
    )
