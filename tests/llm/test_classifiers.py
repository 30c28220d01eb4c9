"""Tests for the quality and toxicity classifiers on held-out and edge-case data."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from driftmill.llm.quality import train_quality, fit_temperature
from driftmill.llm.random_indexing import WordVectors
from driftmill.llm.recurrent import AttentionGru
from driftmill.llm.toxicity import STRIDE, WINDOW, train_toxicity, overlapping_windows
from driftmill.llm.training import sample_labelled_docs, sigmoid
from tests.llm.corpus import EDGE_CASE_ROWS, documents, insulting, junk, prose
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TRAINERS = [train_quality, train_toxicity]


def made_up(number):
    return [junk, insulting, prose, prose, prose][number % 5](number)


@pytest.fixture(scope="module")
def corpus(spark):
    docs_df = documents(
        spark, [*((n, made_up(n)) for n in range(500)), *EDGE_CASE_ROWS]
    )
    labels = [(n, int(n % 5 != 0), int(n % 5 == 1)) for n in range(500)]
    edge_case_labels = [(1000, 0, 0), (1007, 0, 0), (2000, 1, 0), (2, 1, 0)]
    edge_case_labels += [(3, None, 7), (None, 1, 1), (-9, 0, 1)]
    return docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)


@pytest.fixture(scope="module")
def models(corpus):
    return {train: train(*corpus) for train in TRAINERS}


def test_classifies_held_out_texts_correctly(models):
    seeds = np.arange(5000, 5300)
    texts = pa.array(made_up(int(seed)) for seed in seeds)
    for train, expected in zip(TRAINERS, (seeds % 5 != 0, seeds % 5 == 1)):
        assert ((models[train].probabilities(texts) >= 0.3) == expected).mean() >= 0.99


@pytest.mark.parametrize("train", TRAINERS)
def test_returns_valid_probabilities_for_edge_cases(spark, models, train):
    score = models[train].score().alias("score")
    scored_rows = collect_tuples(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", score)
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scored_rows
    )
    assert [value for doc_id, value in scored_rows if doc_id in (1000, 1001, 1002)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("train", TRAINERS)
def test_training_is_independent_of_partitioning(corpus, models, train, at_scale):
    retrained_model = train(*(df.repartition(7) for df in corpus))
    texts = pa.array(map(made_up, range(900, 920)))
    assert list(retrained_model.probabilities(texts)) == list(
        models[train].probabilities(texts)
    )


@pytest.mark.parametrize("train", TRAINERS)
def test_model_unpickles_without_library_installed(models, train):
    script = "import pickle, sys; sys.modules['driftmill'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(models[train].probabilities)
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]], ids=["no label", "one class"])
def test_accepts_text_when_trained_without_low_quality_or_toxic_examples(spark, labels):
    training_dfs = documents(spark, [(1, prose(1))]), make_df(
        spark, LABELS_SCHEMA, labels
    )
    quality, toxicity = (
        train(*training_dfs).probabilities(pa.array(["a b"]))[0] for train in TRAINERS
    )
    assert quality >= 0.5 and toxicity == 0


def test_labelled_sample_is_capped_and_reports_full_class_sizes(corpus):
    sample = sample_labelled_docs(*corpus, "toxic", per_class=30)
    assert collect_tuples(sample.rows.groupBy("label").count()) == [(0, 30), (1, 30)]
    assert list(sample.class_sizes) == [403, 100]


def test_detects_single_toxic_word_anywhere_in_long_text(models):
    texts = [
        insulting(7, 20_000, at=position)
        for position in (0, WINDOW - 1, 10_000, 20_000)
    ]
    *toxic_scores, clean_score = models[train_toxicity].probabilities(
        pa.array([*texts, prose(7, 20_000)])
    )
    assert min(toxic_scores) > 0.5 and clean_score < 0.1


def test_detects_unseen_toxic_word_from_character_features(models):
    texts = pa.array(insulting(seed, insult="GROBZANTE!") for seed in range(10))
    assert models[train_toxicity].probabilities(texts).min() >= 0.3


def test_learns_toxic_stem_from_unique_words_with_benign_substrings(spark):
    # The synthetic stem "kalomin" is toxic only with a suffix; its substrings occur in every text.
    benign_text = " ".join(["kalomin", *(f"xalomin{suffix}" for suffix in range(41))])
    texts = [f"{benign_text} {insulting(n, insult=f'kalomin{n}')}" for n in range(40)]
    texts += [f"{benign_text} {prose(n)}" for n in range(40, 200)]
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 1, int(n < 40)) for n in range(200)])
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    held_out_texts = pa.array(
        insulting(900, insult=word) for word in ("kalomin40", "kalomin")
    )
    toxic_score, clean_score = model.probabilities(held_out_texts)
    assert clean_score < 0.3 <= toxic_score


@pytest.mark.parametrize("length", [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 1000])
def test_windows_cover_every_short_word_span(length):
    windows, offsets = overlapping_windows(np.arange(length), np.array([0, length]))
    assert list(offsets) == [0, len(windows)]
    for start in range(length):
        span = set(range(start, min(start + WINDOW - STRIDE + 1, length)))
        assert any(span <= set(window) for window in windows)


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionGru(inputs=3, hidden=2, cues=1, random=rng)
    network.weights = {
        name: rng.normal(size=x.shape) for name, x in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    word_mask = np.arange(5)[:, None] < [5, 3, 1, 4]

    def compute_loss():
        toxic_probs = 0.1 + 0.9 * sigmoid(network.logits(inputs, word_mask))
        return -np.log(np.where(labels, toxic_probs, 1 - toxic_probs)).mean()

    weight_grads, input_grad = network.gradients(inputs, word_mask, labels, noise=0.1)
    weight_grad_pairs = [
        (network.weights[name], gradient) for name, gradient in weight_grads.items()
    ]
    for values, gradient in [*weight_grad_pairs, (inputs, input_grad)]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(len(logits))) == pytest.approx(
        3, rel=0.05
    )


def test_words_with_same_context_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "to run fast"] * 5
    vectors = WordVectors.learn(
        documents(spark, enumerate(texts)), dims=256, slots=1024
    )
    cat, dog, run = vectors.pool(pa.array(["cat", "dog", "run"]))[:, :256]
    assert cat @ dog > 0.7 > abs(cat @ run)
