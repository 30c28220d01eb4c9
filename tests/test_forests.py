"""Random forests of packed trees: split selection, row sharding and resource usage."""

import tracemalloc

import numpy as np
import pytest

from driftmill.ml import bagged_trees, bagging
from driftmill.ml.bundle import ModelBundle, TrainingSet
from driftmill.ml.forest import ForestClassifier, ForestRegressor
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def noisy(spark):
    """Build a 3-class label and an integer-valued target from two of four features plus noise."""
    rng = np.random.default_rng(3)
    features = rng.random((3000, 4))
    amounts = (
        100 * features[:, 0] + 50 * features[:, 2] + rng.normal(0, 20, 3000)
    ).round()
    data = list(zip(range(3000), np.digitize(amounts, [70, 120]), amounts, features))
    df = make_df(
        spark, "id int, label int, amount double, features array<double>", data
    )
    return TrainingSet.arrange(df, "id")


@pytest.mark.parametrize(
    "learner",
    [ForestRegressor("amount", 3, 4), ForestClassifier("label", 3, 4, balanced=True)],
)
def test_sharded_training_matches_single_shard(noisy, monkeypatch, learner):
    expected = collect_tuples(ModelBundle.fit(noisy, [learner]).predict(noisy.rows))
    monkeypatch.setattr(bagging, "_SHARE_BYTES", 12_000)
    monkeypatch.setattr(bagged_trees, "_SPAN_CELLS", 300)
    assert (
        collect_tuples(ModelBundle.fit(noisy, [learner]).predict(noisy.rows))
        == expected
    )


@pytest.mark.parametrize("class_weights", [None, np.array([1.0, 2.3, 0.7])])
def test_tree_matches_exhaustive_split_search(class_weights):
    rng = np.random.default_rng(4)
    config = bagged_trees.TreeConfig(3, 3, 3, 9, 1, class_weights)
    bins = rng.integers(0, 32, (900, 3), dtype=np.uint8)
    target = rng.normal(size=900) if class_weights is None else rng.integers(0, 3, 900)
    chunks = [(bins, target, rng.integers(0, 2**32, 900, dtype=np.uint32))]
    ((bins, row_stats, labels),) = bagged_trees.TreeBuilder(config, 0).bags(chunks)
    sample_counts = weights = row_stats.real
    values = (row_stats.imag / sample_counts)[:, None]
    if class_weights is not None:
        values, weights = np.eye(3)[labels], sample_counts * class_weights[labels]
    expected = np.zeros(values.shape)
    votes = np.zeros(values.shape)

    def loss(mask):
        return weights[mask] @ (
            (values[mask] - np.average(values[mask], 0, weights[mask])) ** 2
        ).sum(1)

    def split_node(mask, depth):
        expected[mask] = np.average(values[mask], 0, weights[mask])
        splits = [
            (mask & (x <= threshold), mask & (x > threshold))
            for threshold in range(32)
            for x in bins.T
        ]
        splits = [
            pair
            for pair in splits
            if depth and min(sample_counts[x].sum() for x in pair) >= 9
        ]
        for child_mask in min(
            splits, key=lambda pair: sum(map(loss, pair)), default=()
        ):
            split_node(child_mask, depth - 1)

    split_node(np.full(len(bins), True), 3)
    bagged_trees.add_votes(
        bagged_trees.grow_tree_locally(config, 0, chunks), bins, votes
    )
    assert np.allclose(votes, expected) and 0.58 < len(bins) / 900 < 0.68


def test_forest_materializes_packed_rows_once(noisy, monkeypatch):
    materialized = []
    original_materialize = bagging.materialize
    monkeypatch.setattr(
        bagging,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    ModelBundle.fit(noisy, [ForestRegressor("amount", trees=40, max_depth=3)])
    shards, trees = materialized
    assert sum(len(shard.rows) for shard in shards.collect()) == 16 * noisy.size
    assert trees.count() == 40


def test_fully_grown_trees_use_under_one_byte_per_row(noisy):
    model = ModelBundle.fit(noisy, [ForestClassifier("label", trees=30)])
    assert (
        model.predict(noisy.rows).where("label = prediction").count()
        > 0.98 * noisy.size
    )
    assert max(len(row.tree) for row in model.steps[-1].trees.collect()) < noisy.size


@pytest.mark.parametrize("size", [70, 5001])
def test_bitmap_routing_skips_top_levels_and_matches_full_traversal(monkeypatch, size):
    rng = np.random.default_rng(5)
    config = bagged_trees.TreeConfig(3, 3, 11, 1, 1)
    bins = rng.integers(0, 32, (size, 3), dtype=np.uint8)
    chunks = [(bins, bins @ [1.0, 2, 3], rng.integers(0, 2**32, size, dtype=np.uint32))]
    tree = bagged_trees.TreeBuilder(config, 0)
    bitmaps = [bagged_trees.SplitBitmaps(bins)]
    levels_traversed = []
    original_follow = bagged_trees.BootstrapSample.follow
    monkeypatch.setattr(
        bagged_trees.BootstrapSample,
        "follow",
        lambda *args: levels_traversed.append(len(args[1])) or original_follow(*args),
    )
    while spans := tree.spans():
        (traversal_sample,), (bitmap_sample,) = tree.bags(chunks), tree.bags(
            chunks, bitmaps
        )
        assert all(map(np.array_equal, traversal_sample, bitmap_sample))
        assert levels_traversed[-1] == max(len(tree.routes) - 8, 0)
        tree.extend(
            [
                tree.best_cuts(tree.histogram([bitmap_sample], span), span)
                for span in spans
            ]
        )
    assert len(tree.routes) == 11 or size < 2**11


@pytest.mark.parametrize("lengths", [[2, 2, 2], [1, 3], [2, 9, 1, 2, 3], [1]])
def test_sum_runs_matches_numpy_reduceat(lengths):
    values = np.random.default_rng(6).random((5, 3, sum(lengths)))
    starts = np.cumsum(lengths) - lengths
    expected = np.add.reduceat(values, starts, axis=-1)
    assert np.array_equal(bagged_trees.sum_runs(values, starts), expected)


def test_gini_gain_is_computed_only_for_distinct_splits():
    counts = np.zeros((bagged_trees.NUM_BINS, 1, 5))
    counts[[3, 10, 20], 0, [0, 1, 2]] = 1
    counts[7, 0, [3, 4]] = 4
    args = counts.cumsum(axis=0), np.array([2.0, 1, 1, 2, 1]), np.array([0, 3])
    gains = bagged_trees._gini_gains(*args, min_leaf=1)
    assert np.argwhere(gains).tolist() == [[3, 0, 0], [10, 0, 0]]
    assert gains[[3, 10], 0, 0] == pytest.approx([6, 14 / 3])
    assert not bagged_trees._gini_gains(*args, min_leaf=2).any()


def test_deep_level_class_histogram_is_exact_with_bounded_memory():
    rng = np.random.default_rng(7)
    config = bagged_trees.TreeConfig(11, 4, 30, 1, 1, np.ones(2))
    bins = rng.integers(0, 32, (6000, 11), dtype=np.uint8)
    labels = bins.sum(axis=1) + rng.normal(0, 20, 6000) > 170
    chunks = [(bins, labels, rng.integers(0, 2**32, 6000, dtype=np.uint32))]
    tree = bagged_trees.TreeBuilder(config, 0)
    for _ in range(11):
        (span,) = tree.spans()
        tree.extend([tree.best_cuts(tree.histogram(tree.bags(chunks), span), span)])
    (sample,), (span,) = tree.bags(chunks), tree.spans()
    tracemalloc.start()
    try:
        (counts,), (_, peak_bytes) = (
            tree.histogram([sample], span),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    expected = np.zeros(counts.shape)
    for row, sample_count, group in zip(*sample):
        expected[
            row[tree._features[tree._node[group]]], range(4), group
        ] += sample_count
    assert np.array_equal(counts, expected)
    assert peak_bytes < 8 * tree.cells()


@pytest.mark.parametrize("min_leaf", [1, 5])
def test_two_class_gini_gains_are_unchanged_when_batched_with_three_class_node(
    min_leaf,
):
    rng = np.random.default_rng(8)
    counts = rng.poisson(0.5, (bagged_trees.NUM_BINS, 4, 13)).cumsum(
        axis=0, dtype=np.int32
    )
    weights = rng.random(13) + 0.5
    starts = np.arange(0, 11, 2)
    binary_gains = bagged_trees._gini_gains(
        counts[..., :10], weights[:10], starts[:5], min_leaf
    )
    mixed_gains = bagged_trees._gini_gains(
        counts.astype(np.float64), weights, starts, min_leaf
    )
    assert binary_gains.any() and np.array_equal(binary_gains, mixed_gains[..., :5])
