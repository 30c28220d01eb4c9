"""Graph search and near-duplicate detection, checked against brute force."""

import numpy as np
import pytest

from driftmill.llm.pruned_graph import (
    NO_NEIGHBOUR,
    beam_search,
    build_graph,
    robust_prune,
)
from driftmill.llm.vector_dedup import find_near_duplicate_vectors, passes_needed
from driftmill.llm.vector_search import GraphIndex
from tests.llm.corpus import (
    brute_force_components,
    embeddings,
    sort_rows,
    make_invalid_vectors,
)
from tests.support import collect_tuples


def make_random_vectors(count, dims=32, seed=0):
    return np.random.default_rng(seed).standard_normal((count, dims)).astype(np.float32)


DISTRIBUTIONS = {
    "even": make_random_vectors(3000),
    "uneven norms": make_random_vectors(3000) * np.exp(make_random_vectors(3000, 1, 1)),
    "clusters": np.repeat(make_random_vectors(15), 200, axis=0)
    + 0.05 * make_random_vectors(3000, seed=1),
    "one hot vector": np.vstack(
        [make_random_vectors(2000), np.repeat(make_random_vectors(1), 1000, axis=0)]
    ),
    "off centre": make_random_vectors(3000) + 2,
}


def test_pruning_prefers_diverse_neighbours_and_higher_alpha_keeps_long_edge():
    points = np.array([[0.0, 0], [1, 0], [1.5, 0], [0, 3], [9, 0]])
    source = np.array([0])
    candidates = np.array([[4, 3, NO_NEIGHBOUR, 2, 1]])
    assert robust_prune(points, source, candidates, 4, 1.0).tolist() == [
        [1, 3, NO_NEIGHBOUR, NO_NEIGHBOUR]
    ]
    assert robust_prune(points, source, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, NO_NEIGHBOUR]
    ]


def test_all_points_are_reachable_in_sparse_graph():
    points = DISTRIBUTIONS["clusters"][::6].astype(float)
    graph = build_graph(points, degree=2, width=4, alpha=1.2)
    beam, _ = beam_search(points, graph, 1, points[:1], len(points))
    assert sorted(beam[0]) == list(range(len(points)))


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_search_reaches_90_percent_recall_with_exact_scores(spark, shape):
    points = DISTRIBUTIONS[shape]
    df = embeddings(spark, enumerate(points))
    results = GraphIndex.build(df).search(df.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = (points.astype(float) * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += len(
            set(neighbours["vec_id"]) & set(np.argsort(-scores, kind="stable")[:20])
        )
        assert list(neighbours["rank"]) == list(range(1, 21))
        assert list(neighbours["score"]) == list(scores[neighbours["vec_id"]])
        assert list(neighbours["vec_id"]) == sorted(
            neighbours["vec_id"], key=lambda n: (-scores[n], n)
        )
    assert hits >= 0.9 * 150 * 20


def test_sharded_search_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [2, 0]),
        (4, [0, 3e38]),
        (5, [-1, 0]),
    ]
    excluded_rows = [
        (6, [1, 0, 0]),
        (None, [5, 5]),
        *enumerate(make_invalid_vectors(2), 10),
    ]
    df = embeddings(spark, valid_rows + excluded_rows)
    index = GraphIndex.build(df, shard_rows=2)
    result_df = index.search(df.where("vec_id NOT IN (3, 4, 5)"), block_rows=1)
    assert collect_tuples(result_df) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.0), (1, 4, 5, -1.0)],
        *[(2, 1, 3, 4.0), (2, 2, 1, 2.0), (2, 3, 4, 0.0), (2, 4, 5, -2.0)],
    ]


def test_near_duplicates_match_brute_force(spark, at_scale):
    angles = np.arange(25)[:, None] * 0.15
    points = np.vstack(
        [
            make_random_vectors(500),
            make_random_vectors(500)[:100] + 0.2 * make_random_vectors(100, seed=1),
            make_random_vectors(1, seed=2) + 0.1 * make_random_vectors(150, seed=3),
            np.repeat(make_random_vectors(1, seed=4), 200, axis=0),
            make_random_vectors(1, seed=4) * [[1e-30], [1e30]],
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        ]
    ).astype(np.float32)
    labels = [None if n % 97 == 0 else int(n % 41 == 0) for n in range(len(points))]
    ids = np.random.default_rng(0).permutation(len(points)).tolist()
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= 0.98).tolist()
    components = brute_force_components(
        ids, lambda i, j: is_similar[i][j] and labels[i] == labels[j] is not None
    )
    df = embeddings(spark, zip(ids, points, labels))
    result_df = find_near_duplicate_vectors(
        df, within="label", window=16, block_rows=100
    )
    assert collect_tuples(result_df) == sorted(
        (n, *component, n == component[1]) for n, component in zip(ids, components)
    )


def test_finds_all_duplicate_pairs_in_dense_cluster_of_distinct_vectors(spark):
    # Pairwise cosine similarity is about 0.95; 20% have a near-duplicate close to the threshold.
    cluster = 1 + 0.23 * make_random_vectors(10_000, 64)
    points = np.vstack(
        [cluster, cluster[:2000] + 0.2 * make_random_vectors(2000, 64, seed=1)]
    )
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = [
        np.flatnonzero(row)
        for block in np.split(unit_vectors, 12)
        for row in block @ unit_vectors.T >= 0.98
    ]
    components, previous = np.arange(len(points)), None
    while not np.array_equal(components, previous):
        components, previous = (
            np.array([components[neighbours].min() for neighbours in adjacency]),
            components,
        )
    actual = collect_tuples(
        find_near_duplicate_vectors(embeddings(spark, enumerate(points)))
    )
    assert (
        sum(row[1] for row in actual) // 2
        == sum(len(neighbours) - 1 for neighbours in adjacency) // 2
        > 1000
    )
    assert actual == [
        (n, len(adjacency[n]) - 1, component, n == component)
        for n, component in enumerate(components)
    ]


def test_invalid_vectors_stay_unlinked_and_duplicate_rows_are_linked(spark):
    singletons = list(enumerate([*make_invalid_vectors(2) * 2, [1, 0, 0]], 10))
    df = embeddings(spark, [(1, [1, 0]), (1, [1, 0]), (None, [2, -0.0]), *singletons])
    linked = [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)]
    expected = sort_rows(linked + [(n, 0, n, True) for n, _ in singletons])
    assert collect_tuples(find_near_duplicate_vectors(df)) == expected


def test_pass_count_grows_with_table_size():
    passes = [passes_needed(num_rows, 0.98, 64, 1e-4) for num_rows in (0, 10**4, 10**9)]
    assert 0 < passes[0] < passes[1] < passes[2] < 100
    assert passes_needed(10**9, 1.0, 64, 1e-4) == 1
