"""Tests that compare the k-nearest-neighbour join with a brute-force search."""

import numpy as np
import pytest

from driftmill.operators import lanes, neighbours
from driftmill.operators.cells import LocalNeighbourSearch
from driftmill.plans.penguins.analysis import penguin_standardize
from driftmill.plans.penguins.neighbours import penguin_knn_approximate
from tests.support import make_df, collect_tuples

SCHEMA = "n bigint, label string, point array<double>"


def brute_force_knn(reference_points, queries, k):
    distances = ((queries[:, None] - reference_points) ** 2).sum(axis=2).round(9)
    return np.argsort(distances, axis=1, kind="stable")[:, :k]


def make_skewed_points(size, width, seed):
    """Generate heavy-tailed points on a coarse grid, about a third of them identical."""
    rng = np.random.default_rng(seed)
    points = (rng.standard_t(2, (size, width)) * 3).round() / 10
    points[rng.random(size) < 1 / 3] = 0.1
    return points


@pytest.mark.parametrize(
    ("size", "width", "k"), [(3, 2, 5), (3000, 1, 3), (3000, 4, 15), (2000, 11, 11)]
)
def test_local_search_matches_brute_force(size, width, k):
    reference_points = make_skewed_points(size, width, 1)
    queries = make_skewed_points(300, width, 2)
    _, indices, _ = LocalNeighbourSearch(reference_points, k).nearest(queries)
    assert (
        indices.reshape(len(queries), -1)
        == brute_force_knn(reference_points, queries, k)
    ).all()


@pytest.mark.parametrize("apart", [0, 1e9, 1e200])
def test_local_search_fully_scans_only_one_bounding_box_per_query(monkeypatch, apart):
    points = np.random.default_rng(5).normal(size=(3200, 6))
    points[::70, 0] += apart
    reference_points = points[:3000]
    queries = points[3000:]
    query_counts = []
    original_distances = LocalNeighbourSearch._distances
    monkeypatch.setattr(
        LocalNeighbourSearch,
        "_distances",
        lambda *args: query_counts.append(len(args[1])) or original_distances(*args),
    )
    with np.errstate(over="ignore"):
        _, indices, _ = LocalNeighbourSearch(reference_points, 11).nearest(queries)
        assert (
            indices.reshape(len(queries), -1)
            == brute_force_knn(reference_points, queries, 11)
        ).all()
    assert sum(query_counts) == len(queries)


def test_join_can_return_labels_only(spark):
    reference_df = make_df(
        spark, SCHEMA, [(1, "a", [5.0]), (2, "b", [0.0]), (3, "c", [9.0])]
    )
    index = neighbours.NeighbourIndex.build(reference_df, "n", "label", "point", 2)
    query_df = make_df(
        spark, SCHEMA, [(7, None, [1.0]), (8, None, [8.0]), (9, None, [None])]
    )
    actual = collect_tuples(index.join(query_df, "point", "label"), "n", "neighbours")
    assert actual == [(7, ["b", "a"]), (8, ["c", "a"]), (9, None)]


def test_index_build_evaluates_point_expression_once(spark, monkeypatch):
    captured_dfs = []
    original_materialize = neighbours.materialize
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    reference_df = spark.range(20).selectExpr(
        "id AS n", "'a' AS label", "array(sinh(id)) AS point"
    )
    neighbours.NeighbourIndex.build(reference_df, "n", "label", "point", 2)
    assert (
        captured_dfs[0]._jdf.queryExecution().optimizedPlan().toString().count("SINH")
        == 1
    )


def test_index_layout_is_deterministic(spark):
    reference_df = spark.range(3000).selectExpr(
        "id AS n", "'a' AS label", "array(sin(id)) AS point"
    )
    first, second = (
        neighbours.NeighbourIndex.build(reference_df, "n", "label", "point", 2)
        for _ in "ab"
    )
    assert first.layout == second.layout and len(first.layout["cut"]) > 1


@pytest.mark.parametrize("max_cells", [1000, 4], ids=["whole cells", "cells in parts"])
def test_join_is_exact_across_cells_and_salt_buckets(
    spark, at_scale, monkeypatch, max_cells
):
    monkeypatch.setattr(neighbours, "_MAX_CELLS", max_cells)
    monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 50)
    monkeypatch.setattr(lanes, "LANE_ROWS", 20)
    reference_points = make_skewed_points(3000, 3, 3)
    queries = make_skewed_points(600, 3, 4)
    reference_df = make_df(
        spark,
        SCHEMA,
        [(n, "a", point) for n, point in enumerate(reference_points.tolist())],
    )
    index = neighbours.NeighbourIndex.build(reference_df, "n", "label", "point", 5)
    assert index.points.select("cell").distinct().count() > 8
    assert max(size for _, size in index.points.groupBy("cell").count().collect()) < 200

    query_df = make_df(
        spark,
        SCHEMA,
        [(n, None, p) for n, p in enumerate([*queries.tolist(), [1, None, 1]])],
    )
    actual = collect_tuples(index.join(query_df, "point"), "n", "neighbours.id")
    assert [ids for _, ids in actual] == [
        *brute_force_knn(reference_points, queries, 5).tolist(),
        None,
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_join_returns_all_points_when_k_exceeds_index_size(spark, exact):
    reference_df = make_df(spark, SCHEMA, [(1, "a", [5.0]), (2, "b", [0.0])])
    index = neighbours.NeighbourIndex.build(
        reference_df, "n", "label", "point", 5, exact
    )
    query_df = make_df(spark, SCHEMA, [(7, None, [1.0]), (8, None, [float("inf")])])
    actual = collect_tuples(index.join(query_df, "point"), "n", "neighbours.id")
    assert actual == [(7, [2, 1]), (8, [1, 2])]


def test_approximate_search_has_high_recall(spark, data_dir):
    penguins = penguin_standardize(spark, data_dir).toPandas().set_index("penguin_id")
    points = penguins.drop(columns="is_training")
    reference_points = points[penguins["is_training"]].to_numpy()
    kth_distances = points[~penguins["is_training"]].apply(
        lambda query: np.partition(
            np.linalg.norm(reference_points - query.to_numpy(), axis=1), 4
        )[4],
        axis=1,
    )
    actual = penguin_knn_approximate(spark, data_dir).toPandas()
    neighbour_counts = actual.groupby("penguin_id")["neighbour_id"].nunique()
    assert neighbour_counts.to_dict() == dict.fromkeys(kth_distances.index, 5)
    deltas = (
        points.loc[actual["penguin_id"]].to_numpy()
        - points.loc[actual["neighbour_id"]].to_numpy()
    )
    ranked_distances = actual.sort_values("neighbour_no").groupby("penguin_id")[
        "distance"
    ]
    assert ranked_distances.is_monotonic_increasing.all()
    assert np.allclose(actual["distance"], np.linalg.norm(deltas, axis=1))
    assert (
        actual["distance"] <= actual["penguin_id"].map(kth_distances) + 1e-6
    ).mean() > 0.97
