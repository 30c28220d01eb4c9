"""Tests for feature encoders and estimators on small datasets with known results."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from driftmill.ml import features, forest
from driftmill.ml.bundle import ModelBundle, TrainingSet
from driftmill.ml.knn import NeighbourClassifier
from driftmill.ml.training import Experiment
from tests.support import make_df, settings, collect_tuples

PREPROCESSING_STEPS = [features.Numbers(["x", "y", "flat"]), features.Standardize()]


@pytest.fixture(scope="module")
def blobs(spark):
    """Three imbalanced clusters, with a constant feature and a third of the rows at one point."""
    rng = np.random.default_rng(0)
    class_ids = rng.choice(3, 900, p=[0.6, 0.3, 0.1])
    points = np.array([[-3, 0], [3, 0], [0, 500]])[class_ids] + rng.normal(
        0, [1, 100], (900, 2)
    )
    points[np.flatnonzero(class_ids == 0)[:300]] = (-3, 0)
    data = [
        (n, "éab"[class_id], *point, 7.0)
        for n, (class_id, point) in enumerate(zip(class_ids, points))
    ]
    df = make_df(
        spark, "id bigint, label string, x double, y double, flat double", data
    )
    return Experiment.split(df, "id", "label")


def test_sweep_continues_after_failed_trial(blobs):
    estimator = forest.ForestClassifier("label", trees=2, max_depth=2)
    failed_trial, successful_trial = blobs.sweep(
        [[features.Numbers(["absent"]), estimator], [*PREPROCESSING_STEPS, estimator]]
    )
    assert failed_trial.model is None and "absent" in failed_trial.error
    assert successful_trial.model is not None


def make_striped_dataset(spark, num_rows=6000):
    """Build a four-feature dataset whose label alternates across 16 intervals of one feature."""
    points = np.random.default_rng(2).random((num_rows, 4))
    data = list(zip(range(num_rows), (points[:, 2] * 16).astype(int) % 2, points))
    return make_df(spark, "id int, label int, features array<double>", data)


def test_forest_applies_and_records_hyperparameters(spark):
    training_set = TrainingSet.arrange(make_striped_dataset(spark, 30_000), "id")
    model = ModelBundle.fit(
        training_set, [forest.ForestClassifier("label", 200, 13, min_split=4)]
    )
    assert {
        subforest.getMinInstancesPerNode() for subforest in model.steps[-1].groves
    } == {2}
    params = model.metadata["params"]
    assert (params["min_split"], params["min_leaf"], params["fitted_rows"]) == (
        4,
        2,
        30_000,
    )


@pytest.mark.parametrize("max_rows", [None, 100])
def test_forest_is_deterministic_across_cluster_sizes(
    spark, blobs, monkeypatch, max_rows
):
    def fit_and_predict(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            training_set = TrainingSet.arrange(blobs.rows.repartition(cores), "id")
            estimator = forest.ForestClassifier("label", trees=9, max_rows=max_rows)
            model = ModelBundle.fit(training_set, [PREPROCESSING_STEPS[0], estimator])
            assert model.metadata["params"]["fitted_rows"] == (max_rows or 900)
            return collect_tuples(model.predict(blobs.rows), "id", "probabilities")

    assert fit_and_predict(2) == fit_and_predict(13)


def test_knn_sweep_with_shared_search_matches_independent_fits(spark):
    experiment = Experiment.split(make_striped_dataset(spark, 800), "id", "label")
    pipelines = [[NeighbourClassifier("label", "id", k)] for k in (1, 9)]
    for stages, trial in zip(pipelines, experiment.sweep(pipelines)):
        assert trial.model.metadata["params"]["k"] == stages[0].k
        assert trial.metrics["f1"] == experiment.evaluate(experiment.fit(stages))["f1"]


def test_target_encoding_does_not_leak_training_labels(spark):
    df = spark.range(200).selectExpr("string(id) own", "id % 2 side", "side * 99 price")
    encoder, encoded_df = features.CategoryMeans(
        ["own", "side"], "price"
    ).fit_transform(df)
    for side, (unique_encoding, shared_encoding) in collect_tuples(
        encoded_df, "side", "features"
    ):
        assert unique_encoding == 0 and (shared_encoding > 0) == side
    assert all(
        unique_encoding != 0
        for ((unique_encoding, _),) in collect_tuples(encoder.transform(df), "features")
    )


def test_regression_uses_categories_and_handles_unseen_values(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "id", "id % 10 AS size", "elt(1 + int(id % 3), 'a', 'b', NULL) city"
    )
    df = df.withColumn(
        "price", expr("size + CASE city WHEN 'a' THEN 100 WHEN 'b' THEN 0 ELSE 50 END")
    )
    experiment = Experiment.split(df, "id", "price", stratify=False)
    estimator = forest.ForestRegressor("price", trees=5, max_depth=6)
    encodings = [
        [features.Numbers(["size"]), features.CategoryMeans(["city"], "price")],
        [features.OneHot(["size"], ["city"])],
    ]
    for i, trial in enumerate(
        experiment.sweep([[*stages, estimator] for stages in encodings])
    ):
        assert trial.metrics["r2"] > 0.99
        trial.model.save(spark, f"{tmp_path}/{i}")
        unseen_df = make_df(spark, "city string, size double", [("new", 1e9)])
        loaded_model = ModelBundle.load(spark, f"{tmp_path}/{i}")
        assert 0 <= loaded_model.predict(unseen_df).first().prediction <= 109


def test_standardize_uses_population_stddev(spark):
    df = features.Numbers(["x", "y"], fill=0).transform(
        make_df(spark, "x int, y int", [(None, 5), (4, 5)])
    )
    assert collect_tuples(features.Standardize().fit(df).transform(df), "features") == [
        ([-1, 0],),
        ([1, 0],),
    ]


def test_align_features_fills_defaults_and_one_hot_encodes(spark):
    df = make_df(
        spark,
        "n int, sex string, island string",
        [(1, "MALE", "dune"), (2, None, "Dune")],
    )
    feature_names = ["year", "n", "sex_male", "island_Dune", "unknown"]
    features_col = features.align_features(
        df, feature_names, {"year": 2008, "sex": "male"}, ["sex"]
    )
    assert collect_tuples(df.select(features_col)) == [
        ([2008, 1, 1, 0, 0],),
        ([2008, 2, 1, 1, 0],),
    ]
