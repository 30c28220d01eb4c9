"""Tests for training disk usage: checkpoint compression and shuffle file cleanup."""

from pathlib import Path

import pytest

from driftmill.ml import bagging, bundle
from driftmill.ml.bundle import ModelBundle, TrainingSet
from driftmill.ml.features import Numbers
from driftmill.ml.forest import ForestRegressor
from driftmill.session import materialize_compactly, get_shared_dir
from tests.support import collect_tuples

STAGES = [Numbers(["rooms", "area"]), ForestRegressor("price", trees=3, max_depth=3)]


def create_housing_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id",
        "pmod(hash(id, 1), 6) AS rooms",
        "pmod(hash(id, 2), 300) AS area",
        "concat('Town number ', pmod(hash(id, 3), 40)) AS town",
        "cast(pmod(hash(id, 2), 300) * 900 + pmod(hash(id, 4), 9) AS decimal(12,2)) AS price",
    )


def list_checkpoint_files(spark):
    return set(Path(get_shared_dir(spark)).glob("*/rdd-*/part-*"))


def list_shuffle_files(spark):
    local_dirs = spark._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_large_training_set_is_compressed_and_produces_same_model(spark, monkeypatch):
    def measure_checkpoint_and_fit():
        files_before = list_checkpoint_files(spark)
        training_set = TrainingSet.arrange(create_housing_df(spark, 60_000), "id")
        size_bytes = sum(
            path.stat().st_size for path in list_checkpoint_files(spark) - files_before
        )
        return size_bytes, sorted(
            ModelBundle.fit(training_set, STAGES).steps[-1].trees.collect()
        )

    uncompressed_bytes, uncompressed_trees = measure_checkpoint_and_fit()
    monkeypatch.setattr(bundle, "_COMPACT_ROWS", 1000)
    compressed_bytes, compressed_trees = measure_checkpoint_and_fit()
    assert (
        compressed_bytes < uncompressed_bytes / 2
        and compressed_trees == uncompressed_trees
    )


@pytest.mark.parametrize("size", [0, 7])
@pytest.mark.parametrize("extra", ["id > 2", "double('-inf')", "'Ærø '", "array(id)"])
def test_compact_storage_preserves_schema_values_and_nulls(spark, size, extra):
    df = create_housing_df(spark, size).selectExpr(
        "*", f"if(id = 3, NULL, {extra}) AS extra"
    )
    materialized_df = materialize_compactly(df)
    assert (
        materialized_df.schema == df.schema
        and materialized_df.collect() == df.collect()
    )


def test_forest_training_cleans_up_row_and_histogram_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(bagging, "_SHARE_BYTES", 20_000)
    df = create_housing_df(spark, 2000).selectExpr(
        "array(area) AS features", "double(price) AS _target"
    )
    leftover_files = []
    add_level = bagging._add_level
    files_before = list_shuffle_files(spark)

    def add_level_spy(*args):
        add_level(*args)
        leftover_files.append(list_shuffle_files(spark) - files_before)

    monkeypatch.setattr(bagging, "_add_level", add_level_spy)
    bagging.grow_trees(df, 2000, [[50, 150, 250]], bagging.TreeConfig(1, 1, 2, 5, 1), 2)
    assert leftover_files == [set(), set()]


def test_wide_tree_level_uses_multiple_passes_and_produces_same_predictions(
    spark, monkeypatch
):
    monkeypatch.setattr(bagging, "_SHARE_BYTES", 20_000)
    training_set = TrainingSet.arrange(create_housing_df(spark, 2000), "id")
    num_trees = spark.sparkContext.defaultParallelism + 1
    stages = [STAGES[0], ForestRegressor("price", num_trees, max_depth=2)]
    expected = collect_tuples(
        ModelBundle.fit(training_set, stages).predict(training_set.rows)
    )
    pass_sizes, add_level = [], bagging._add_level
    monkeypatch.setattr(bagging, "_PASS_CELLS", num_trees * 2 * bagging.NUM_BINS)
    monkeypatch.setattr(
        bagging,
        "_add_level",
        lambda *args: pass_sizes.append(len(args[1])) or add_level(*args),
    )
    assert (
        collect_tuples(ModelBundle.fit(training_set, stages).predict(training_set.rows))
        == expected
    )
    assert pass_sizes[0] == sum(pass_sizes[1:]) == num_trees and len(pass_sizes) > 2
