"""Scoring with multiple saved models, isolating failures so one model cannot block the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftmill.ml.bundle import ModelBundle
from driftmill.session import run_in_parallel
from driftmill.sources.files import Files

T = TypeVar("T")

log = logging.getLogger(__name__)


def try_run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run named actions concurrently and return the results of those that succeed."""

    def try_run(name: str) -> dict[str, T]:
        try:
            return {name: actions[name]()}
        except Exception as error:
            log.warning("skipping %s: %s", name, error)
            return {}

    outcomes = run_in_parallel(spark, [partial(try_run, name) for name in actions])
    return {name: result for outcome in outcomes for name, result in outcome.items()}


def load_models(spark: SparkSession, model_dir: str) -> dict[str, ModelBundle]:
    """Load the bundles in a directory, keyed by name. Skip failures, but raise if none loads."""
    names = Files(spark).children(model_dir)
    models = try_run_concurrently(
        spark, {n: partial(ModelBundle.load, spark, f"{model_dir}/{n}") for n in names}
    )
    if not models:
        raise RuntimeError(f"no model in {model_dir} could be loaded")
    return models


def score_many(
    df: DataFrame, models: Mapping[str, ModelBundle], model_column: str = "model"
) -> DataFrame:
    """Score each row with each model, adding the model's ``classes``. Raise if all models fail."""

    def score(model_name: str) -> DataFrame:
        model = models[model_name]
        metadata_columns = {
            model_column: lit(model_name),
            "classes": lit(model.classes),
        }
        return model.predict(df).withColumns(metadata_columns)

    scored_dfs = try_run_concurrently(
        df.sparkSession, {key: partial(score, key) for key in models}
    )
    if not scored_dfs:
        raise RuntimeError("no model could score the rows")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), scored_dfs.values()
    )
