"""Bulk run registration and stage transitions for all models in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.functions.payloads import map_to_json
from driftmill.ml.registry import ModelRegistry
from driftmill.operators.runs import get_latest_runs, is_trained_on
from driftmill.sources.warehouse import Warehouse


def _create_scratch_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(
        Warehouse.scratch(spark, data_dir, "model_runs", "model_versions")
    )


def register_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all finished, unregistered runs and return the new model versions."""
    new_versions_df = _create_scratch_registry(spark, data_dir).register_all()
    output_cols = ("run_id", "model_name", "model_version", "stage", "model_path")
    return new_versions_df.select(
        *output_cols, map_to_json("params").alias("params_json")
    )


def promote_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's most accurate run and return every version's old and new stage."""
    registry = _create_scratch_registry(spark, data_dir)
    before_df = registry.versions.read().selectExpr("version_id", "stage AS old_stage")
    promoted_df = (
        registry.promote_best("accuracy").select("version_id", "metric_value").dropna()
    )
    after_df = (
        registry.versions.read()
        .join(before_df, "version_id")
        .join(promoted_df, "version_id", "left")
    )
    return after_df.selectExpr(
        "version_id",
        "model_name",
        "model_version",
        "old_stage",
        "stage AS new_stage",
        "metric_value AS primary_metric_value",
    )


def champion_challenger_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price model's latest run to its champion; promotion needs RMSE over 5% lower."""
    registry = _create_scratch_registry(spark, data_dir)
    candidates_df = get_latest_runs(
        registry.runs.read().where(is_trained_on("listing"))
    )
    return registry.challenge(candidates_df, "newest-price-runs").selectExpr(
        "model_name",
        "candidate_run_id",
        "candidate_version",
        "candidate_error AS candidate_rmse",
        "champion_version",
        "champion_error AS champion_rmse",
        "decision",
        "production_version",
    )
