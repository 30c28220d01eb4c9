"""Read-only reports on runs and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmill.functions.times import format_time
from driftmill.operators.challenges import replay_promotions
from driftmill.operators.joins import join_lookup
from driftmill.operators.profiling import get_latest_records
from driftmill.operators.runs import (
    get_best_runs,
    experiment_activity,
    finished,
    metric,
    get_latest_runs,
)
from driftmill.operators.versions import model_history, servable_versions
from driftmill.sources.tables import read_table

HISTORY_LENGTH = 20
REPORTED_METRICS = ("rmse", "mae", "r2", "accuracy", "f1", "f1_macro")


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best finished run by accuracy and by macro F1."""
    return get_best_runs(
        read_table(spark, data_dir, "model_runs"),
        ["accuracy", "f1_macro"],
        "experiment",
    )


def experiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's run count, first run and last update, most active first."""
    activity_df = experiment_activity(read_table(spark, data_dir, "model_runs"))
    return activity_df.orderBy("busy_rank", "experiment")


def training_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's 20 latest finished classifier runs, formatted for display."""
    metric_names = ("accuracy", "f1_macro", "training_time_seconds")
    runs_df = (
        read_table(spark, data_dir, "model_runs")
        .where(finished())
        .withColumns({name: metric(name) for name in metric_names})
        .dropna(subset=["accuracy", "f1_macro"])
    )
    return get_latest_records(
        runs_df, "created_at", HISTORY_LENGTH, "run_id", by=["experiment"]
    ).select(
        "experiment",
        "recency",
        "run_id",
        "batch_id",
        *(F.round(name, 4).alias(name) for name in metric_names),
        format_time("created_at", "yyyy-MM-dd HH:mm").alias("created_text"),
    )


def newest_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest finished run, which a service that ignores stages would load."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return get_latest_runs(runs_df, details=["model_path", "created_at"])


def resolve_serving_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's serving version (Production before Staging) and all servable versions."""
    serving_df = servable_versions(
        read_table(spark, data_dir, "model_versions").drop("created_at")
    )
    return serving_df.select(
        "model_name", "model_version", "stage", "run_id", "servable_versions"
    )


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version with its run's metrics and status, and whether it is in production."""
    versions_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("model_versions", "model_runs")
    )
    return model_history(versions_df, runs_df, REPORTED_METRICS)


def champion_succession_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each model's champion history by replaying the 5% promotion rule on its versions."""
    runs_df = read_table(spark, data_dir, "model_runs")
    rmse_df = runs_df.select("run_id", metric("rmse").alias("error")).dropna()
    versions_df = read_table(spark, data_dir, "model_versions")
    history_df = join_lookup(versions_df, rmse_df, ["run_id"], "inner", ["version_id"])
    replayed_df = replay_promotions(
        history_df.select("version_id", "model_name", "model_version", "error")
    )
    return replayed_df.withColumnsRenamed(
        {"error": "rmse", "champion_error": "champion_rmse"}
    )
