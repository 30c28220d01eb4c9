"""Queries over a table of training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, negative, struct

from driftmill.functions.columns import nulls_last
from driftmill.functions.numbers import finite_or_null
from driftmill.functions.payloads import get_map_value
from driftmill.operators.cleaning import dedup_by_key
from driftmill.operators.profiling import rank_by_count

FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"


def finished() -> Column:
    """Return whether a run finished successfully."""
    return col("status") == FINISHED


def metric(name: str) -> Column:
    """Return a run's metric value, or null if it is missing or not finite."""
    return finite_or_null(get_map_value("metrics", name))


def is_trained_on(dataset: str) -> Column:
    """Return whether a run is tagged with the given dataset."""
    return get_map_value("tags", "dataset") == dataset


def get_best_runs(runs_df: DataFrame, metrics: Sequence[str], by: str) -> DataFrame:
    """Return the highest-scoring finished run per group and metric; ties go to the oldest run.

    The output columns are ``by``, ``metric``, ``run_id``, ``metric_value`` and ``candidates``.
    """
    metrics_df = (
        runs_df.where(finished())
        .select(
            by, "run_id", "created_at", *(metric(name).alias(name) for name in metrics)
        )
        .unpivot([by, "run_id", "created_at"], list(metrics), "metric", "metric_value")
        .where("metric_value IS NOT NULL")
    )
    sort_key = struct(negative("metric_value"), nulls_last("created_at"), "run_id")
    return metrics_df.groupBy(by, "metric").agg(
        min_by("run_id", sort_key).alias("run_id"),
        F.max("metric_value").alias("metric_value"),
        count("*").alias("candidates"),
    )


def get_latest_runs(runs_df: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Return ``model_name``, ``run_id`` and ``details`` for each model's latest finished run."""
    output_columns = ["model_name", "run_id", *details]
    model_runs_df = runs_df.where(finished()).where("model_name IS NOT NULL")
    projected_df = model_runs_df.select(*dict.fromkeys([*output_columns, "created_at"]))
    return dedup_by_key(
        projected_df, ["model_name"], ["created_at", "run_id"], "last"
    ).select(*output_columns)


def experiment_activity(runs_df: DataFrame) -> DataFrame:
    """Return each experiment's run count, first creation, last update and rank by run count."""
    experiments_df = runs_df.groupBy("experiment").agg(
        count("*").alias("total_runs"),
        F.min("created_at").alias("first_run"),
        F.max("updated_at").alias("last_run"),
    )
    return rank_by_count(experiments_df, "total_runs", "busy_rank")
