"""Model version registration, stage transitions and lookups, for all models in one query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    negative,
    sort_array,
    when,
)

from driftmill.functions.numbers import finite_or_null
from driftmill.functions.payloads import get_map_value, map_to_columns
from driftmill.functions.times import format_time
from driftmill.operators.cleaning import dedup_by_key
from driftmill.operators.joins import join_lookup
from driftmill.operators.ordering import with_group_row_number
from driftmill.operators.runs import get_best_runs, finished

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
# Stages that can serve requests, in priority order.
SERVABLE_STAGES = (PRODUCTION, STAGING)
# Sort key for versions; the highest version sorts last.
VERSION_ORDER = ("model_version", "version_id")


def register_runs(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return finished, unregistered runs that have a model, each with its next version number."""
    unregistered_df = (
        runs_df.where(finished())
        .dropna(subset=["model_name", "model_path"])
        .join(versions_df.select("run_id").distinct(), "run_id", "left_anti")
    )
    oldest_first = [asc_nulls_last("created_at"), "run_id"]
    numbered_df = with_group_row_number(
        unregistered_df, ["model_name"], oldest_first, "_number"
    )
    max_versions_df = versions_df.groupBy("model_name").agg(
        F.max("model_version").alias("_highest")
    )
    return (
        join_lookup(numbered_df, max_versions_df, ["model_name"], "left", ["run_id"])
        .withColumn("model_version", expr("coalesce(_highest, 0) + _number"))
        .withColumn("stage", lit(UNSTAGED))
        .drop("_highest", "_number")
    )


def get_latest_version_per_run(versions_df: DataFrame) -> DataFrame:
    """Return the highest registered version for each model and run."""
    keys = ["model_name", "run_id"]
    return dedup_by_key(
        versions_df.select(*keys, *VERSION_ORDER), keys, VERSION_ORDER, "last"
    )


def get_best_versions(
    runs_df: DataFrame, versions_df: DataFrame, metric_name: str
) -> DataFrame:
    """Return each model's best run with its ``metric_value`` and, if registered, ``version_id``."""
    best_runs_df = get_best_runs(
        runs_df.where("model_name IS NOT NULL"), [metric_name], "model_name"
    )
    return best_runs_df.select("model_name", "run_id", "metric_value").join(
        get_latest_version_per_run(versions_df), ["model_name", "run_id"], "left"
    )


def promote(
    versions_df: DataFrame, selected_df: DataFrame, stage: str = PRODUCTION
) -> DataFrame:
    """Move each model's selected ``version_id`` to ``stage``, archiving versions it replaces."""
    promotions_df = selected_df.where("version_id IS NOT NULL").selectExpr(
        "model_name", "version_id _winner"
    )
    joined_df = join_lookup(
        versions_df, promotions_df, ["model_name"], "left", ["version_id"]
    )
    is_superseded = isnotnull("_winner") & (col("stage") == stage)
    new_stage = when(expr("version_id = _winner"), stage).when(is_superseded, ARCHIVED)
    return joined_df.withColumn("stage", coalesce(new_stage, "stage")).select(
        *versions_df.columns
    )


def resolve_versions(
    versions_df: DataFrame, stages: Sequence[str] = SERVABLE_STAGES
) -> DataFrame:
    """Return each model's highest version from the first of ``stages`` in which it has one."""
    stage_priority = negative(array_position(lit(list(stages)), col("stage")))
    candidates_df = versions_df.where(col("stage").isin(*stages))
    return dedup_by_key(
        candidates_df, ["model_name"], [stage_priority, *VERSION_ORDER], "last"
    )


def servable_versions(versions_df: DataFrame) -> DataFrame:
    """Return each model's served version and its servable version numbers in ascending order."""
    version_numbers_df = (
        versions_df.where(col("stage").isin(*SERVABLE_STAGES))
        .groupBy("model_name")
        .agg(sort_array(collect_set("model_version")).alias("servable_versions"))
    )
    return resolve_versions(versions_df).join(version_numbers_df, "model_name")


def route_requests(
    requests_df: DataFrame, versions_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Add the ``route``, ``model_version`` and ``run_id`` that must serve each request.

    A pinned version is used regardless of its stage, with no fallback. ``carry`` lists
    additional columns to include from ``versions_df``.
    """
    versions_df = versions_df.select(
        "model_name", "stage", "run_id", *VERSION_ORDER, *carry
    )
    deduped_df = dedup_by_key(
        versions_df, ["model_name", "model_version"], ["version_id"], "last"
    )
    route_columns = ("model_name", "model_version", "run_id", *carry)
    routes_df = deduped_df.selectExpr(
        *route_columns, "array(model_version) _pin", "'pinned' route"
    ).union(
        resolve_versions(versions_df).selectExpr(
            *route_columns, "array() _pin", "lower(stage) route"
        )
    )
    # The join key is an array of at most one version, so unpinned requests match the empty array.
    keyed_requests_df = requests_df.withColumn(
        "_pin", array_compact(array("pinned_version"))
    )
    routed_df = join_lookup(
        keyed_requests_df, routes_df, ["model_name", "_pin"], "left", ["request_id"]
    )
    return routed_df.drop("_pin").fillna({"route": "not_found"})


def model_history(
    versions_df: DataFrame, runs_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return each version that has a run, with the run's status tags and one column per metric."""
    run_details_df = runs_df.select(
        "run_id",
        get_map_value("tags", "status").alias("review_status"),
        get_map_value("tags", "rejection_reason").alias("rejection_reason"),
        *(
            finite_or_null(value).alias(name)
            for name, value in map_to_columns("metrics", metrics).items()
        ),
    )
    enriched_df = join_lookup(
        versions_df, run_details_df, ["run_id"], "inner", ["version_id"]
    )
    return with_group_row_number(
        enriched_df, ["model_name"], VERSION_ORDER, "history_no"
    ).select(
        "version_id",
        "model_name",
        "model_version",
        "history_no",
        "stage",
        *run_details_df.columns,
        format_time("created_at").alias("created_text"),
        (col("stage") == PRODUCTION).alias("is_production"),
    )
