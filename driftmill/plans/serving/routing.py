"""Route requests to model registry versions and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    size,
    when,
)

from driftmill.functions.columns import first_matching_label
from driftmill.functions.scores import decode_scores
from driftmill.ml.networks import (
    INPUTS_COLUMN,
    NOT_LOADED,
    get_latest_files,
    smoke_test_models,
    score_routed,
)
from driftmill.operators.joins import join_lookup
from driftmill.operators.versions import (
    PRODUCTION,
    STAGING,
    resolve_versions,
    route_requests,
)
from driftmill.plans.serving.requests import INVALID, NOT_FOUND, with_model_inputs
from driftmill.session import materialize
from driftmill.sources.tables import read_table

# Services whose models predict a numeric value rather than class scores.
REGRESSION_SERVICES = ("listing",)


def request_version_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's model version: pinned if given, otherwise Production, then Staging."""
    requests = read_table(spark, data_dir, "score_requests")
    distinct_df = requests.select(
        "request_id", "model_name", "pinned_version"
    ).distinct()
    routed_df = route_requests(
        distinct_df, read_table(spark, data_dir, "model_versions")
    )
    return routed_df.select(
        "request_id", "model_name", "route", "model_version", "run_id"
    )


def _with_staging_fallback(registry_df: DataFrame, model_files: DataFrame) -> DataFrame:
    """Clear a model's Production stage if that version fails to load but Staging loads."""
    prod_df, staging_df = (
        resolve_versions(registry_df, [stage]).select(
            "model_name", col("model_path").alias(stage)
        )
        for stage in (PRODUCTION, STAGING)
    )
    paths_df = prod_df.join(staging_df, "model_name").unpivot(
        "model_name", None, "stage", "model_path"
    )
    candidates_df = model_files.join(
        paths_df.select("model_path"), "model_path", "semi"
    )
    loadable_df = smoke_test_models(candidates_df, {}, 1.0).where(
        col("status") != NOT_LOADED
    )
    loadable_by_model = paths_df.join(loadable_df, "model_path", "semi").groupBy(
        "model_name"
    )
    flags_df = loadable_by_model.agg(
        bool_and(col("stage") == STAGING).alias("_falls_back")
    )
    fallback_df = flags_df.where("_falls_back")
    joined_df = join_lookup(
        registry_df, fallback_df, ["model_name"], "left", ["version_id"]
    )
    keeps_stage = isnull("_falls_back") | (col("stage") != PRODUCTION)
    return joined_df.withColumn("stage", when(keeps_stage, col("stage")))


def score_by_registry(
    requests: DataFrame, versions: DataFrame, runs: DataFrame, model_files: DataFrame
) -> DataFrame:
    """Deduplicate requests and score each with the model version it is routed to.

    Pinned requests use only their pinned version. Others use Production, falling back to Staging
    if Production is missing or fails to load.

    ``model_files`` holds one file per ``model_path`` in ``runs``. A request that cannot be scored
    never fails the others. Its ``status`` is, in order of precedence, invalid (with its ``body``
    and ``violations``), not_found, no_file, not_loaded or failed. Only scored requests have a
    ``predicted_value``, or a ``prediction`` and its ``confidence``. Unnamed classes, such as
    those of a single-output model, are reported by class index.
    """
    inputs_df = with_model_inputs(requests.dropDuplicates(["request_id"]))
    paths_df = runs.select("run_id", "model_path")
    registry_df = materialize(
        join_lookup(versions, paths_df, ["run_id"], "left", ["version_id"])
    )
    routed_df = route_requests(
        inputs_df,
        _with_staging_fallback(registry_df, model_files),
        carry=["model_path"],
    )
    model_path = when(isnotnull(INPUTS_COLUMN), col("model_path"))
    scored_df = score_routed(
        routed_df.withColumn("model_path", model_path), model_files
    )

    rejection_rules = {
        INVALID: size("violations") > 0,
        NOT_FOUND: col("route") == NOT_FOUND,
    }
    is_regression = col("service").isin(*REGRESSION_SERVICES)
    decoded = decode_scores("class_scores", "class_names")
    class_index = decoded["predicted_class"].cast("string")
    prediction = when(size("scores") == 1, class_index).otherwise(
        decoded["predicted_label"]
    )
    return scored_df.withColumn(
        "class_scores", when(~is_regression, col("scores"))
    ).select(
        "request_id",
        "service",
        "received_at",
        "model_name",
        "route",
        "model_version",
        "run_id",
        coalesce(first_matching_label(rejection_rules), "status").alias("status"),
        when(is_regression, get("scores", 0)).alias("predicted_value"),
        prediction.alias("prediction"),
        decoded["confidence"].alias("confidence"),
        "violations",
        "body",
    )


def registry_routed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with its routed model version, or report why it could not be scored."""
    table_names = ("score_requests", "model_versions", "model_runs", "model_files")
    *tables, model_files = (read_table(spark, data_dir, name) for name in table_names)
    return score_by_registry(*tables, get_latest_files(model_files)).drop(
        "received_at", "body"
    )
