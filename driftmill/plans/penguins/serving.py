"""Serve penguin predictions from models trained and registered by this library."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, isnotnull, isnull, lit, when

from driftmill.functions.columns import first_matching_label
from driftmill.ml.bundle import repartition_for_scoring
from driftmill.ml.networks import FAILED, NOT_LOADED, SCORED
from driftmill.ml.registry import ModelRegistry, ServedModel
from driftmill.ml.scoring import try_run_concurrently
from driftmill.ml.stages import PREDICTION, PROBABILITIES
from driftmill.operators.cleaning import dedup_by_key
from driftmill.operators.versions import PRODUCTION, SERVABLE_STAGES, resolve_versions
from driftmill.plans.serving.log import append_to_log
from driftmill.plans.serving.requests import (
    INVALID,
    NOT_FOUND,
    PENGUIN_OPTIONAL_FIELDS,
    validate_and_store_requests,
    with_penguin_defaults,
)
from driftmill.schemas import MEASUREMENTS
from driftmill.session import run_in_parallel, materialize
from driftmill.sources.warehouse import Warehouse

_RESPONSE_SCHEMA = (
    "request_id bigint, route string, model_version bigint, status string, prediction string, "
    "confidence double, model_name string, received_at timestamp"
)
_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def _validate_penguin_requests(
    warehouse: Warehouse, requests: DataFrame, *passthrough_cols: str
) -> list[DataFrame]:
    """Return the accepted requests with the models' feature columns, and the rejected requests."""
    accepted_df, rejected_df = validate_and_store_requests(
        warehouse, requests, "penguin", PENGUIN_OPTIONAL_FIELDS, passthrough_cols
    )
    features_df = with_penguin_defaults(accepted_df).selectExpr(
        "request_id",
        *passthrough_cols,
        *MEASUREMENTS,
        "year AS study_year",
        "island",
        "sex",
    )
    return [
        repartition_for_scoring(features_df, "request_id"),
        rejected_df.select("request_id", *passthrough_cols),
    ]


def score_with_production_models(
    warehouse: Warehouse, requests: DataFrame
) -> DataFrame:
    """Score each valid request with the highest Production version of every registered model.

    Each model uses the features it was trained on. Models that fail to load are recorded in the
    registry's ``load_failures`` and skipped. Raises ``RuntimeError`` if no model can score.
    """
    registry = ModelRegistry(warehouse)
    models = registry.load_each(
        resolve_versions(registry.versions.read(), [PRODUCTION])
    )
    accepted_df, _ = _validate_penguin_requests(warehouse, requests)

    def score(model: ServedModel) -> DataFrame:
        classes = lit(model.bundle.classes).alias("classes")
        key_cols = ("request_id", "model_name", "model_version")
        return model.score(accepted_df).select(
            *key_cols, classes, PROBABILITIES, PREDICTION
        )

    scored_by_model = try_run_concurrently(
        warehouse.spark, {model.model_name: partial(score, model) for model in models}
    )
    if not scored_by_model:
        raise RuntimeError("no Production model could score the requests")
    return reduce(DataFrame.union, scored_by_model.values())


def _select_candidate_versions(
    versions_df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Select a model's pinned versions and its highest version in each servable stage."""
    pinned_df = requests.selectExpr("pinned_version AS model_version").distinct()
    latest_per_stage = (
        resolve_versions(versions_df, [stage]) for stage in SERVABLE_STAGES
    )
    candidates_df = reduce(
        DataFrame.unionByName,
        latest_per_stage,
        versions_df.join(pinned_df, "model_version", "semi"),
    )
    return dedup_by_key(candidates_df, ["model_version"], ["version_id"], "last")


def serve_registered_model(
    warehouse: Warehouse, requests: DataFrame, model_name: str, load_id: str
) -> DataFrame:
    """Serve every penguin request from a freshly loaded version of one model, and log responses.

    Pinned requests use only their pinned version. The rest use Production, falling back to Staging
    if it fails to load. ``status`` is invalid, not_found, not_loaded, failed or scored. Responses
    are stored and logged under ``load_id``, so retries do not create duplicate log records.
    """
    registry = ModelRegistry(warehouse)
    accepted_df, rejected_df = _validate_penguin_requests(
        warehouse, requests, "pinned_version", "received_at"
    )
    versions_df = registry.versions.read().where(col("model_name") == model_name)
    candidates_df = materialize(
        _select_candidate_versions(versions_df, _union(accepted_df, rejected_df))
    )
    models = {model.version: model for model in registry.load_each(candidates_df)}
    stages = dict(candidates_df.select("model_version", "stage").collect())

    def get_latest_version(stage: str) -> int | None:
        return max(
            (version for version in stages if stages[version] == stage), default=None
        )

    latest_versions = [
        version
        for version in map(get_latest_version, SERVABLE_STAGES)
        if version is not None
    ]
    default_version = next(
        (version for version in latest_versions if version in models),
        [*latest_versions, None][0],
    )
    target_version = coalesce("pinned_version", lit(default_version).cast("bigint"))
    route_conditions = {"pinned": isnotnull("pinned_version")}
    routing_cols = {
        "route": first_matching_label(
            route_conditions, stages.get(default_version, NOT_FOUND).lower()
        ),
        "model_version": when(target_version.isin(*stages), target_version),
        "model_name": lit(model_name),
    }
    scoring_status = first_matching_label({SCORED: isnotnull(PREDICTION)}, FAILED)
    response_cols = {"status": scoring_status, "confidence": array_max(PROBABILITIES)}
    scoring_tasks = [
        partial(model.score, accepted_df.where(target_version == model.version))
        for model in models.values()
    ]
    unavailable_status = first_matching_label(
        {NOT_LOADED: target_version.isin(*stages)}, NOT_FOUND
    )
    response_dfs = [
        rejected_df.selectExpr(
            "*", f"'{INVALID}' status", "NULL prediction", "NULL confidence"
        ),
        accepted_df.where(
            isnull(target_version) | ~target_version.isin(*models)
        ).withColumn("status", unavailable_status),
        *(
            scored_df.withColumns(response_cols)
            for scored_df in run_in_parallel(warehouse.spark, scoring_tasks)
        ),
    ]
    responses_table = warehouse.table("penguin_answers", _RESPONSE_SCHEMA)
    responses_table.append(
        reduce(_union, response_dfs).withColumns(routing_cols), load_id
    )
    append_to_log(warehouse, responses_table.read([load_id]), f"penguin-{load_id}")
    return responses_table.read([load_id]).drop("model_name", "received_at")
