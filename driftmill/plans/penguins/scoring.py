"""Batch scoring of penguin requests with saved Spark models and externally trained networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from driftmill.functions.scores import decode_scores
from driftmill.functions.text import map_values
from driftmill.ml.bundle import repartition_for_scoring
from driftmill.ml.features import align_features
from driftmill.ml.networks import (
    INPUTS_COLUMN,
    NOT_LOADED,
    get_latest_files,
    smoke_test_models,
    score_with_all_models,
)
from driftmill.ml.scoring import load_models, score_many
from driftmill.operators.validation import validate_bodies
from driftmill.plans.penguins.cleaning import filter_labelled
from driftmill.plans.penguins.refresh import RefreshJob
from driftmill.plans.registry.audit import PROBE_VALUES
from driftmill.plans.serving.requests import (
    PENGUIN_CODES,
    PENGUIN_OPTIONAL_FIELDS,
    REQUEST_FIELDS,
    select_service_requests,
    validate_and_store_requests,
    with_model_inputs,
    with_penguin_defaults,
)
from driftmill.schemas import MEASUREMENTS
from driftmill.session import run_in_parallel, materialize
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse

# Input features for models that use one-hot encoding; requests cannot supply nest_count.
INDICATOR_INPUTS = (
    *MEASUREMENTS,
    "year",
    "island_Kelmarsk",
    "island_Tolvane",
    "sex_male",
    "nest_count",
)
# Input features for models that use ordinal encoding, the default for neural networks.
ORDINAL_INPUTS = (*MEASUREMENTS, "year", "island_code", "sex_code")


def align_request_features(requests: DataFrame) -> DataFrame:
    """Encode valid penguin requests as one-hot ``features`` and as ``ordinal_features``."""
    fields = [*REQUEST_FIELDS["penguin"], *PENGUIN_OPTIONAL_FIELDS]
    validated_df = validate_bodies(select_service_requests(requests, "penguin"), fields)
    code_cols = {
        f"{name}_code": map_values(name, codes, 0)
        for name, codes in PENGUIN_CODES.items()
    }
    encoded_df = with_penguin_defaults(validated_df.where("accepted")).withColumns(
        code_cols
    )
    return encoded_df.select(
        "request_id",
        align_features(encoded_df, INDICATOR_INPUTS).alias("features"),
        align_features(encoded_df, ORDINAL_INPUTS).alias("ordinal_features"),
    )


def penguin_request_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact input features a model expects from each valid penguin request."""
    return align_request_features(read_table(spark, data_dir, "score_requests"))


def score_with_saved_models(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Score each valid penguin request with every loadable model from the latest refresh."""
    models = load_models(
        warehouse.spark, f"{RefreshJob(warehouse).models.current()}/models"
    )
    accepted_df, _ = validate_and_store_requests(warehouse, requests, "penguin")
    output_exprs = (
        "classes",
        "probabilities",
        "prediction",
        "array_max(probabilities) AS confidence",
    )
    inputs_df = repartition_for_scoring(
        accepted_df.select("request_id", *MEASUREMENTS), "request_id"
    )
    scored_df = score_many(inputs_df, models)
    return scored_df.selectExpr("request_id", "model", *output_exprs)


def penguin_multi_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save three classifiers, then score every valid penguin request with each."""
    raw_df = read_table(spark, data_dir, "penguin_raw")
    warehouse = Warehouse.scratch(spark)
    RefreshJob(warehouse).train(filter_labelled(raw_df))
    return score_with_saved_models(
        warehouse, read_table(spark, data_dir, "score_requests")
    )


def score_with_networks(
    warehouse: Warehouse, requests: DataFrame, networks: DataFrame
) -> DataFrame:
    """Score each valid penguin request with every loadable network, returning one row per pair.

    ``status`` is scored, or failed if the network produces no finite output for that request.
    Invalid requests are written to ``penguin_network_rejects``, and networks that fail to load to
    ``penguin_networks_skipped``. Raises ``RuntimeError`` if no network loads.
    """
    skipped_table = warehouse.table(
        "penguin_networks_skipped", "model_path string, reason string"
    )
    rejects_table = warehouse.table(
        "penguin_network_rejects",
        "request_id bigint, violations array<string>, body string",
    )

    def validate_networks() -> DataFrame:
        files_df = materialize(networks)
        skipped_table.replace(
            smoke_test_models(files_df, PROBE_VALUES, 1.0).where(
                col("status") == NOT_LOADED
            )
        )
        return materialize(
            files_df.join(skipped_table.read(), "model_path", "left_anti")
        )

    def validate_requests() -> DataFrame:
        penguin_requests_df = select_service_requests(
            requests, "penguin", carry=["service"]
        )
        inputs_df = materialize(with_model_inputs(penguin_requests_df, ["penguin"]))
        rejects_table.replace(inputs_df.where(isnull(INPUTS_COLUMN)))
        return inputs_df.where(isnotnull(INPUTS_COLUMN)).select(
            "request_id", INPUTS_COLUMN
        )

    loadable_df, valid_df = run_in_parallel(
        warehouse.spark, [validate_networks, validate_requests]
    )
    if loadable_df.isEmpty():
        raise RuntimeError("no network could be loaded")
    decoded = decode_scores("scores", "class_names")
    return score_with_all_models(valid_df, loadable_df).select(
        "request_id",
        col("model_path").alias("model"),
        "status",
        decoded["predicted_label"].alias("prediction"),
        *(
            decoded[name].alias(name)
            for name in ("confidence", "labels", "probabilities")
        ),
    )


def penguin_neural_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid penguin request with each externally trained network that loads."""
    networks_df = get_latest_files(read_table(spark, data_dir, "network_files"))
    requests_df = read_table(spark, data_dir, "score_requests")
    return score_with_networks(Warehouse.scratch(spark), requests_df, networks_df)
