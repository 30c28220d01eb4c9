"""Batch scoring for the readmission risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.functions.text import map_values
from driftmill.ml.bundle import ModelBundle, TrainingSet, repartition_for_scoring
from driftmill.ml.labels import binary_outcome
from driftmill.ml.registry import ModelRegistry, Run, ServedModel, new_run_id
from driftmill.ml.training import Stages
from driftmill.plans.encounters.cleaning import clean_encounters
from driftmill.plans.encounters.retraining import READMISSION_MODEL, readmission_stages
from driftmill.plans.serving.requests import validate_and_store_requests
from driftmill.schemas import ENCOUNTER_NUMERIC_FIELDS
from driftmill.session import materialize
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse

# Display label for each predicted class.
RISK_LEVELS = {0: "Low Risk (>30 days or No)", 1: "High Risk (<30 days)"}


def publish_risk_model(
    warehouse: Warehouse, raw: DataFrame, stages: Stages | None = None
) -> int:
    """Fit and publish a model on the training split, and return the new production version."""
    encounters = clean_encounters(raw).where("split = 'train' AND outcome IS NOT NULL")
    training_set = TrainingSet.arrange(
        materialize(encounters.select("line_no", "outcome", *ENCOUNTER_NUMERIC_FIELDS)),
        "line_no",
    )
    model = ModelBundle.fit(training_set, stages or readmission_stages())
    run_id = new_run_id()
    return ModelRegistry(warehouse).publish(
        Run(run_id, READMISSION_MODEL, "readmission", model)
    )


def assess_risk(model: ServedModel, accepted: DataFrame) -> DataFrame:
    """Predict the early readmission probability and risk level for validated requests."""
    scored = model.score(accepted).withColumns(binary_outcome(model.bundle.classes))
    return scored.select(
        "request_id",
        "prediction",
        "probability",
        map_values("prediction", RISK_LEVELS).alias("risk_level"),
        "model_version",
        "model_stage",
    )


def score_risk_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Score valid readmission requests with the production model and quarantine the rest."""
    model = ModelRegistry(warehouse).load(READMISSION_MODEL)
    accepted, _ = validate_and_store_requests(warehouse, requests, "readmission")
    return assess_risk(model, repartition_for_scoring(accepted, "request_id"))


def readmission_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a readmission model, then score all valid readmission requests."""
    warehouse = Warehouse.scratch(spark)
    publish_risk_model(warehouse, read_table(spark, data_dir, "encounter_raw"))
    return score_risk_requests(warehouse, read_table(spark, data_dir, "score_requests"))
