"""Batch scoring for the forest cover model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftmill.ml.bundle import ModelBundle, TrainingSet, repartition_for_scoring
from driftmill.ml.registry import ModelRegistry, Run, new_run_id
from driftmill.plans.cover.conversion import cover_typed_rows
from driftmill.plans.cover.retraining import COVER_MODEL, cover_stages
from driftmill.plans.serving.requests import validate_and_store_requests
from driftmill.schemas import COVER_FIELDS
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse


def score_cover_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Score cover requests with the latest run's model. Rejected requests get a null prediction."""
    model = ModelRegistry(warehouse).load_newest(COVER_MODEL)
    accepted, rejected = validate_and_store_requests(warehouse, requests, "cover")
    scored = model.score(repartition_for_scoring(accepted, "request_id"))
    scored = scored.withColumn("classes", lit(model.bundle.classes))
    return scored.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "request_id", "accepted", "classes", "probabilities", "prediction AS predicted"
    )


def cover_type_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cover model on all typed cells, then score all cover requests."""
    warehouse = Warehouse.scratch(spark)
    cells = cover_typed_rows(spark, data_dir).select("raw_id", *COVER_FIELDS)
    model = ModelBundle.fit(TrainingSet.arrange(cells, "raw_id"), cover_stages())
    ModelRegistry(warehouse).record(Run(new_run_id(), COVER_MODEL, "cover", model))
    return score_cover_requests(
        warehouse, read_table(spark, data_dir, "score_requests")
    )
