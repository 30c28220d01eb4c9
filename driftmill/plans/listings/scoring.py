"""Batch scoring for the listing price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.ml.bundle import ModelBundle, TrainingSet, repartition_for_scoring
from driftmill.ml.registry import ModelRegistry, Run, new_run_id
from driftmill.plans.listings.cleaning import clean_listings
from driftmill.plans.listings.retraining import (
    PRICE_MODEL,
    price_stages,
    usable_listings,
)
from driftmill.plans.serving.requests import validate_and_store_requests
from driftmill.session import materialize_compactly
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse


def score_price_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Score listing requests with the production model. Rejected requests get a null price."""
    model = ModelRegistry(warehouse).load(PRICE_MODEL)
    accepted, rejected = validate_and_store_requests(warehouse, requests, "listing")
    scored = model.score(repartition_for_scoring(accepted, "request_id"))
    results = scored.unionByName(rejected, allowMissingColumns=True)
    return results.selectExpr(
        "request_id", "accepted", "model_version", "prediction predicted_price"
    )


def listing_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a price model on all clean listings, then score all listing requests."""
    warehouse = Warehouse.scratch(spark)
    listings = clean_listings(
        read_table(spark, data_dir, "listing_raw"), carry=["status"]
    )
    training_set = TrainingSet.arrange(
        materialize_compactly(usable_listings(listings)), "listing_id"
    )
    model = ModelBundle.fit(training_set, price_stages())
    ModelRegistry(warehouse).publish(Run(new_run_id(), PRICE_MODEL, "listing", model))
    return score_price_requests(
        warehouse, read_table(spark, data_dir, "score_requests")
    )
