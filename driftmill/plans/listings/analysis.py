"""Data quality checks, drift detection and feature preparation for raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from driftmill.ml.bundle import ModelBundle
from driftmill.ml.features import OneHot
from driftmill.operators.batching import high_water_mark
from driftmill.operators.cleaning import drop_incomplete, is_complete
from driftmill.operators.drift import (
    batch_against_history,
    batch_profile,
    category_shift,
    mean_shift,
)
from driftmill.operators.gates import drift_gate, gate_counts, volume_gate
from driftmill.operators.profiling import null_profile
from driftmill.operators.splits import holdout_split
from driftmill.plans.listings.retraining import CATEGORICAL, NUMERIC
from driftmill.session import scratch_path
from driftmill.sources.tables import read_table


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each raw listing column."""
    return null_profile(read_table(spark, data_dir, "listing_raw"))


def listing_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean shift between the latest batch and earlier batches."""
    raw = read_table(spark, data_dir, "listing_raw")
    return mean_shift(raw, NUMERIC, high_water_mark(raw))


def listing_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total variation distance per categorical feature, latest vs. earlier batches."""
    raw = read_table(spark, data_dir, "listing_raw")
    return category_shift(raw, CATEGORICAL, high_water_mark(raw))


def listing_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest batch has drifted enough from history to trigger retraining."""
    raw = read_table(spark, data_dir, "listing_raw")
    profile = batch_profile(raw, NUMERIC, CATEGORICAL, gate_counts())
    return drift_gate(batch_against_history(profile, high_water_mark(raw)))


def listing_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest batch and the full table have enough rows for training."""
    raw = read_table(spark, data_dir, "listing_raw")
    return volume_gate(raw, is_complete(raw, ["price", *NUMERIC]))


def listing_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random train/test split, holding out exactly 20% (rounded up)."""
    raw = read_table(spark, data_dir, "listing_raw")
    holdout = holdout_split(raw, "listing_id")
    split = when(holdout.is_drawn, "test").otherwise("train")
    test_rows = lit(holdout.drawn_rows).cast("bigint")
    return raw.select(
        "listing_id", "batch_id", split.alias("split"), test_rows.alias("test_rows")
    )


def listing_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete listings as sparse vectors with a saved encoder fitted on earlier batches."""
    raw = read_table(spark, data_dir, "listing_raw")
    inputs = raw.select("listing_id", "batch_id", *NUMERIC, *CATEGORICAL)
    listings = drop_incomplete(inputs, NUMERIC)
    historical_listings = listings.where(col("batch_id") < high_water_mark(raw))
    encoder = OneHot(NUMERIC, CATEGORICAL).fit(historical_listings)
    path = scratch_path(spark, "listing-encoding")
    ModelBundle.of([encoder]).save(spark, path)
    encoded = ModelBundle.load(spark, path).transform(listings)
    return encoded.select(
        "listing_id", lit(encoder.size).alias("vector_size"), "positions", "entries"
    )
