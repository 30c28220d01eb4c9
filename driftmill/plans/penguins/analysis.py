"""Exploratory analysis and feature preparation for the penguin dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, lower

from driftmill.ml.bundle import ModelBundle
from driftmill.ml.features import Indicators, Numbers, Standardize
from driftmill.ml.stages import FEATURES
from driftmill.operators.profiling import (
    correlation_matrix,
    histogram,
    layer_stats,
    share_of_total,
)
from driftmill.plans.penguins.cleaning import (
    KEY,
    LABEL,
    filter_labelled,
    filter_complete_measurements,
)
from driftmill.schemas import MEASUREMENTS
from driftmill.session import scratch_path
from driftmill.sources.tables import read_table

CATEGORICAL_COLUMNS = ("island", "sex")


def penguin_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of numeric columns using pairwise complete observations."""
    return correlation_matrix(
        read_table(spark, data_dir, "penguin_raw"), [*MEASUREMENTS, "study_year"]
    )


def penguin_class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measurement histograms with 20 equal-width bins over each species' own range."""
    raw = read_table(spark, data_dir, "penguin_raw")
    return histogram(filter_labelled(raw), MEASUREMENTS, LABEL)


def penguin_species_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each species in the clean data."""
    raw = read_table(spark, data_dir, "penguin_raw")
    return share_of_total(filter_labelled(raw), [LABEL], {"percentage": [LABEL]})


def penguin_layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, distinct counts, means and time ranges of the raw and clean layers."""
    raw = read_table(spark, data_dir, "penguin_raw")
    return layer_stats(
        {"raw": raw, "clean": filter_labelled(raw)},
        distinct={"unique_species": lower(LABEL), "unique_islands": lower("island")},
        means={
            "avg_bill_length": "bill_length_mm",
            "avg_flipper_length": "flipper_length_mm",
        },
        time_column="created_at",
    )


def penguin_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode island and sex as named 0/1 indicators and save the encoder for later scoring."""
    penguins = read_table(spark, data_dir, "penguin_raw")
    encoder = ModelBundle.of([Indicators(CATEGORICAL_COLUMNS).fit(penguins)])
    encoder.save(spark, scratch_path(spark, "penguin-indicators"))
    return encoder.transform(penguins).select(
        KEY,
        lit(encoder.metadata["features"])
        .cast("array<string>")
        .alias("indicator_names"),
        col(FEATURES).cast("array<int>").alias("indicators"),
    )


def with_standardized_features(penguins: DataFrame) -> DataFrame:
    """Add standardised measurements as ``features``, fitting the scaler on ``is_training`` rows."""
    assembled = Numbers(MEASUREMENTS).transform(penguins)
    return Standardize().fit(assembled.where("is_training")).transform(assembled)


def penguin_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for rows with complete measurements, fitting only on labelled rows."""
    raw = read_table(spark, data_dir, "penguin_raw")
    penguins = filter_complete_measurements(raw).withColumn(
        "is_training", isnotnull(LABEL)
    )
    output_names = [f"{name.rpartition('_')[0]}_z" for name in MEASUREMENTS]
    z_scores = (
        get(FEATURES, index).alias(name) for index, name in enumerate(output_names)
    )
    return with_standardized_features(penguins).select(KEY, "is_training", *z_scores)
