"""Summaries, sampling and training data preparation for the raw forest cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from driftmill.functions.text import map_values
from driftmill.ml.labels import balanced_weight, class_sizes
from driftmill.operators.profiling import table_summary
from driftmill.operators.splits import sample_slices, stratified_split
from driftmill.operators.validation import FieldRule, validate_rows
from driftmill.plans.cover.conversion import KNOWN_LABELS, LABEL
from driftmill.plans.cover.landing import (
    MAX_BATCH_ID_LENGTH,
    MAX_FIELD_LENGTH,
    RAW_STATES,
)
from driftmill.schemas import COVER_FEATURES
from driftmill.sources.tables import read_table


def _read_labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells whose raw label exactly matches a known class."""
    cells_df = read_table(spark, data_dir, "cover_raw")
    labelled_df = cells_df.where(col(LABEL).isin(*map(str, KNOWN_LABELS)))
    return labelled_df.select("raw_id", col(LABEL).try_cast("int"))


def cover_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, batch count and last update time."""
    return table_summary(
        read_table(spark, data_dir, "cover_raw"), "batch_id", "created_at"
    )


def cover_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells that violate length or status constraints, or have a label warning."""
    rules = [
        *(
            FieldRule(name, required=False, max_length=MAX_FIELD_LENGTH)
            for name in COVER_FEATURES
        ),
        FieldRule("batch_id", max_length=MAX_BATCH_ID_LENGTH),
        FieldRule("processing_status", required=False, allowed=RAW_STATES),
        FieldRule(
            LABEL,
            "whole",
            low=min(KNOWN_LABELS),
            high=max(KNOWN_LABELS),
            warn_only=True,
        ),
    ]
    validated_df = validate_rows(read_table(spark, data_dir, "cover_raw"), rules)
    results_df = validated_df.select(
        "raw_id", "batch_id", "accepted", "violations", "warnings"
    )
    return results_df.where("size(violations) + size(warnings) > 0")


def cover_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, exact 80/20 random train/test split, stratified by class."""
    cells_df = _read_labelled_cells(spark, data_dir)
    test_sample = stratified_split(cells_df, "raw_id", LABEL)
    split = when(test_sample.is_drawn, "test").otherwise("train")
    return cells_df.withColumns(
        {"split": split, "class_test_rows": test_sample.stratum_quota}
    )


def cover_balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weight for each cell so that all classes contribute equally to training."""
    cells_df = _read_labelled_cells(spark, data_dir)
    class_counts = class_sizes(cells_df, LABEL)
    class_rows = map_values(LABEL, class_counts).cast("bigint")
    return cells_df.withColumns(
        {"class_rows": class_rows, "weight": balanced_weight(LABEL, class_counts)}
    )


def cover_slice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ordered table into ten equal slices and flag an exact 10% random sample of each."""
    return sample_slices(
        read_table(spark, data_dir, "cover_raw").select("raw_id"), "raw_id"
    )
