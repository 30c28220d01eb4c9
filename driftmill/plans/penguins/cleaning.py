"""Raw and clean layers of the penguin data, both fully overwritten on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now

from driftmill.operators.cleaning import drop_incomplete, impute, replace_nan_with_null
from driftmill.operators.dictionary import label_encode
from driftmill.schemas import MEASUREMENTS, PENGUIN_RAW_SCHEMA, columns_ddl
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import StoredTable, Warehouse

KEY, LABEL = "penguin_id", "species"

PENGUIN_CLEAN_SCHEMA = (
    f"penguin_id bigint, species string, island string, {columns_ddl(MEASUREMENTS, 'double')}, "
    "sex string, study_year int, species_encoded int, processed_at timestamp"
)


def raw_table(warehouse: Warehouse) -> StoredTable:
    """Return the raw penguin table."""
    return warehouse.table("penguin_raw", PENGUIN_RAW_SCHEMA)


def clean_table(warehouse: Warehouse) -> StoredTable:
    """Return the clean penguin table."""
    return warehouse.table("penguin_clean", PENGUIN_CLEAN_SCHEMA)


def filter_complete_measurements(raw_df: DataFrame) -> DataFrame:
    """Keep rows that have all four measurements, with or without a species label."""
    return drop_incomplete(raw_df, MEASUREMENTS)


def filter_labelled(raw_df: DataFrame) -> DataFrame:
    """Keep rows that have a species label and all four measurements."""
    return drop_incomplete(raw_df, [LABEL, *MEASUREMENTS])


def refresh_clean(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite and return the clean table, and save its label mapping and feature list."""
    labelled_df = filter_labelled(raw_df)
    imputed_df = impute(labelled_df, {"sex": "Unknown"}, medians=["study_year"])
    encoded_df, mapping_df = label_encode(imputed_df, LABEL, "species_encoded", KEY)
    table = clean_table(warehouse)
    table.replace(encoded_df.withColumn("processed_at", now()))
    with warehouse.editions("penguin_encoding").new() as output_dir:
        mapping_df.write.parquet(f"{output_dir}/label_mapping")
        warehouse.files.write_json(f"{output_dir}/features.json", MEASUREMENTS)
    return table.read()


def refresh_tables(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Overwrite the raw table (NaN becomes null), then the clean table; raise if it is empty."""
    raw = raw_table(warehouse)
    raw.replace(replace_nan_with_null(source_df))
    clean_df = refresh_clean(warehouse, raw.read())
    if clean_df.isEmpty():
        raise ValueError("no bird has a species and all measurements")
    return clean_df


def penguin_clean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table: drop incomplete rows, impute sex and year, and encode the label."""
    raw_df = read_table(spark, data_dir, "penguin_raw")
    return refresh_clean(Warehouse.scratch(spark), raw_df).drop("processed_at")
