"""Read-only access to the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema.

    Timestamps stored without a time zone are interpreted as UTC.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
