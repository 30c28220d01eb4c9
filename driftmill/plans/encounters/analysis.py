"""Profile raw encounters: distinct column values and dataset split proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.functions.hashing import hash_bucket
from driftmill.operators.profiling import distinct_values, share_of_total
from driftmill.operators.splits import hash_split
from driftmill.schemas import ENCOUNTER_FIELDS
from driftmill.sources.tables import read_table


def encounter_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign encounters to a hash-based 80/10/10 split that is stable as the data grows."""
    encounters = (
        read_table(spark, data_dir, "encounter_raw")
        .select("line_no", "encounter_id")
        .dropna()
    )
    return encounters.withColumns(
        {"bucket": hash_bucket("encounter_id"), "split": hash_split("encounter_id")}
    )


def encounter_batch_split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per batch and split, with percentages to check the split ratios."""
    raw = read_table(spark, data_dir, "encounter_raw")
    encounters = raw.withColumn("split", hash_split("encounter_id"))
    group_keys = ["batch_id", "split"]
    return share_of_total(
        encounters, group_keys, {"pct_of_total": group_keys, "split_pct": ["split"]}
    )


def encounter_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each non-ID column to expose sentinels and spelling variants."""
    profile_columns = [
        name for name in ENCOUNTER_FIELDS if name not in ("encounter_id", "patient_nbr")
    ]
    return distinct_values(
        read_table(spark, data_dir, "encounter_raw"), profile_columns
    )
