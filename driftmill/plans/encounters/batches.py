"""Seed the raw encounter table and split its backlog into batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from driftmill.operators.batching import (
    BATCH_SIZE,
    assign_batches,
    high_water_mark,
    in_next_batch,
)
from driftmill.schemas import ENCOUNTER_FILE_SCHEMA, ENCOUNTER_RAW_SCHEMA
from driftmill.sources.delimited import read_csv
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import KeyedTable, Warehouse

# The backlog is processed in lexicographic ID order, so "10" sorts before "9".
_BACKLOG_ORDER = ("encounter_id", "line_no")


def raw_table(warehouse: Warehouse) -> KeyedTable:
    """Return the raw encounter table. Seeded rows have a null ``batch_id`` until batched."""
    return warehouse.keyed_table(
        "encounter_raw", ENCOUNTER_RAW_SCHEMA, "line_no"
    ).ensure()


def seed_encounters(
    warehouse: Warehouse, csv_paths: Sequence[str], multiline: bool = True
) -> bool:
    """Seed the raw table, if empty, from the first existing CSV. Return whether it was seeded."""
    table = warehouse.table("encounter_raw", ENCOUNTER_FILE_SCHEMA).ensure()
    encounters = read_csv(
        warehouse.spark, csv_paths, ENCOUNTER_FILE_SCHEMA, line_breaks=multiline
    )
    return table.seed_if_empty(encounters)


def ensure_batch_column(warehouse: Warehouse) -> bool:
    """Add ``batch_id`` to the raw table (null in existing rows). Return whether it was missing."""
    return "batch_id" in raw_table(warehouse).add_missing_columns()


def tag_next_batch(warehouse: Warehouse, batch_id: int, size: int = BATCH_SIZE) -> bool:
    """Atomically assign ``batch_id`` to the next unbatched encounters. Return whether any existed.

    Only the rows in the batch are written, regardless of backlog size.
    """
    raw = raw_table(warehouse)
    encounters = raw.read()
    if encounters.where("batch_id IS NULL").isEmpty():
        return False
    batch = encounters.where(in_next_batch(encounters, _BACKLOG_ORDER, size))
    raw.upsert(batch.withColumn("batch_id", lit(batch_id)))
    return True


def encounter_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next 15,000 unbatched encounters to a new batch and return all assignments."""
    warehouse = Warehouse.scratch(spark, data_dir, "encounter_raw")
    raw = raw_table(warehouse)
    batch_id = high_water_mark(raw.read(), default=0) + 1
    tag_next_batch(warehouse, batch_id)
    is_new = f"batch_id <=> {batch_id} AS newly_tagged"
    return raw.read().selectExpr("line_no", "encounter_id", "batch_id", is_new)


def encounter_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all unbatched encounters to consecutive new batches of 15,000 rows."""
    raw = read_table(spark, data_dir, "encounter_raw")
    encounters = raw.select("line_no", "encounter_id", "batch_id")
    return assign_batches(encounters, list(map(asc_nulls_last, _BACKLOG_ORDER)))
