"""Ingest forest cover records into the raw table, deduplicating by row hash across all loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    length,
    lit,
    size,
    unhex,
    zeroifnull,
)
from pyspark.sql.types import StructType

from driftmill.functions.columns import first_matching_label
from driftmill.functions.hashing import row_fingerprint
from driftmill.operators.batching import new_batch_name, select_older_half, stamp_batch
from driftmill.operators.cleaning import select_required_columns, normal_name
from driftmill.operators.gates import replay_growth_gate
from driftmill.operators.joins import select_rows_to_insert
from driftmill.operators.ordering import with_row_id
from driftmill.operators.profiling import group_counts
from driftmill.plans.cover.tables import RawCells
from driftmill.schemas import COVER_FIELDS
from driftmill.session import run_in_parallel, create_literal_df, materialize
from driftmill.sources.delimited import read_csv
from driftmill.sources.feeds import (
    POLL_LEDGER_SCHEMA,
    explode_rows,
    parse_bodies,
    get_unprocessed_polls,
)
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import INITIAL_LOAD, StoredTable, Warehouse

# Raw table constraints: maximum string lengths and allowed processing statuses.
MAX_FIELD_LENGTH, MAX_BATCH_ID_LENGTH = 90, 50
RAW_STATES = ("raw", "processed", "failed")

_FAILED_ARRAYS_SCHEMA = (
    "poll_id bigint, array_no int, sent array<string>, failure string"
)
LOAD_COUNTS_SCHEMA = (
    "poll_id bigint, batch_id string, usable boolean, received bigint, inserted bigint, "
    "duplicates bigint, failed bigint"
)


def counts_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of ingestion counts per poll or file, stored by load name."""
    return warehouse.table("cover_loads", LOAD_COUNTS_SCHEMA)


def _select_new_cells(
    cells: DataFrame, raw: StoredTable, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each ``data_hash`` not already in the raw table.

    Rows from the initial load have no stored hash and may contain duplicates.
    """
    loads = set(raw.loads())
    existing_hashes = raw.read(loads - {INITIAL_LOAD}).select("data_hash")
    if INITIAL_LOAD in loads:
        existing_hashes = existing_hashes.union(
            raw.read([INITIAL_LOAD]).select(row_fingerprint(COVER_FIELDS))
        )
    return select_rows_to_insert(
        cells, existing_hashes, "data_hash", order_by, repeats=INITIAL_LOAD in loads
    )


def _has_long_field() -> Column:
    return greatest(*map(length, COVER_FIELDS), lit(0)) > MAX_FIELD_LENGTH


def parse_polls(responses: DataFrame) -> DataFrame:
    """Parse responses into ``data`` and a ``usable`` flag, keeping ``body`` only if unusable."""
    return parse_bodies(responses, "data array<array<string>>").selectExpr(
        "poll_id",
        "batch_id",
        "received_at AS created_at",
        "content.data",
        "coalesce(size(content.data) > 0, false) AS usable",
        "if(size(content.data) > 0, NULL, body) AS body",
    )


def explode_cells(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per array, with its fields, ``data_hash`` and any ``failure``."""
    failure_conditions = {
        "null_array": isnull("sent"),
        "too_many_fields": size("sent") > len(COVER_FIELDS),
        "field_too_long": _has_long_field(),
    }
    cells = explode_rows(polls, COVER_FIELDS, ["poll_id", "batch_id", "created_at"])
    return cells.withColumns(
        {
            "data_hash": row_fingerprint(COVER_FIELDS),
            "failure": first_matching_label(failure_conditions),
        }
    )


def land_cover_feed(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append new cells from unprocessed polls and quarantine invalid polls and arrays.

    Also records row counts per poll. The raw table is written last, which commits the load.
    """
    raw = RawCells(warehouse)
    ledger = warehouse.table("cover_polls", POLL_LEDGER_SCHEMA)
    failed_arrays = warehouse.table("cover_failed_arrays", _FAILED_ARRAYS_SCHEMA)
    unprocessed, load_name = get_unprocessed_polls(responses, ledger, raw)
    polls = materialize(parse_polls(unprocessed))
    if polls.isEmpty():
        return
    outcomes = polls.withColumn("outcome", expr("if(usable, 'landed', 'unusable')"))
    cells = explode_cells(polls)
    order_by = ["poll_id", "array_no"]

    def assign_ids_to_new_cells() -> DataFrame:
        valid_cells = cells.where("failure IS NULL").drop("sent", "failure")
        first_id = raw.highest("raw_id", default=0)[0] + 1
        return with_row_id(
            _select_new_cells(valid_cells, raw, order_by), order_by, "raw_id", first_id
        )

    new_cells, *_ = run_in_parallel(
        warehouse.spark,
        [
            assign_ids_to_new_cells,
            lambda: ledger.append(outcomes, load_name),
            lambda: failed_arrays.append(cells.where("failure IS NOT NULL"), load_name),
        ],
    )
    counts = counts_table(warehouse)
    counts.append(
        _aggregate_poll_counts(polls, failed_arrays.read([load_name]), new_cells),
        load_name,
    )
    raw.append(new_cells.withColumn("processing_status", lit("raw")), load_name)
    for table in (ledger, failed_arrays, counts):
        table.compact()
    raw.compact(order_by="data_hash")


def _aggregate_poll_counts(
    polls: DataFrame, failed: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Aggregate row counts per poll. ``failed`` and ``inserted`` must have one row per array."""
    count_dfs = [
        polls.selectExpr("poll_id", "batch_id", "usable", "size(data) AS received"),
        failed.selectExpr("poll_id", "1 AS failed"),
        inserted.selectExpr("poll_id", "1 AS inserted"),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    poll_counts = unioned.groupBy("poll_id").agg(
        *(F.max(name).alias(name) for name in ("batch_id", "usable")),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("received", "inserted", "failed")
        ),
    )
    poll_counts = poll_counts.withColumn(
        "duplicates", expr("received - inserted - failed")
    )
    return poll_counts.select(StructType.fromDDL(LOAD_COUNTS_SCHEMA).names)


def read_cover_csv(
    spark: SparkSession, csv_paths: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read ``raw_id`` and the cover fields from the first existing CSV, normalising header names.

    If there is no ``raw_id`` column, increasing IDs are generated, with gaps between files.
    """
    df = read_csv(spark, csv_paths, line_breaks=multiline, position="_position")
    if "raw_id" not in map(normal_name, df.columns):
        df = df.withColumnRenamed("_position", "raw_id")
    cells = select_required_columns(df, ["raw_id", *COVER_FIELDS])
    return cells.withColumn("raw_id", col("raw_id").cast("bigint"))


def land_cover_rows(warehouse: Warehouse, cells: DataFrame) -> None:
    """Append new, valid cells as one batch and record the ingestion counts.

    Incoming ``raw_id`` values are offset by the maximum stored ``raw_id``.
    """
    raw = RawCells(warehouse)
    batch_id = new_batch_name()
    hashed = cells.withColumn("data_hash", row_fingerprint(COVER_FIELDS))
    new_cells = materialize(
        _select_new_cells(hashed, raw, ["raw_id"]).where(~_has_long_field())
    )
    received, failed = cells.agg(count("*"), count_if(_has_long_field())).first()
    counts = {
        "received": received,
        "failed": failed,
        "inserted": new_cells.count(),
        "usable": True,
    }
    counts |= {
        "batch_id": batch_id,
        "duplicates": received - failed - counts["inserted"],
    }
    counts_table(warehouse).append(
        create_literal_df(warehouse.spark, [counts], LOAD_COUNTS_SCHEMA), batch_id
    )

    new_raw_id = col("raw_id") + raw.highest("raw_id", default=0)[0]
    raw_rows = new_cells.withColumn("raw_id", new_raw_id).selectExpr(
        "*", "'raw' AS processing_status", "NULL AS poll_id", "NULL AS array_no"
    )
    raw.append(stamp_batch(raw_rows, batch_id=batch_id), batch_id)


def _first_poll_per_hash(polls: DataFrame) -> DataFrame:
    """Return the earliest ``poll_id`` per row hash, shuffling only those two columns."""
    valid_cells = explode_cells(polls).where("failure IS NULL")
    return valid_cells.groupBy(unhex("data_hash")).agg(
        F.min("poll_id").alias("poll_id")
    )


def audit_polls(responses: DataFrame) -> DataFrame:
    """Compute row counts per poll as if the whole feed were ingested into an empty table."""
    polls = materialize(parse_polls(responses.dropDuplicates(["poll_id"])).drop("body"))
    failed = explode_cells(polls).where("failure IS NOT NULL")
    return _aggregate_poll_counts(polls, failed, _first_poll_per_hash(polls))


def cover_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the older half of the cover feed, then the full feed, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    responses = read_table(spark, data_dir, "cover_feed")
    land_cover_feed(warehouse, select_older_half(responses, "poll_id"))
    land_cover_feed(warehouse, responses)
    cells = RawCells(warehouse).read()
    return cells.select("raw_id", "poll_id", "batch_id", "data_hash", *COVER_FIELDS)


def cover_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, inserted, duplicate and failed rows for each poll of the cover feed."""
    return audit_polls(read_table(spark, data_dir, "cover_feed"))


def cover_growth_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls at which enough new cells had accumulated to trigger training."""
    responses = read_table(spark, data_dir, "cover_feed")
    new_row_counts = group_counts(
        _first_poll_per_hash(parse_polls(responses)), ["poll_id"], "row_count"
    )
    poll_batches = responses.select("poll_id", "batch_id").distinct()
    return replay_growth_gate(poll_batches.join(new_row_counts, "poll_id"), "poll_id")
