"""End-to-end forest cover load: ingest, convert and report row counts per poll or file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from driftmill.operators.batching import select_older_half
from driftmill.operators.ordering import running_sums
from driftmill.plans.cover.conversion import convert_pending
from driftmill.plans.cover.landing import (
    LOAD_COUNTS_SCHEMA,
    counts_table,
    land_cover_feed,
    land_cover_rows,
)
from driftmill.plans.cover.tables import RawCells
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import StoredTable, Warehouse


def reports_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of post-conversion counts and cumulative raw rows per poll or file.

    ``failed`` rows were rejected at ingestion. ``unconverted`` rows are in the raw table but were
    not converted to typed rows.
    """
    schema = (
        f"{LOAD_COUNTS_SCHEMA}, converted bigint, unconverted bigint, table_rows bigint"
    )
    return warehouse.table("cover_load_reports", schema)


def _write_load_reports(warehouse: Warehouse) -> None:
    """Write missing reports for completed loads. An interrupted run can leave several pending."""
    raw = RawCells(warehouse)
    counts = counts_table(warehouse)
    reports = reports_table(warehouse)
    loads = raw.loads()
    unreported_loads = set(counts.loads()) - set(reports.loads())
    for load_name in (name for name in loads if name in unreported_loads):
        (prior_row_count,) = reports.highest("table_rows")
        if prior_row_count is None:
            prior_row_count = raw.read(loads[: loads.index(load_name)]).count()
        by_poll = raw.read([load_name]).groupBy(col("poll_id").alias("_poll"))
        converted = by_poll.agg(
            expr("count_if(processing_status = 'processed') AS converted")
        )
        polls = counts.read([load_name]).join(
            converted, expr("poll_id <=> _poll"), "left"
        )
        running_totals = running_sums(
            polls.fillna(0, ["converted"]), ["poll_id"], {"growth": "inserted"}
        )
        metric_exprs = (
            "inserted - converted AS unconverted",
            f"growth + {prior_row_count} AS table_rows",
        )
        reports.append(running_totals.selectExpr("*", *metric_exprs), load_name)
    reports.compact()


def load_cover_feed(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> None:
    """Ingest new polls, convert their cells and record row counts. The load is idempotent."""
    land_cover_feed(warehouse, responses)
    convert_pending(warehouse, strict)
    _write_load_reports(warehouse)


def load_cover_rows(warehouse: Warehouse, cells: DataFrame) -> None:
    """Ingest a file's cells (with ``raw_id``), convert in strict mode and record row counts."""
    land_cover_rows(warehouse, cells)
    convert_pending(warehouse, strict=True)
    _write_load_reports(warehouse)


def cover_incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cover feed into the seeded raw table in two runs and return counts per poll."""
    warehouse = Warehouse.scratch(spark, data_dir, "cover_raw", "area_codes")
    responses = read_table(spark, data_dir, "cover_feed")
    load_cover_feed(warehouse, select_older_half(responses, "poll_id"))
    load_cover_feed(warehouse, responses)
    return reports_table(warehouse).read()
