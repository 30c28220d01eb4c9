"""Write responses to the serving log, which feeds the counters and is subject to retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from driftmill.functions.text import map_values
from driftmill.ml.networks import FAILED, SCORED
from driftmill.operators.ordering import with_row_id
from driftmill.plans.serving.requests import INVALID
from driftmill.schemas import SERVING_LOG_SCHEMA
from driftmill.sources.warehouse import StoredTable, Warehouse


def serving_log(warehouse: Warehouse) -> StoredTable:
    """Return the log table of all requests routed to a model."""
    return warehouse.table("serving_log", SERVING_LOG_SCHEMA)


def to_log_records(responses_df: DataFrame) -> DataFrame:
    """Build log records, without a ``log_id``, for valid requests that have a model name."""
    status = col("status")
    error_type = map_values("status", {FAILED: "prediction_error"}, "model_not_loaded")
    null_cols = dict.fromkeys(("duration_s", "load_test_id", "scenario"), lit(None))
    routed_df = responses_df.where((status != INVALID) & isnotnull("model_name"))
    derived_cols = {
        "error_type": when(status != SCORED, error_type),
        "logged_at": col("received_at"),
    }
    return routed_df.withColumns(derived_cols | null_cols)


def append_to_log(warehouse: Warehouse, responses_df: DataFrame, load_id: str) -> None:
    """Append responses to the log with new IDs, unless ``load_id`` has ever been logged."""
    log_table = serving_log(warehouse)
    attempt_marker = warehouse.path("serving_log_attempts", load_id)
    # Only retries need to check the log's load history.
    if not warehouse.files.exists(attempt_marker):
        warehouse.files.create(attempt_marker)
    elif log_table.has_held(load_id):
        return
    first_id = log_table.highest("log_id", default=0)[0] + 1
    log_table.append(
        with_row_id(to_log_records(responses_df), ["request_id"], "log_id", first_id),
        load_id,
    )
    log_table.compact()
