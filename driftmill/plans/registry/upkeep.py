"""Registry and log maintenance: referential integrity checks, cascading deletes and retention."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from driftmill.ml.registry import ModelRegistry
from driftmill.operators.batching import apply_retention
from driftmill.operators.joins import drop_orphans, find_orphans
from driftmill.operators.runs import FAILED, KILLED, is_trained_on
from driftmill.schemas import SOURCE_SCHEMAS
from driftmill.session import run_in_parallel
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import StoredTable, Warehouse

RETENTION_DAYS = 30
# Fixed cleanup time for the named queries, so their results do not depend on the current date.
CLEANUP_TIME = datetime(2025, 7, 1, tzinfo=UTC)

_PRIMARY_KEYS = {
    "model_runs": "run_id",
    "model_versions": "version_id",
    "holdout_scores": "score_id",
    "serving_log": "log_id",
}
_RUN_CHILD_TABLES = ("model_versions", "holdout_scores")
# Table name -> (timestamp column, number of retention periods to keep).
_RETENTION_RULES = {"serving_log": ("logged_at", 1), "model_runs": ("created_at", 2)}


def _get_table(warehouse: Warehouse, name: str) -> StoredTable:
    registry = ModelRegistry(warehouse)
    registry_tables = {"model_runs": registry.runs, "model_versions": registry.versions}
    return registry_tables.get(name) or warehouse.table(name, SOURCE_SCHEMAS[name])


def _list_table_rows(warehouse: Warehouse, expr_by_table: dict[str, str]) -> DataFrame:
    """Return the table name, primary key and an extra expression for each row of these tables."""
    table_dfs = [
        _get_table(warehouse, name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name", f"string({_PRIMARY_KEYS[name]}) AS row_key", expr
        )
        for name, expr in expr_by_table.items()
    ]
    return reduce(DataFrame.union, table_dfs)


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions and scores with a missing run, and cover runs with a missing batch."""
    read_source = partial(read_table, spark, data_dir)
    runs_df = read_source("model_runs")
    relations = {
        "version_run": (read_source("model_versions"), runs_df, "run_id", "version_id"),
        "score_run": (read_source("holdout_scores"), runs_df, "run_id", "score_id"),
        "run_batch": (
            runs_df.where(is_trained_on("cover")),
            read_source("cover_raw"),
            "batch_id",
            "run_id",
        ),
    }

    def find_relation_orphans(relation: str) -> DataFrame:
        child_df, parent_df, foreign_key, child_key = relations[relation]
        return find_orphans(child_df, parent_df, foreign_key, child_key).selectExpr(
            f"'{relation}' AS relation",
            f"string({child_key}) AS child_key",
            f"{foreign_key} AS missing_key",
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(find_relation_orphans, name) for name in relations]
        ),
    )


def delete_failed_runs(warehouse: Warehouse) -> None:
    """Delete failed and killed runs, along with all orphaned versions and scores.

    Runs are deleted last, so an interruption does not break referential integrity.
    """
    runs_table = _get_table(warehouse, "model_runs")
    retained_runs_df = runs_table.read().where(
        isnull("status") | ~col("status").isin(FAILED, KILLED)
    )

    def delete_orphans(name: str) -> None:
        child_table = _get_table(warehouse, name)
        child_table.replace(
            drop_orphans(
                child_table.read(), retained_runs_df, "run_id", _PRIMARY_KEYS[name]
            )
        )

    run_in_parallel(
        warehouse.spark, [partial(delete_orphans, name) for name in _RUN_CHILD_TABLES]
    )
    runs_table.replace(retained_runs_df)


def failed_run_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs, versions and scores that remain after a cascading delete of failed runs."""
    table_names = ("model_runs", *_RUN_CHILD_TABLES)
    warehouse = Warehouse.scratch(spark, data_dir, *table_names)
    delete_failed_runs(warehouse)
    return _list_table_rows(warehouse, dict.fromkeys(table_names, "run_id"))


def delete_expired(
    warehouse: Warehouse, now: datetime, days_to_keep: int = RETENTION_DAYS
) -> None:
    """Delete serving records older than ``days_to_keep``, and runs older than twice that."""

    def delete_expired_rows(name: str) -> None:
        table, (time_column, periods) = (
            _get_table(warehouse, name),
            _RETENTION_RULES[name],
        )
        table.replace(
            apply_retention(table.read(), time_column, periods * days_to_keep, now)
        )

    run_in_parallel(
        warehouse.spark,
        [partial(delete_expired_rows, name) for name in _RETENTION_RULES],
    )


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CLEANUP_TIME,
    days_to_keep: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the serving records and runs that remain after applying retention as of ``now``."""
    warehouse = Warehouse.scratch(spark, data_dir, *_RETENTION_RULES)
    delete_expired(warehouse, now, days_to_keep)
    time_exprs = {
        name: f"{column} AS row_time" for name, (column, _) in _RETENTION_RULES.items()
    }
    return _list_table_rows(warehouse, time_exprs)
