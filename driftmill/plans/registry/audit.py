"""A smoke test of every saved model in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from driftmill.functions.columns import first_matching_label
from driftmill.ml.networks import NO_FILE, SCORED, get_latest_files, smoke_test_models
from driftmill.ml.registry import ModelRegistry
from driftmill.operators.joins import join_lookup
from driftmill.operators.versions import resolve_versions
from driftmill.schemas import MEASUREMENTS
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse

# Smoke test input: typical penguin values. All other features default to 1.
PROBE_VALUES = {**dict(zip(MEASUREMENTS, (44.5, 17.1, 200, 4200))), "year": 2008}

_AUDIT_SCHEMA = (
    "version_id bigint, model_name string, model_version bigint, stage string, serving boolean, "
    "file_id bigint, status string, probe_outputs array<double>, reason string"
)


def audit_models(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Smoke test each version's latest model file with a probe row; write and return the report.

    ``status`` is no_run, no_file, not_loaded, failed or ok, and a broken file has a ``reason``.
    ``serving`` marks the version that unpinned requests are routed to. Each file is loaded once,
    even if several versions share it. The registry is not modified.
    """
    registry = ModelRegistry(warehouse)
    versions_df = registry.versions.read()
    runs_df = registry.runs.read().selectExpr("run_id", "model_path", "true AS has_run")
    version_paths_df = join_lookup(
        versions_df, runs_df, ["run_id"], "left", ["version_id"]
    )
    referenced_files_df = get_latest_files(files_df).join(
        version_paths_df.select("model_path").distinct(), "model_path", "semi"
    )
    # Model files are small but slow to load, so size-based partitioning would give too few tasks.
    num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    results_df = smoke_test_models(
        referenced_files_df.repartition(num_partitions, "model_path"),
        PROBE_VALUES,
        default=1.0,
    )
    results_df = results_df.join(
        referenced_files_df.select("model_path", "file_id"), "model_path"
    )

    serving_df = resolve_versions(versions_df).selectExpr(
        "version_id", "true AS serving"
    )
    audit_df = join_lookup(
        version_paths_df, results_df, ["model_path"], "left", ["version_id"]
    )
    status_conditions = {
        "no_run": isnull("has_run"),
        NO_FILE: isnull("file_id"),
        "ok": col("status") == SCORED,
    }
    report_table = warehouse.table("model_audit", _AUDIT_SCHEMA)
    report_table.replace(
        audit_df.join(serving_df, "version_id", "left")
        .fillna({"serving": False})
        .withColumn(
            "status", coalesce(first_matching_label(status_conditions), "status")
        )
        .withColumnRenamed("scores", "probe_outputs")
    )
    return report_table.read()


def registry_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registered version's saved model exists, loads and produces output."""
    warehouse = Warehouse.scratch(spark, data_dir, "model_runs", "model_versions")
    return audit_models(warehouse, read_table(spark, data_dir, "model_files")).drop(
        "reason"
    )
