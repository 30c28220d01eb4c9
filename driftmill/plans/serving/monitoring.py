"""Monitoring reports on the serving log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.operators import monitoring
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse

# High load on a single replica; the other scenarios in a load test are compared against it.
BASELINE_SCENARIO = "high"

_REPORT_SCHEMA = (
    "load_test_id bigint, scenario string, requests bigint, errors bigint, requests_per_s double, "
    "mean_ms double, p95_ms double, error_pct decimal(5,2), verdict string, "
    "error_pct_gain decimal(6,2)"
)


def serving_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per model version and class, and errors per model and error type."""
    return monitoring.call_counters(read_table(spark, data_dir, "serving_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative latency buckets, with sum and count, for each served model version."""
    return monitoring.latency_histogram(read_table(spark, data_dir, "serving_log"))


def latency_percentiles_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's p50, p95 and p99 latency to within a relative rank error of 0.0001."""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    log_df = read_table(spark, data_dir, "serving_log")
    return monitoring.latency_quantiles(log_df, ["model_name"], quantiles)


def write_load_test_report(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    """Summarise all load tests in the log, store the report and return it."""
    report_table = warehouse.table("load_test_results", _REPORT_SCHEMA)
    report_table.replace(
        monitoring.request_summary(
            log_df, "load_test_id", "scenario", BASELINE_SCENARIO
        )
    )
    return report_table.read()


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, latency, error rate and verdict for every scenario of every load test."""
    return write_load_test_report(
        Warehouse.scratch(spark), read_table(spark, data_dir, "serving_log")
    )
