"""Counters, latency metrics and load-test results computed from a serving log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from driftmill.functions.columns import first_matching_label
from driftmill.functions.numbers import finite_or_null, percentage
from driftmill.operators.joins import fits_broadcast, join_lookup
from driftmill.operators.ordering import contains_rank, nearest_rank, value_ranks
from driftmill.operators.profiling import group_counts
from driftmill.session import materialize

# Standard upper bounds for request-duration histogram buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
# Error percentage thresholds below which a load test is rated "ok" or "warn".
ERROR_PCT_OK, ERROR_PCT_WARN = 1, 5

_MODEL_VERSION_COLUMNS = ("model_name", "model_version")


def _valid_duration() -> Column:
    """Return ``duration_s`` if it is finite and non-negative, otherwise null."""
    return when(col("duration_s") >= 0, finite_or_null("duration_s"))


def call_counters(log_df: DataFrame) -> DataFrame:
    """Count predictions per version and class, and errors per model and type, as ``total``."""
    calls = log_df.selectExpr(
        "if(error_type IS NULL, 'predictions', 'errors') AS counter",
        "model_name",
        "if(error_type IS NULL, model_version, NULL) AS model_version",
        "coalesce(error_type, prediction) AS label",
    )
    return group_counts(calls, calls.columns, "total")


def version_totals(log_df: DataFrame) -> DataFrame:
    """Aggregate predictions, errors, successful call durations and last call time per version.

    Supports streaming DataFrames.
    """
    success_duration = when(isnull("error_type"), _valid_duration())
    return log_df.groupBy(*_MODEL_VERSION_COLUMNS).agg(
        count_if(isnull("error_type")).alias("predictions"),
        count("error_type").alias("errors"),
        count(success_duration).alias("duration_count"),
        zeroifnull(F.sum(success_duration)).alias("duration_sum"),
        F.max("logged_at").alias("last_logged_at"),
    )


def latency_histogram(
    log_df: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute cumulative latency buckets, count and sum for each version's successful calls."""
    buckets = [(str(bound), f"count_if(duration_s <= {bound}D)") for bound in bounds]
    bucket_structs = ", ".join(
        f"named_struct('upper_bound', '{name}', 'bucket_count', {count_expr})"
        for name, count_expr in [*buckets, ("+Inf", "count(*)")]
    )
    totals = (
        log_df.where(isnull("error_type") & isnotnull(_valid_duration()))
        .groupBy(*_MODEL_VERSION_COLUMNS)
        .agg(
            expr(f"array({bucket_structs}) AS buckets"),
            count("*").alias("duration_count"),
            F.sum("duration_s").alias("duration_sum"),
        )
    )
    return totals.selectExpr(
        *_MODEL_VERSION_COLUMNS, "inline(buckets)", "duration_count", "duration_sum"
    )


def latency_quantiles(
    log_df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate named latency quantiles using mergeable sketches. ``requests`` is an exact count."""
    estimates = percentile_approx(
        "duration_s", list(quantiles.values()), round(1 / rank_error)
    )
    aggregated = (
        log_df.where(isnotnull(_valid_duration()))
        .groupBy(*by)
        .agg(count("*").alias("requests"), estimates.alias("estimates"))
    )
    quantile_cols = (
        get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated.select(*by, "requests", *quantile_cols)


def request_summary(
    log_df: DataFrame, test_col: str, scenario_col: str, baseline: str
) -> DataFrame:
    """Compute throughput, mean and exact p95 latency, error rate and verdict per test and scenario.

    ``error_pct_gain`` is the error percentage of the same test's ``baseline`` scenario minus that
    of the current scenario.
    """
    keys = [test_col, scenario_col]
    calls = log_df.dropna(subset=keys).withColumn("duration", _valid_duration())
    totals = materialize(
        calls.groupBy(*keys)
        .agg(
            count("*").alias("requests"),
            count("error_type").alias("errors"),
            expr(
                "(unix_micros(max(logged_at)) - unix_micros(min(logged_at))) / 1e6 AS seconds"
            ),
            count("duration").alias("timed"),
            expr("avg(duration) * 1000 AS mean_ms"),
        )
        .withColumn("error_pct", percentage("errors", "requests"))
    )
    can_broadcast = fits_broadcast(totals)
    ranks = value_ranks(calls, "duration", keys)
    p95 = (
        join_lookup(
            ranks,
            totals.select(*keys, "timed"),
            keys,
            "inner",
            ["duration"],
            can_broadcast,
        )
        .where(contains_rank(nearest_rank(col("timed"), 95)))
        .selectExpr(*keys, "duration * 1000 AS p95_ms")
    )
    baselines = totals.where(col(scenario_col) == baseline).selectExpr(
        test_col, "error_pct AS baseline"
    )
    with_baseline = join_lookup(
        totals, baselines, [test_col], "left", [scenario_col], can_broadcast
    )
    error_pct = col("error_pct")
    verdicts = {"ok": error_pct < ERROR_PCT_OK, "warn": error_pct < ERROR_PCT_WARN}
    return with_baseline.join(p95, keys, "left").select(
        *keys,
        "requests",
        "errors",
        try_divide("requests", "seconds").alias("requests_per_s"),
        "mean_ms",
        "p95_ms",
        "error_pct",
        first_matching_label(verdicts, "fail").alias("verdict"),
        (col("baseline") - error_pct).alias("error_pct_gain"),
    )
