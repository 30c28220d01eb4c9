"""Tests for drift measures, quality gates and metrics using hand-verifiable cases."""

import math

import pytest

from driftmill.operators import metrics
from driftmill.plans.serving.monitoring import latency_percentiles_approximate
from tests.support import make_df, run_sql, collect_tuples


def test_classification_metrics(spark):
    predictions_df = make_df(
        spark, "truth int, guess int", [(0, 0), (0, 1), (1, 1), (1, 1), (None, 1)]
    )
    metrics_row = metrics.classification_metrics(
        predictions_df, "truth", "guess"
    ).first()
    assert tuple(metrics_row) == pytest.approx((4, 3, 0.75, 11 / 15, 0.8))


def test_regression_metrics(spark):
    predictions_df = make_df(
        spark, "truth int, guess double", [(1, 1.0), (2, 2.0), (3, 5.0), (4, math.nan)]
    )
    metrics_row = metrics.regression_metrics(predictions_df, "truth", "guess").first()
    assert tuple(metrics_row) == pytest.approx((3, math.sqrt(4 / 3), 2 / 3, -1))


def test_approximate_latency_percentiles_are_within_rank_error(spark, data_dir):
    durations = run_sql(
        data_dir,
        "SELECT model_name, list(duration_s ORDER BY duration_s) FROM serving_log "
        "WHERE isfinite(duration_s) AND duration_s >= 0 GROUP BY model_name",
    )
    sorted_durations = dict(zip(*(column.to_pylist() for column in durations.columns)))
    estimates = latency_percentiles_approximate(spark, data_dir).collect()
    assert {row.model_name: row.requests for row in estimates} == {
        k: len(v) for k, v in sorted_durations.items()
    }
    for name, count, *percentiles in estimates:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            low = math.floor((quantile - 0.001) * count)
            high = math.ceil((quantile + 0.001) * count)
            assert (
                sorted_durations[name][max(low, 1) - 1]
                <= value
                <= sorted_durations[name][min(high, count) - 1]
            )
