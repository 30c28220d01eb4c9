"""Tests for recording, registering, promoting and loading models."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from driftmill.ml.bundle import ModelBundle, TrainingSet
from driftmill.ml.features import Indicators, Numbers
from driftmill.ml.labels import OnlyClass
from driftmill.ml.registry import ModelRegistry, Run
from driftmill.plans.penguins.serving import (
    score_with_production_models,
    serve_registered_model,
)
from driftmill.plans.serving.log import serving_log
from driftmill.schemas import MEASUREMENTS, SCORE_REQUESTS_SCHEMA
from tests.support import make_df, collect_tuples


def run(run_id, **metrics):
    """Build a run whose model predicts the run ID for every row."""
    return Run(run_id, "m", "test", ModelBundle.of([OnlyClass([run_id])]), metrics)


@pytest.fixture
def registry(warehouse):
    return ModelRegistry(warehouse)


def get_stages_by_run(registry):
    return dict(collect_tuples(registry.versions.read(), "run_id", "stage"))


def test_publish_archives_previous_version_and_is_idempotent(spark, registry):
    assert [registry.publish(run(run_id)) for run_id in "abb"] == [1, 2, 2]
    assert get_stages_by_run(registry) == {"a": "Archived", "b": "Production"}
    scored = registry.load("m").score(spark.range(1)).first()
    assert (scored.prediction, scored.model_version, scored.model_stage) == (
        "b",
        2,
        "Production",
    )
    assert registry.load("m", version=1).run_id == "a"
    assert registry.load_newest("m").run_id == "b"


def test_load_reports_missing_version_and_supports_staging_fallback(registry):
    registry.publish(run("a"), "Staging")
    with pytest.raises(LookupError, match="m has no Production version"):
        registry.load("m")
    with pytest.raises(LookupError, match="m has no version 7"):
        registry.load("m", version=7)
    assert registry.load("m", ["Production", "Staging"]).stage == "Staging"


def test_challenger_promotion_requires_over_five_percent_rmse_improvement(
    spark, registry
):
    def challenge_twice(run_id, rmse):
        registry.record(run(run_id, rmse=rmse))
        registry.register("m", run_id)
        candidate_df = make_df(
            spark, "model_name string, run_id string", [("m", run_id)]
        )
        return [
            registry.challenge(candidate_df, run_id).first().decision for _ in range(2)
        ]

    assert challenge_twice("a", 100.0) == ["promoted_first_model"] * 2
    assert challenge_twice("b", 95.0) == ["not_promoted"] * 2
    assert challenge_twice("c", 94.9) == ["promoted"] * 2
    assert get_stages_by_run(registry) == {
        "a": "Archived",
        "b": "Archived",
        "c": "Production",
    }
    tags = {row.run_id: row.tags for row in registry.runs.read().collect()}
    assert [tags[run_id]["status"] for run_id in "abc"] == [
        "archived",
        "rejected",
        "promoted",
    ]
    assert "95.0000" in tags["b"]["rejection_reason"] and tags["c"]["dataset"] == "test"


def test_bulk_registration_and_promotion_are_idempotent(registry):
    registry.publish(run("a", accuracy=0.5))
    registry.record(run("b", accuracy=0.9))
    registry.record(Run("failed", "m", "test", None, {"accuracy": 1.0}))
    registry.promote_best("accuracy")
    assert get_stages_by_run(registry) == {"a": "Production"}
    assert collect_tuples(registry.unregistered_best.read()) == [("m", "b", 0.9)]

    assert [registry.register_all().count() for _ in range(2)] == [1, 0]
    for _ in range(2):
        registry.promote_best("accuracy")
        assert get_stages_by_run(registry) == {"a": "Archived", "b": "Production"}


def make_penguin_requests(spark, *cases):
    """Build two identical scoring requests for each (pinned version, field overrides) pair."""
    bodies = (
        (version, json.dumps(dict.fromkeys(MEASUREMENTS, 1) | fields))
        for version, fields in cases
    )
    rows = [
        (n, "penguin", "ignored", version, None, body)
        for n, (version, body) in enumerate(bodies)
    ]
    return make_df(spark, SCORE_REQUESTS_SCHEMA, rows * 2)
