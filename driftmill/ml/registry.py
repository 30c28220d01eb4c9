"""Persistent model registry: a runs table, a versions table and a directory of model bundles.

Every method can be retried after an interruption without duplicating a run or a version, and
writes only the rows that it changes.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from driftmill.ml.bundle import ModelBundle
from driftmill.operators.batching import high_water_mark
from driftmill.operators.challenges import (
    challenge,
    apply_stage_transitions,
    tag_outcomes,
)
from driftmill.operators.ordering import with_row_id
from driftmill.operators.runs import FAILED, FINISHED, get_latest_runs
from driftmill.operators.versions import (
    PRODUCTION,
    UNSTAGED,
    get_best_versions,
    promote,
    register_runs,
    resolve_versions,
)
from driftmill.schemas import MODEL_RUNS_SCHEMA, MODEL_VERSIONS_SCHEMA
from driftmill.session import (
    collect_bounded,
    run_in_parallel,
    create_literal_df,
    materialize,
)
from driftmill.sources.warehouse import Warehouse

_CHALLENGE_SCHEMA = (
    "model_name string, decision string, production_version bigint, "
    "candidate_run_id string, candidate_version bigint, candidate_version_id bigint, "
    "candidate_error double, champion_run_id string, champion_version bigint, "
    "champion_version_id bigint, champion_error double"
)
_LOAD_FAILURE_SCHEMA = (
    "model_name string, model_version bigint, reason string, failed_at timestamp"
)
_UNREGISTERED_BEST_SCHEMA = "model_name string, run_id string, metric_value double"

log = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a random run ID of 32 hex digits."""
    return uuid.uuid4().hex


def run_id_for(model_name: str, idempotency_key: object) -> str:
    """Derive a run ID from a model name and a key, such as a batch ID; stable across restarts."""
    return hashlib.sha256(f"{model_name}/{idempotency_key}".encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Run:
    """A training run. ``model`` is ``None`` if the run failed."""

    run_id: str
    model_name: str
    dataset: str
    model: ModelBundle | None
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    params: Mapping[str, Any] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    batch_id: int | str | None = None


@dataclass(frozen=True)
class ServedModel:
    """A loaded model with its registry metadata."""

    bundle: ModelBundle
    model_name: str
    run_id: str
    version: int | None
    stage: str | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions along with the model's name, version, stage and run ID."""
        return self.bundle.predict(df).withColumns(
            {
                "model_name": lit(self.model_name),
                "model_version": lit(self.version).cast("bigint"),
                "model_stage": lit(self.stage).cast("string"),
                "run_id": lit(self.run_id),
            }
        )


class ModelRegistry:
    """Manages the runs, versions and saved models in a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.runs = warehouse.keyed_table("model_runs", MODEL_RUNS_SCHEMA, "run_id")
        self.versions = warehouse.keyed_table(
            "model_versions", MODEL_VERSIONS_SCHEMA, "version_id"
        )
        self.challenges = warehouse.table("model_challenges", _CHALLENGE_SCHEMA)
        self.unregistered_best = warehouse.table(
            "unregistered_best_runs", _UNREGISTERED_BEST_SCHEMA
        )
        self.load_failures = warehouse.table(
            "model_load_failures", _LOAD_FAILURE_SCHEMA
        )

    def find_run(self, run_id: str) -> Row | None:
        """Return the run with the given ID, or ``None`` if it has not been recorded."""
        return self.runs.read().where(col("run_id") == run_id).first()

    def record(self, run: Run) -> None:
        """Save the run's model, then store its parameters, metrics and tags."""
        path, params = None, dict(run.params)
        if run.model is not None:
            model_dir = self.warehouse.files.qualified(self.warehouse.path("models"))
            path = f"{model_dir}/{run.run_id}-{uuid.uuid4().hex[:8]}"
            run.model.save(self.spark, path)
            params = {**run.model.metadata.get("params", {}), **params}
        now = datetime.now(UTC)
        row = {
            "run_id": run.run_id,
            "experiment": run.model_name.removesuffix("_model"),
            "model_name": run.model_name,
            "status": FAILED if run.model is None else FINISHED,
            "batch_id": None if run.batch_id is None else str(run.batch_id),
            "params": [(name, str(value)) for name, value in params.items()],
            "metrics": list(run.metrics.items()),
            "tags": [("dataset", run.dataset), *run.tags.items()],
            "model_path": path,
            "created_at": now,
            "updated_at": now,
        }
        self.runs.append(
            create_literal_df(self.spark, [row], MODEL_RUNS_SCHEMA), f"run-{run.run_id}"
        )

    def register(self, model_name: str, run_id: str, stage: str = UNSTAGED) -> int:
        """Return the run's version, creating the model's next version in ``stage`` if needed."""
        version_col = when(col("model_name") == model_name, col("model_version"))
        existing_version, max_version, max_version_id = (
            self.versions.read()
            .agg(
                F.max(when(col("run_id") == run_id, version_col)),
                F.max(version_col),
                F.max("version_id"),
            )
            .first()
        )
        if existing_version is not None:
            return existing_version
        row = {
            "version_id": (max_version_id or 0) + 1,
            "model_name": model_name,
            "model_version": (max_version or 0) + 1,
            "run_id": run_id,
            "stage": stage,
            "created_at": datetime.now(UTC),
        }
        self.versions.upsert(
            create_literal_df(self.spark, [row], MODEL_VERSIONS_SCHEMA)
        )
        for table in (self.runs, self.challenges):
            table.compact()
        return row["model_version"]

    def register_all(self) -> DataFrame:
        """Register all finished, unregistered runs and return them with their new versions."""
        versions_df = self.versions.read()
        first_id = high_water_mark(versions_df, "version_id", default=0) + 1
        registered_df = register_runs(self.runs.read(), versions_df)
        indexed_df = with_row_id(
            registered_df, ["model_name", "model_version"], "version_id", first_id
        )
        self.versions.append(
            indexed_df.withColumn("created_at", F.now()), f"from-{first_id}"
        )
        return indexed_df

    def promote(self, model_name: str, version: int, stage: str = PRODUCTION) -> None:
        """Atomically move a version to ``stage`` and archive the model's other versions in it."""
        model_filter = col("model_name") == model_name
        matching_df = self.versions.read().where(
            model_filter & (col("model_version") == version)
        )
        target_df = matching_df.groupBy("model_name").agg(
            F.max("version_id").alias("version_id")
        )
        self._move(
            lambda versions_df: promote(
                versions_df.where(model_filter), target_df, stage
            )
        )

    def _move(self, transition: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transition`` to the versions and upsert those whose stage changed."""
        updated_df = transition(
            self.versions.read().withColumn("_before", col("stage"))
        )
        self.versions.upsert(updated_df.where("NOT stage <=> _before"))

    def publish(self, run: Run, stage: str = PRODUCTION) -> int:
        """Record a run, register it and move the new version to ``stage``."""
        if self.find_run(run.run_id) is None:
            self.record(run)
        version = self.register(run.model_name, run.run_id)
        self.promote(run.model_name, version, stage)
        return version

    def promote_best(
        self, metric_name: str, run_filter: Column | None = None
    ) -> DataFrame:
        """Promote each model's best run to production and return the ``get_best_versions`` result.

        ``run_filter`` restricts the eligible runs. A model whose best run is unregistered is left
        unchanged and listed in ``unregistered_best``.
        """
        runs_df = (
            self.runs.read()
            if run_filter is None
            else self.runs.read().where(run_filter)
        )
        best_df = materialize(
            get_best_versions(runs_df, self.versions.read(), metric_name)
        )
        self.unregistered_best.replace(best_df.where("version_id IS NULL"))
        self._move(lambda versions_df: promote(versions_df, best_df))
        return best_df

    def challenge(self, candidates_df: DataFrame, name: str) -> DataFrame:
        """Run a champion/challenger comparison for the candidate runs and return the decisions.

        The decisions are persisted under ``name`` before they are applied, so a restart replays
        them rather than recomputing them from a partially updated registry.
        """
        if name not in self.challenges.loads():
            decisions_df = challenge(
                candidates_df, self.runs.read(), self.versions.read()
            )
            self.challenges.append(decisions_df, name)
        decisions_df = self.challenges.read([name])
        marker_path = self.warehouse.path("applied_challenges", name)
        if not self.warehouse.files.exists(marker_path):
            self.runs.upsert(tag_outcomes(self.runs.read(), decisions_df))
            self._move(
                lambda versions_df: apply_stage_transitions(versions_df, decisions_df)
            )
            self.warehouse.files.create(marker_path)
        return decisions_df

    def load(
        self,
        model_name: str,
        stages: Sequence[str] = (PRODUCTION,),
        version: int | None = None,
    ) -> ServedModel:
        """Load the pinned ``version``, or the latest in the first non-empty stage of ``stages``."""
        versions_df = self.versions.read().where(col("model_name") == model_name)
        if version is None:
            row = resolve_versions(versions_df, stages).first()
        else:
            pinned_df = versions_df.where(col("model_version") == version)
            row = pinned_df.orderBy(desc("version_id")).first()
        if row is None:
            requested = (
                f"{' or '.join(stages)} version"
                if version is None
                else f"version {version}"
            )
            raise LookupError(f"{model_name} has no {requested}")
        bundle = self.load_run(row.run_id)
        return ServedModel(bundle, model_name, row.run_id, row.model_version, row.stage)

    def load_each(
        self, versions_df: DataFrame, max_models: int = 200
    ) -> list[ServedModel]:
        """Load the given versions, skipping any that fail and recording them in ``load_failures``.

        Loaded models become part of a query plan, so exceeding ``max_models`` raises an error.
        """
        failures = []

        def try_load(version: Row) -> ServedModel | None:
            metadata = (
                version.model_name,
                version.run_id,
                version.model_version,
                version.stage,
            )
            try:
                return ServedModel(self.load_run(version.run_id), *metadata)
            except Exception as error:
                reason = f"{type(error).__name__}: {error}".partition("\n")[0]
                log.warning(
                    "skipping %s %s: %s",
                    version.model_name,
                    version.model_version,
                    reason,
                )
                failures.append({**version.asDict(), "reason": reason})
                return None

        version_rows = collect_bounded(versions_df, max_models, "versions to load")
        models = run_in_parallel(
            self.spark, [partial(try_load, version) for version in version_rows]
        )
        if failures:
            failures_df = create_literal_df(self.spark, failures, _LOAD_FAILURE_SCHEMA)
            self.load_failures.append(
                failures_df.withColumn("failed_at", F.now()), new_run_id()
            )
            self.load_failures.compact()
        return list(filter(None, models))

    def load_newest(self, model_name: str) -> ServedModel:
        """Load the model from the latest finished run, whether or not it is registered."""
        run = get_latest_runs(
            self.runs.read().where(col("model_name") == model_name)
        ).first()
        if run is None:
            raise LookupError(f"{model_name} has no finished run")
        return ServedModel(
            self.load_run(run.run_id), model_name, run.run_id, None, None
        )

    def load_run(self, run_id: str) -> ModelBundle:
        """Load the model saved by the given run."""
        run = self.find_run(run_id)
        if run is None or run.model_path is None:
            raise LookupError(f"run {run_id} has no saved model")
        return ModelBundle.load(self.spark, run.model_path)
