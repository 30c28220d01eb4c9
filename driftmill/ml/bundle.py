"""Fit, save and load a model with its preprocessing steps and metadata as a single bundle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from driftmill.ml.stages import PREDICTION, PROBABILITIES, Learner, Step
from driftmill.session import materialize, materialize_compactly
from driftmill.sources.files import Files

_MANIFEST_FILE = "bundle.json"
_TRAINING_PARTITION_ROWS = 200_000
# Training sets below this row count use too little disk space to be worth compressing.
_COMPACT_ROWS = 1_000_000
# Scoring uses one task per MIN rows. At MAX rows per core, the scan already has enough partitions.
_MIN_SCORING_ROWS = 5_000
_MAX_SCORING_ROWS = 5_000_000


def repartition_for_scoring(
    rows: DataFrame, key: str, size: int | None = None
) -> DataFrame:
    """Repartition a small input to use idle cores. Pass ``size`` to skip the row count.

    Spark sizes scan partitions by bytes, and a full partition of compressed features is very slow
    to score.
    """
    size = rows.count() if size is None else size
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not _MIN_SCORING_ROWS < size < num_cores * _MAX_SCORING_ROWS:
        return rows
    return rows.repartition(min(math.ceil(size / _MIN_SCORING_ROWS), num_cores), key)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, checkpointed in a deterministic order that depends only on their keys.

    Iterative learners read the rows many times and derive random numbers from row position, so a
    fixed layout makes training reproducible on any cluster, even after executor loss.
    """

    rows: DataFrame
    size: int

    @classmethod
    def arrange(cls, rows: DataFrame, key: str, size: int | None = None) -> TrainingSet:
        """Repartition and sort by the unique ``key``. Pass ``size`` to skip the row count."""
        size = rows.count() if size is None else size
        if size == 0:
            raise ValueError("there are no rows to train on")
        num_partitions = max(math.ceil(size / _TRAINING_PARTITION_ROWS), 2)
        checkpoint = materialize if size < _COMPACT_ROWS else materialize_compactly
        return cls(
            checkpoint(rows.repartition(num_partitions, key).sortWithinPartitions(key)),
            size,
        )


@dataclass(frozen=True)
class ModelBundle:
    """Fitted steps and their metadata: ``features``, ``classes``, ``train_rows`` and ``params``."""

    steps: Sequence[Step]
    metadata: dict[str, Any]

    @classmethod
    def fit(
        cls, training_set: TrainingSet, stages: Sequence[Learner | Step]
    ) -> ModelBundle:
        """Fit the stages in order, each on the output of the previous stage."""
        *encoders, learner = stages
        return cls.fit_each(
            training_set, encoders, [learner], lambda rows, _: [learner.fit(rows)]
        )[0]

    @classmethod
    def fit_each(
        cls,
        training_set: TrainingSet,
        encoders: Sequence[Learner | Step],
        learners: Sequence[Learner],
        fit_models: Callable[[DataFrame, Sequence[Learner]], Sequence[Step]],
    ) -> list[ModelBundle]:
        """Fit the encoders once, train with ``fit_models`` and return one bundle per learner."""
        steps, df = [], training_set.rows
        for encoder in encoders:
            step, df = encoder.fit_transform(df)
            steps.append(step)
        bundles = []
        for learner, model in zip(learners, fit_models(df, learners)):
            params = learner.settings() | model.fitted_settings()
            bundles.append(
                cls.of([*steps, model], train_rows=training_set.size, params=params)
            )
        return bundles

    @classmethod
    def of(cls, steps: Sequence[Step], **metadata: Any) -> ModelBundle:
        """Create a bundle from already fitted steps."""
        feature_names = [name for step in steps for name in step.feature_names()]
        classes = getattr(steps[-1], "classes", None)
        return cls(steps, {"features": feature_names, "classes": classes, **metadata})

    @property
    def classes(self) -> list[Any] | None:
        """The class labels in ``probabilities`` order, or None if the model is not a classifier."""
        return self.metadata["classes"]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply all steps. Input columns are resolved by name, so their order does not matter."""
        return PipelineModel(list(self.steps)).transform(rows)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, plus ``probabilities`` for a classifier."""
        output_cols = (
            [PREDICTION] if self.classes is None else [PROBABILITIES, PREDICTION]
        )
        return self.transform(rows).select(*rows.columns, *output_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The manifest is written last, so a partial save never loads."""
        step_specs = [
            step.store(spark, f"{path}/{i}") for i, step in enumerate(self.steps)
        ]
        Files(spark).write_json(
            f"{path}/{_MANIFEST_FILE}", {**self.metadata, "steps": step_specs}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load a bundle using only the files saved at ``path``."""
        fs = Files(spark)
        if not fs.exists(f"{path}/{_MANIFEST_FILE}"):
            raise FileNotFoundError(f"there is no saved model at {path}")
        metadata = fs.read_json(f"{path}/{_MANIFEST_FILE}")
        step_specs = enumerate(metadata.pop("steps"))
        return cls(
            [Step.restore(spark, f"{path}/{i}", spec) for i, spec in step_specs],
            metadata,
        )
