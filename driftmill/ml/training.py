"""Training and holdout evaluation for single models and hyperparameter sweeps."""

from __future__ import annotations

import logging
import time
from collections import ChainMap, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from driftmill.ml.boosting import BoostedClassifier, fit_together
from driftmill.ml.bundle import ModelBundle, TrainingSet, repartition_for_scoring
from driftmill.ml.knn import NeighbourClassifier
from driftmill.ml.stages import PREDICTION, Learner, Step
from driftmill.operators.metrics import classification_metrics, regression_metrics
from driftmill.operators.splits import SEED, stratified_split
from driftmill.session import run_in_parallel

Stages = Sequence[Learner | Step]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """A fitted model and its holdout metrics, or the error if the trial failed."""

    model: ModelBundle | None
    metrics: dict[str, float | None]
    error: str | None = None

    @property
    def macro_f1(self) -> float:
        """Macro F1 score used for ranking, or 0 if unavailable."""
        return self.metrics.get("f1_macro") or 0.0


@dataclass(frozen=True)
class Experiment:
    """A dataset with test rows flagged as ``held_out`` and a training set reusable across fits."""

    rows: DataFrame
    label: str
    training: TrainingSet

    @classmethod
    def split(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        test_fraction: float = 0.2,
        stratify: bool = True,
        seed: int = SEED,
    ) -> Experiment:
        """Randomly hold out an exact fraction of the rows, stratified by label by default."""
        test_sample = stratified_split(
            df, key, label if stratify else None, test_fraction, seed
        )
        return cls.given(df, key, label, test_sample.is_drawn, test_sample.other_rows)

    @classmethod
    def given(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        is_held_out: Column,
        train_size: int | None = None,
    ) -> Experiment:
        """Hold out the rows that meet a condition."""
        training_set = TrainingSet.arrange(df.where(~is_held_out), key, train_size)
        flagged_df = repartition_for_scoring(df, key, training_set.size).withColumn(
            "held_out", is_held_out
        )
        return cls(flagged_df, label, training_set)

    def fit(self, stages: Stages) -> ModelBundle:
        """Fit on the training set and record the training time in the model's metadata."""
        start_time = time.monotonic()
        model = ModelBundle.fit(self.training, stages)
        model.metadata["training_time_seconds"] = time.monotonic() - start_time
        return model

    def evaluate(
        self, model: ModelBundle, scored_df: DataFrame | None = None
    ) -> dict[str, float | None]:
        """Return holdout metrics and split sizes, reusing predictions in ``scored_df`` if given."""
        if scored_df is None:
            scored_df = model.predict(self.rows.where("held_out"))
        compute_metrics = (
            regression_metrics if model.classes is None else classification_metrics
        )
        metrics = (
            compute_metrics(scored_df.where("held_out"), self.label, PREDICTION)
            .first()
            .asDict()
        )
        if model.classes is not None:
            f1_class_1 = metrics.pop("f1_class_1")
            _ = metrics.pop("correct")
            if set(model.classes) <= {0, 1}:
                metrics["f1"] = f1_class_1
        return {
            "n_samples_train": self.training.size,
            "n_samples_test": metrics.pop("row_count") or 0,
            "training_time_seconds": model.metadata.get("training_time_seconds"),
            **metrics,
        }

    def sweep(
        self,
        pipelines: Sequence[Stages],
        on_trial: Callable[[int, Trial], None] | None = None,
        parallelism: int = 16,
    ) -> list[Trial]:
        """Fit and evaluate all pipelines in parallel; a failure in one does not stop the others.

        ``on_trial`` is called with each pipeline's index and trial as soon as it completes. k-NN
        classifiers that differ only in ``k`` share one search index and one search. Boosted trees
        on the same binned features share each pass over the data.
        """

        def run_trials(indices: list[int]) -> dict[int, Trial]:
            try:
                trials = self._try([pipelines[index] for index in indices])
            except Exception as error:
                if len(indices) > 1:
                    log.warning(
                        "a shared fit failed, so each setting is tried alone: %s", error
                    )
                    return {index: run_trials([index])[index] for index in indices}
                log.warning("setting %d failed: %s", indices[0] + 1, error)
                reason = f"{type(error).__name__}: {error}".partition("\n")[0]
                trials = [Trial(None, {}, reason)] * len(indices)
            for indexed_trial in zip(indices, trials) if on_trial else ():
                on_trial(*indexed_trial)
            return dict(zip(indices, trials))

        groups = defaultdict(list)
        for index, (*encoders, learner) in enumerate(pipelines):
            group_key = index
            if isinstance(learner, NeighbourClassifier):
                group_key = repr([*encoders, replace(learner, k=0)])
            elif isinstance(learner, BoostedClassifier):
                group_key = repr(
                    [*encoders, learner.label, learner.max_classes, learner.bins]
                )
            groups[group_key].append(index)
        tasks = [partial(run_trials, indices) for indices in groups.values()]
        trials = ChainMap(*run_in_parallel(self.rows.sparkSession, tasks, parallelism))
        return [trials[index] for index in range(len(pipelines))]

    def _try(self, pipelines: Sequence[Stages]) -> list[Trial]:
        """Fit and evaluate one pipeline, or several k-NN or boosted pipelines that share work."""
        if len(pipelines) == 1:
            model = self.fit(pipelines[0])
            return [Trial(model, self.evaluate(model))]
        if isinstance(pipelines[0][-1], BoostedClassifier):
            start_time = time.monotonic()
            learners = [stages[-1] for stages in pipelines]
            models = ModelBundle.fit_each(
                self.training, pipelines[0][:-1], learners, fit_together
            )
            for model in models:
                model.metadata["training_time_seconds"] = time.monotonic() - start_time
            return [Trial(model, self.evaluate(model)) for model in models]
        max_k_model = self.fit(max(pipelines, key=lambda stages: stages[-1].k))
        *encoders, knn_step = max_k_model.steps
        encoded_df = replace(max_k_model, steps=encoders).transform(
            self.rows.where("held_out")
        )
        neighbours_df = knn_step.search(encoded_df)
        trials = []
        for *_, learner in pipelines:
            trial_step = replace(knn_step, k=learner.k)
            model = ModelBundle(
                [*encoders, trial_step],
                max_k_model.metadata | {"params": learner.settings()},
            )
            trials.append(
                Trial(model, self.evaluate(model, trial_step.transform(neighbours_df)))
            )
        return trials
