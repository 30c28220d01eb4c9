"""Random forests trained in Spark tasks and stored as DataFrames of packed trees."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, xxhash64

from driftmill.functions.columns import quoted
from driftmill.ml.bagged_trees import TreeConfig
from driftmill.ml.bagging import (
    compute_bin_edges,
    features_to_array,
    grow_trees,
    average_tree_predictions,
)
from driftmill.ml.bundle import TrainingSet
from driftmill.ml.labels import (
    TARGET,
    Classifier,
    ClassLearner,
    class_weights,
    with_vector,
)
from driftmill.ml.stages import FEATURES, PREDICTION, PROBABILITIES, Learner, Step
from driftmill.operators.splits import SEED, sample_exact, proportional_quotas

# Tree depth used to mean "unlimited".
MAX_DEPTH = 30


@dataclass(eq=False)
class PackedForest:
    """A DataFrame of packed trees, with accessors named after those of MLlib's forest models."""

    trees: DataFrame
    cuts: list[list[float]]
    min_leaf: int

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return self.trees.count()

    def getMinInstancesPerNode(self) -> int:
        """Return the minimum number of sampled rows required in each child of a split."""
        return self.min_leaf

    def average(self, df: DataFrame, num_outputs: int) -> Column:
        """Return each row's ``num_outputs`` leaf values, averaged over all trees."""
        return average_tree_predictions(
            self._broadcast, self.cuts, num_outputs, features_to_array(df)
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        packed_trees = [tree for _, tree in sorted(self.trees.collect())]
        if not packed_trees:
            raise ValueError("the forest has no trees")
        return self.trees.sparkSession.sparkContext.broadcast(packed_trees)


@dataclass(eq=False)
class ForestClassifier(ClassLearner):
    """Random forest classifier; ``balanced`` weights classes by inverse frequency.

    MLlib sets a minimum row count per leaf rather than per split, so the minimum leaf size is half
    of ``min_split``.

    Deep trees grow with the training set, and the forest is broadcast for scoring. Training is
    therefore capped at ``max_rows`` labelled rows, using a stratified sample based on a hash of the
    seed and the row; None disables the cap. No other setting depends on the size of the data.
    """

    trees: int = 100
    max_depth: int = MAX_DEPTH
    min_split: int = 2
    balanced: bool = False
    seed: int = SEED
    max_rows: int | None = 500_000

    def learn(self, df: DataFrame, class_counts: dict[Any, int]) -> PackedVote:
        df, sample_counts = self._within_bound(df, class_counts)
        num_rows = sum(sample_counts.values())
        min_leaf = math.ceil(self.min_split / 2)
        weight_by_label = class_weights(sample_counts) if self.balanced else {}
        weights = np.array([weight_by_label.get(label, 1.0) for label in class_counts])
        bin_edges = compute_bin_edges(df, num_rows, self.seed)
        max_features = (
            math.ceil(math.sqrt(len(bin_edges))) if self.trees > 1 else len(bin_edges)
        )
        config = TreeConfig(
            len(bin_edges), max_features, self.max_depth, min_leaf, self.seed, weights
        )
        trees_df = grow_trees(df, num_rows, bin_edges, config, self.trees)
        return PackedVote(
            list(class_counts), trees_df, bin_edges, config.min_leaf, num_rows
        )

    def _within_bound(
        self, df: DataFrame, class_counts: dict
    ) -> tuple[DataFrame, dict[Any, int]]:
        """Downsample to ``max_rows`` if needed, and return the rows with their class counts."""
        total_rows = sum(class_counts.values())
        if self.max_rows is None or total_rows <= self.max_rows:
            return df, class_counts
        keyed_df = df.withColumn("_key", xxhash64(*map(quoted, df.columns)))
        quota_fn = partial(
            proportional_quotas, share=Fraction(self.max_rows, total_rows)
        )
        sample = sample_exact(
            keyed_df, "_key", quota_fn, self.label, self.seed, self.max_classes
        )
        training_set = TrainingSet.arrange(
            keyed_df.where(sample.is_drawn), "_key", sample.drawn_rows
        )
        return training_set.rows, {
            label: count for label, count in sample.quotas.items() if count
        }


@dataclass(eq=False)
class PackedVote(Classifier):
    """Fitted random forest classifier that averages leaf class probabilities across trees."""

    trees: DataFrame
    cuts: list[list[float]]
    min_leaf: int
    fitted_rows: int

    @cached_property
    def groves(self) -> list[PackedForest]:
        """A list containing a single ``PackedForest`` with all trees."""
        return [PackedForest(self.trees, self.cuts, self.min_leaf)]

    def fitted_settings(self) -> dict[str, Any]:
        return {"min_leaf": self.min_leaf, "fitted_rows": self.fitted_rows}

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PROBABILITIES, self.groves[0].average(df, len(self.classes))
        )


@dataclass(eq=False)
class ForestVote(Classifier):
    """Fitted random forest classifier that combines the votes of saved MLlib models."""

    groves: list[RandomForestClassificationModel]
    fitted_rows: int | None = None

    def fitted_settings(self) -> dict[str, Any]:
        min_leaf = self.groves[0].getMinInstancesPerNode()
        return {"min_leaf": min_leaf, "fitted_rows": self.fitted_rows}

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        scored_df = with_vector(df)
        vote_cols = [f"_grove_{i}" for i in range(len(self.groves))]
        for name, model in zip(vote_cols, self.groves):
            scored_df = model.transform(scored_df)
            scored_df = scored_df.withColumn(name, vector_to_array("_votes")).drop(
                "_votes"
            )
        num_trees = sum(model.getNumTrees for model in self.groves)
        vote_sums = (
            " + ".join(f"{name}[{i}]" for name in vote_cols)
            for i in range(len(self.classes))
        )
        probabilities_sql = ", ".join(
            f"least(({votes}) / {num_trees}, 1D)" for votes in vote_sums
        )
        return scored_df.withColumn(PROBABILITIES, expr(f"array({probabilities_sql})"))


@dataclass(eq=False)
class ForestRegressor(Learner):
    """Random forest regressor that considers all features at every split."""

    label: str
    trees: int = 100
    max_depth: int = 12
    min_leaf: int = 5
    seed: int = SEED

    def _fit(self, df: DataFrame) -> PackedAverage:
        target = col(self.label).cast("double").alias(TARGET)
        train_df = df.select(FEATURES, target).dropna(subset=TARGET)
        num_rows, min_label, max_label = train_df.agg(
            F.count("*"), F.min(TARGET), F.max(TARGET)
        ).first()
        if not num_rows:
            raise ValueError(f"no row has a {self.label} to learn from")
        if not (math.isfinite(min_label) and math.isfinite(max_label)):
            raise ValueError(f"{self.label} must not be NaN or infinite")
        bin_edges = compute_bin_edges(train_df, num_rows, self.seed)
        config = TreeConfig(
            len(bin_edges), len(bin_edges), self.max_depth, self.min_leaf, self.seed
        )
        trees_df = grow_trees(train_df, num_rows, bin_edges, config, self.trees)
        return PackedAverage(trees_df, bin_edges, config.min_leaf, min_label, max_label)


@dataclass(eq=False)
class PackedAverage(Step):
    """Averages tree predictions, clipped to the training label range in case of rounding error."""

    trees: DataFrame
    cuts: list[list[float]]
    min_leaf: int
    lowest: float
    highest: float

    @cached_property
    def groves(self) -> list[PackedForest]:
        """A list containing a single ``PackedForest`` with all trees."""
        return [PackedForest(self.trees, self.cuts, self.min_leaf)]

    def _transform(self, df: DataFrame) -> DataFrame:
        mean = self.groves[0].average(df, 1)[0]
        clipped = greatest(lit(self.lowest), least(lit(self.highest), mean))
        return df.select(*df.columns, clipped.alias(PREDICTION))


@dataclass(eq=False)
class ForestAverage(Step):
    """Averages the predictions of saved MLlib forests, clipped to the training label range."""

    groves: list[RandomForestRegressionModel]
    lowest: float
    highest: float

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = with_vector(df).withColumn("_sum", lit(0.0))
        for model in self.groves:
            weighted_sum = expr(f"_sum + _mean * {model.getNumTrees}")
            scored_df = (
                model.transform(scored_df)
                .withColumn("_sum", weighted_sum)
                .drop("_mean")
            )
        mean = col("_sum") / sum(model.getNumTrees for model in self.groves)
        clipped = greatest(lit(self.lowest), least(lit(self.highest), mean))
        return scored_df.select(*df.columns, clipped.alias(PREDICTION))
