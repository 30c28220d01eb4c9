"""Exact k-nearest neighbours (k-NN) classification."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    col,
    isnotnull,
    size,
    struct,
    transform,
    when,
)

from driftmill.ml.labels import TARGET, Classifier, ClassLearner
from driftmill.ml.stages import FEATURES, PROBABILITIES
from driftmill.operators.neighbours import NeighbourIndex

_NEAREST_LABELS_COLUMN = "_nearest_labels"


def vote_share(votes: Column, label: Column | float) -> Column:
    """Return the fraction of elements in the ``votes`` array that equal ``label``."""
    return (size(votes) - size(array_remove(votes, label))) / size(votes)


def majority_vote(votes: Column) -> Column:
    """Return the most frequent element of an array, breaking ties by the lowest value."""

    def sort_key(label: Column) -> Column:
        return struct(
            size(array_remove(votes, label)).alias("against"), label.alias("label")
        )

    return array_min(transform(array_distinct(votes), sort_key))["label"]


@dataclass(eq=False)
class NeighbourClassifier(ClassLearner):
    """Builds a k-NN index of the training rows; distance ties are broken by the lower ``key``."""

    key: str
    k: int = 5

    def learn(self, df: DataFrame, class_counts: dict[Any, int]) -> NeighbourVote:
        index = NeighbourIndex.build(df, self.key, TARGET, FEATURES, self.k)
        return NeighbourVote(list(class_counts), index.points, index.layout, self.k)


@dataclass(eq=False)
class NeighbourVote(Classifier):
    """Fitted k-NN classifier whose class probabilities are unweighted vote fractions."""

    points: DataFrame
    layout: dict[str, Any]
    k: int

    def search(self, df: DataFrame) -> DataFrame:
        """Add neighbour labels, nearest first, reusable by models with this or a smaller ``k``."""
        joined_df = NeighbourIndex(self.points, self.layout, self.k).join(
            df, FEATURES, "label"
        )
        return joined_df.withColumn(_NEAREST_LABELS_COLUMN, col("neighbours")).drop(
            "neighbours"
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        neighbours_df = df if _NEAREST_LABELS_COLUMN in df.columns else self.search(df)
        votes = F.slice(_NEAREST_LABELS_COLUMN, 1, self.k)
        probabilities = array(
            *(vote_share(votes, float(i)) for i in range(len(self.classes)))
        )
        return neighbours_df.withColumn(
            PROBABILITIES, when(isnotnull(votes), probabilities)
        )
