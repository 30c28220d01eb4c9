"""Class label utilities and base classes for classifiers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnotnull, lit

from driftmill.functions.scores import arg_max
from driftmill.functions.text import map_values
from driftmill.ml.stages import FEATURES, PREDICTION, PROBABILITIES, Learner, Step
from driftmill.session import collect_bounded

MAX_CLASSES = 1000

# Input column names for MLlib estimators.
TARGET, VECTOR = "_target", "_vector"


def class_sizes(
    df: DataFrame, label_col: str, max_classes: int = MAX_CLASSES
) -> dict[Any, int]:
    """Return the row count for each non-null label, in ascending label order."""
    counts_df = df.where(isnotnull(label_col)).groupBy(label_col).count()
    return dict(
        sorted(collect_bounded(counts_df, max_classes, f"classes in {label_col}"))
    )


def encode_label(label_col: str, classes: Sequence[Any]) -> Column:
    """Encode the label as its zero-based index in ``classes``, or null if it is not listed."""
    return map_values(label_col, {label: i for i, label in enumerate(classes)}).cast(
        "int"
    )


def class_weights(class_counts: Mapping[Any, int]) -> dict[Any, float]:
    """Return the inverse-frequency sample weight for each class."""
    total = sum(class_counts.values())
    return {
        label: total / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def balanced_weight(label_col: str, class_counts: Mapping[Any, int]) -> Column:
    """Return sample weights that give each class equal total weight and sum to the row count."""
    return map_values(label_col, class_weights(class_counts)).cast("double")


def binary_outcome(classes: Sequence[int], threshold: float = 0.5) -> dict[str, Column]:
    """Return the ``probability`` of class 1 and a ``prediction`` that is 1 above ``threshold``."""
    probability = get(PROBABILITIES, classes.index(1)) if 1 in classes else lit(0.0)
    return {
        "probability": probability,
        PREDICTION: (probability > threshold).cast("int"),
    }


def with_vector(df: DataFrame) -> DataFrame:
    """Add a column containing ``features`` as an MLlib vector."""
    is_vector = isinstance(df.schema[FEATURES].dataType, VectorUDT)
    return df.withColumn(
        VECTOR, col(FEATURES) if is_vector else array_to_vector(FEATURES)
    )


def with_target(df: DataFrame, class_index: Column, num_classes: int) -> DataFrame:
    """Add the target column, with the number of classes as metadata so MLlib can skip a scan."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return df.withColumn(TARGET, class_index.cast("double")).withMetadata(
        TARGET, metadata
    )


@dataclass(eq=False)
class Classifier(Step):
    """Adds ``probabilities`` in ``classes`` order and the most probable class as ``prediction``."""

    classes: list[Any]

    @abstractmethod
    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``; the result may also contain intermediate columns."""

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction = get(lit(self.classes), arg_max(PROBABILITIES)).alias(PREDICTION)
        return self.with_probabilities(df).select(
            *df.columns, PROBABILITIES, prediction
        )


@dataclass(eq=False)
class OnlyClass(Classifier):
    """Constant classifier, used when all training rows have the same label."""

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PROBABILITIES, array(lit(1.0)))


@dataclass(eq=False)
class ClassLearner(Learner):
    """Fits a classifier for the string or integer column ``label``, ignoring null labels.

    Fitting fails on more than ``max_classes`` distinct labels, which suggests the wrong column.
    """

    label: str
    max_classes: int = field(default=MAX_CLASSES, kw_only=True)

    @abstractmethod
    def learn(self, df: DataFrame, class_counts: dict[Any, int]) -> Classifier:
        """Fit on data with at least two classes, where ``TARGET`` holds the class index."""

    def _fit(self, df: DataFrame) -> Classifier:
        class_counts = class_sizes(df, self.label, self.max_classes)
        if not class_counts:
            raise ValueError(f"no row has a {self.label} to learn from")
        if len(class_counts) == 1:
            return OnlyClass(list(class_counts))
        labelled_df = df.where(isnotnull(self.label))
        encoded_df = with_target(
            labelled_df, encode_label(self.label, list(class_counts)), len(class_counts)
        )
        return self.learn(encoded_df, class_counts)
