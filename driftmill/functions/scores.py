"""Convert raw classifier scores into class predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from driftmill.functions.columns import ColumnLike, as_column
from driftmill.functions.numbers import is_finite

# Class labels for binary classifiers that output a single score.
BINARY_LABELS = ("Negative", "Positive")


def is_decodable(scores: ColumnLike) -> Column:
    """Check whether ``scores`` is a non-empty array of finite numbers."""
    return (size(scores) > 0) & forall(scores, is_finite)


def arg_max(scores: ColumnLike) -> Column:
    """Return the zero-based index of the highest score, taking the first on a tie."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def softmax(margins: str, num_classes: int) -> Column:
    """Convert an array column of per-class margins to probabilities."""
    exp_terms = [
        f"exp({margins}[{i}] - array_max({margins}))" for i in range(num_classes)
    ]
    total = " + ".join(exp_terms)
    return expr(f"array({', '.join(f'{term} / ({total})' for term in exp_terms)})")


def predicted_class(scores: ColumnLike, threshold: float = 0.5) -> Column:
    """Return the argmax of the scores; a single score predicts class 1 if above ``threshold``."""
    is_positive = (get(scores, 0) > threshold).cast("int")
    return when(size(scores) == 1, is_positive).otherwise(arg_max(scores))


def decode_scores(
    scores: ColumnLike, class_names: ColumnLike, threshold: float = 0.5
) -> dict[str, Column]:
    """Return columns for the predicted class, label, confidence, and all labelled probabilities.

    Falls back to class indices if the class names are incomplete. Scores are never rescaled.
    """
    scores = as_column(scores)
    names = as_column(class_names)
    is_single_score = size(scores) == 1
    first_score = get(scores, 0)
    has_valid_names = (size(names) == size(scores)) & forall(names, isnotnull)
    labels = (
        when(is_single_score, lit(list(BINARY_LABELS)))
        .when(has_valid_names, names)
        .otherwise(transform(scores, lambda _, i: i.cast("string")))
    )
    probabilities = when(
        is_single_score, array(1 - first_score, first_score)
    ).otherwise(scores)
    class_index = predicted_class(scores, threshold)
    return {
        "predicted_class": class_index,
        "predicted_label": get(labels, class_index),
        "confidence": get(probabilities, class_index),
        "labels": labels,
        "probabilities": probabilities,
    }
