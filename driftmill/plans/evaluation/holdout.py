"""Decoded scores, confusion matrices and metrics for every run in ``holdout_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmill.functions.scores import decode_scores, is_decodable, predicted_class
from driftmill.operators import metrics
from driftmill.sources.tables import read_table

_CLASS_METRIC_ARGS = ("actual_class", "predicted_class", ["run_id"])


def _read_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores").where(is_decodable("scores"))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _read_class_scores(spark, data_dir).where("run_id IS NOT NULL")
    return scores.withColumn("predicted_class", predicted_class("scores"))


def holdout_score_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw scores into a predicted class, class name, class probabilities and confidence."""
    decoded_columns = decode_scores("scores", "class_names")
    return (
        _read_class_scores(spark, data_dir)
        .withColumns(decoded_columns)
        .select("score_id", *decoded_columns)
    )


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each classifier run."""
    return metrics.confusion_matrix(
        _read_predictions(spark, data_dir), *_CLASS_METRIC_ARGS
    )


def holdout_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and the F1 of class 1 for each classifier run."""
    run_metrics = metrics.classification_metrics(
        _read_predictions(spark, data_dir), *_CLASS_METRIC_ARGS
    )
    return run_metrics.drop("correct")


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages, per classifier run."""
    return metrics.classification_report(
        _read_predictions(spark, data_dir), *_CLASS_METRIC_ARGS
    )


def holdout_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 for each regression run."""
    predictions = read_table(spark, data_dir, "holdout_scores").where(
        "run_id IS NOT NULL"
    )
    return metrics.regression_metrics(
        predictions, "actual_value", "output_value", ["run_id"]
    )
