"""Evaluation of any number of models at once; ``by`` names the columns that identify a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
)

from driftmill.functions.numbers import finite_or_null, ratio_or_zero


def _per_class_metrics(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Precision, recall, F1 and support of each class that occurs as actual or predicted."""
    cells = _count_class_pairs(scored, actual, predicted, by)
    roles = expr(
        f"""inline(array(
            named_struct('label', {actual}, 'support', row_count, 'guesses', 0L,
                         'hits', if({actual} = {predicted}, row_count, 0L)),
            named_struct('label', {predicted}, 'support', 0L, 'guesses', row_count, 'hits', 0L)))"""
    )
    margins = (
        cells.select(*by, roles)
        .groupBy(*by, "label")
        .agg(*(F.sum(name).alias(name) for name in ("support", "guesses", "hits")))
    )
    return margins.withColumns(
        {
            "class_precision": ratio_or_zero("hits", "guesses"),
            "class_recall": ratio_or_zero("hits", "support"),
            "f1": expr("2 * hits / (support + guesses)"),
        }
    )


def _count_class_pairs(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    judged = scored.dropna(subset=[actual, predicted])
    return judged.groupBy(*by, actual, predicted).agg(count("*").alias("row_count"))


def confusion_matrix(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """The ``row_count`` of every pair of the classes that occur, zero cells included."""
    # Asking for the counts on both paths lets them share one scan and aggregation.
    cells = _count_class_pairs(scored, actual, predicted, by).where("row_count > 0")
    classes = cells.select(*by, explode(array(actual, predicted)).alias("label"))
    zero_cells = (
        classes.groupBy(*by)
        .agg(collect_set("label").alias("labels"))
        .withColumn(actual, explode("labels"))
        .select(
            *by, actual, explode("labels").alias(predicted), lit(0).alias("row_count")
        )
    )
    grid = cells.unionByName(zero_cells).groupBy(*by, actual, predicted)
    return grid.agg(F.sum("row_count").alias("row_count"))


def classification_metrics(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """``row_count``, ``correct``, ``accuracy``, unweighted ``f1_macro`` and ``f1_class_1``.

    Macro F1 loses its last digits, so that the order of summation cannot break a tie.
    """
    return (
        _per_class_metrics(scored, actual, predicted, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("row_count"),
            F.sum("hits").alias("correct"),
            expr("sum(hits) / sum(support) AS accuracy"),
            F.round(avg("f1"), 13).alias("f1_macro"),
            expr(
                "coalesce(max(f1) FILTER (WHERE string(label) = '1'), 0D) AS f1_class_1"
            ),
        )
    )


def classification_report(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Each class's precision, recall, F1 and support, then ``macro_avg`` and ``weighted_avg``."""
    figures = ("class_precision", "class_recall", "f1")

    def line(label: str, mean: str) -> str:
        values = ", ".join(f"'{name}', {mean.format(name)}" for name in figures)
        return f"named_struct('label', {label}, {values}, 'support', sum(support))"

    per_class = line("string(label)", "avg({})")
    macro = line("'macro_avg'", "avg({})")
    weighted = line("'weighted_avg'", "try_divide(sum({} * support), sum(support))")
    lines = expr(
        f"if(grouping(label) = 0, array({per_class}), array({macro}, {weighted}))"
    )
    return (
        _per_class_metrics(scored, actual, predicted, by)
        .groupingSets([[*by, "label"], list(by)], *by, "label")
        .agg(lines.alias("lines"))
        .select(*by, inline("lines"))
    )


def regression_metrics(
    scored: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """``row_count``, ``rmse``, ``mae`` and ``r2`` over the rows where both values are finite.

    R2 is null for a single row. For a constant truth it is 1 if the fit is perfect, else 0.
    """
    truth, guess = (
        finite_or_null(col(name).cast("double")) for name in (actual, predicted)
    )
    errors = scored.select(
        *by, truth.alias("truth"), F.abs(guess - truth).alias("error")
    )
    return (
        errors.where("error IS NOT NULL")
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            expr("sqrt(avg(error * error)) AS rmse"),
            avg("error").alias("mae"),
            expr("""CASE
                    WHEN min(truth) < max(truth)
                        THEN 1 - try_divide(avg(error * error), var_pop(truth))
                    WHEN count(*) > 1 THEN if(max(error) = 0, 1D, 0D)
                END AS r2"""),
        )
    )
