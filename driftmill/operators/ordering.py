"""Row numbers, running totals and exact quantiles that never sort a whole group in one task.

Rows are first range-partitioned by their sort order, so a skewed group is spread over many
partitions. Each partition is then scanned independently and adjusted with a carry from the
preceding partitions. Only the first group in a partition can need a carry, so there are never more
carries than shuffle partitions.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from driftmill.functions.columns import ColumnLike
from driftmill.functions.numbers import integer_divide
from driftmill.session import create_literal_df, materialize

RANGE_COLUMN = "_range"


class _Aggregate(NamedTuple):
    """A running aggregate and the functions that merge its partial results."""

    compute: Callable[[ColumnLike], Column]
    merge_columns: Callable[[Column, Column], Column]
    merge_values: Callable[[Any, Any], Any]


_AGGREGATES = {
    "sum": _Aggregate(F.sum, lambda a, b: coalesce(a + b, a, b), operator.add),
    "min": _Aggregate(F.min, least, min),
    "max": _Aggregate(F.max, greatest, max),
}

AggregateSpecs = Mapping[str, tuple[str, ColumnLike]]


def with_row_id(
    rows: DataFrame,
    order_by: Sequence[ColumnLike],
    output_column: str = "row_id",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row IDs beginning at ``start``, using a single shuffle."""
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                RANGE_COLUMN: spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(RANGE_COLUMN).agg(F.min(output_column), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_ids = accumulate((size for _, _, size in partition_stats), initial=start)
    for (partition_id, min_id, _), start_id in zip(partition_stats, start_ids):
        offsets[partition_id] = start_id - min_id
    offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{RANGE_COLUMN}]"
    )
    return sorted_df.withColumn(output_column, col(output_column) + offset).drop(
        RANGE_COLUMN
    )


class OrderedRanges:
    """Rows range-partitioned on ``by`` and then ``order_by``, for computing running aggregates."""

    def __init__(
        self, rows: DataFrame, order_by: Sequence[ColumnLike], by: Sequence[str] = ()
    ) -> None:
        self.order_by, self.by = list(order_by), list(by)
        partitioned_df = rows.repartitionByRange(*by, *order_by).withColumn(
            RANGE_COLUMN, spark_partition_id()
        )
        self.rows = materialize(partitioned_df)

    def running(
        self,
        agg_specs: AggregateSpecs,
        rows: DataFrame | None = None,
        inclusive: bool = True,
    ) -> DataFrame:
        """Add a running aggregate per group for each ``name: (sum | min | max, column)``.

        ``rows`` may be the partitioned rows with extra columns. If ``inclusive`` is false, the
        aggregate excludes the current row and is null for the first row of a group.
        """
        rows = self.rows if rows is None else rows
        partial_aggs = [
            _AGGREGATES[kind].compute(x).alias(name)
            for name, (kind, x) in agg_specs.items()
        ]
        partials_df = rows.groupBy(RANGE_COLUMN, *self.by).agg(*partial_aggs)
        if self.by:
            carries_df = self._group_carries(partials_df, agg_specs)
            carry = when(col("_group") == struct(*self.by), col("_carry"))
        else:
            carries_df = self._table_carries(partials_df, agg_specs)
            carry = col("_carry")

        window = Window.partitionBy(RANGE_COLUMN, *self.by).orderBy(*self.order_by)
        window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        running_columns = {}
        for name, (kind, column) in agg_specs.items():
            aggregate, merge, _ = _AGGREGATES[kind]
            running_columns[name] = merge(carry[name], aggregate(column).over(window))
        joined_df = rows.join(broadcast(carries_df), RANGE_COLUMN, "left")
        return joined_df.withColumns(running_columns).drop("_group", "_carry")

    def _group_carries(
        self, partials_df: DataFrame, agg_specs: AggregateSpecs
    ) -> DataFrame:
        """Return the carry for each partition whose first ``_group`` starts in an earlier one."""
        preceding_window = Window.partitionBy(*self.by).orderBy(RANGE_COLUMN)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_columns = [
            _AGGREGATES[kind].compute(name).over(preceding_window).alias(name)
            for name, (kind, _) in agg_specs.items()
        ]
        carries_df = partials_df.select(
            RANGE_COLUMN,
            struct(*self.by).alias("_group"),
            struct(*carry_columns).alias("_carry"),
            count("*").over(preceding_window).alias("_earlier"),
        )
        return carries_df.where("_earlier > 0").drop("_earlier")

    @staticmethod
    def _table_carries(partials_df: DataFrame, agg_specs: AggregateSpecs) -> DataFrame:
        """Return each partition's carry from all earlier ones; collects one row per partition."""
        carries, acc = [], {}
        for summary in sorted(partials_df.collect()):
            carries.append({RANGE_COLUMN: summary[RANGE_COLUMN], "_carry": dict(acc)})
            for name, (kind, _) in agg_specs.items():
                if (value := summary[name]) is not None:
                    merge = _AGGREGATES[kind].merge_values
                    acc[name] = merge(acc[name], value) if name in acc else value
        schema = f"{RANGE_COLUMN} int, _carry {partials_df.drop(RANGE_COLUMN).schema.simpleString()}"
        return create_literal_df(partials_df.sparkSession, carries, schema)


def running_sums(
    rows: DataFrame,
    order_by: Sequence[ColumnLike],
    sums: Mapping[str, ColumnLike],
    by: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums within each group; a sum over no values is 0."""
    agg_specs = {name: ("sum", column) for name, column in sums.items()}
    summed_df = OrderedRanges(rows, order_by, by).running(
        agg_specs, inclusive=inclusive
    )
    return summed_df.withColumns({name: zeroifnull(name) for name in sums}).drop(
        RANGE_COLUMN
    )


def with_group_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group; safe for skewed groups."""
    return running_sums(rows, order_by, {output_column: lit(1)}, by)


def value_ranks(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-null values with their ``first_rank`` and ``last_rank``."""
    counts_df = (
        rows.where(isnotnull(column))
        .groupBy(*by, column)
        .agg(count("*").alias("copies"))
    )
    ranked_df = running_sums(counts_df, [column], {"last_rank": "copies"}, by)
    return ranked_df.withColumn("first_rank", expr("last_rank - copies + 1"))


def contains_rank(rank: Column) -> Column:
    """Return whether a ``value_ranks`` row covers the given 1-based rank."""
    return rank.between(col("first_rank"), col("last_rank"))


def nearest_rank(size: Column, percent: int) -> Column:
    """Compute the rank ``ceil(percent * size / 100)`` using integer arithmetic."""
    return integer_divide(size * percent + 99, 100)


def exact_median(rows: DataFrame, column: str) -> float | None:
    """Return the middle non-null value or the mean of the middle two; None if there are none."""
    ranks_df = value_ranks(rows, column)
    value_count = ranks_df.agg(F.sum("copies")).first()[0]
    if value_count is None:
        return None
    is_middle = contains_rank(lit((value_count + 1) // 2)) | contains_rank(
        lit(value_count // 2 + 1)
    )
    return ranks_df.where(is_middle).agg(avg(column)).first()[0]
