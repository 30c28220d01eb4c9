"""Table profiling. Each profile covers its columns in one pass and aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from driftmill.functions.columns import ColumnLike, quoted
from driftmill.functions.numbers import finite_or_null, percentage
from driftmill.operators.cleaning import replace_nan_with_null
from driftmill.operators.joins import fits_broadcast, join_lookup
from driftmill.operators.ordering import running_sums
from driftmill.session import create_literal_df, materialize


def table_summary(df: DataFrame, batch_column: str, time_column: str) -> DataFrame:
    """Return one row with ``total_rows``, the exact number of ``batches`` and ``last_update``."""
    return df.agg(
        F.count("*").alias("total_rows"),
        count_distinct(batch_column).alias("batches"),
        F.max(time_column).alias("last_update"),
    )


def group_counts(
    df: DataFrame, keys: Sequence[ColumnLike], output_column: str = "row_count"
) -> DataFrame:
    """Count the rows per group, treating null as its own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_column))


def share_of_total(
    df: DataFrame, keys: Sequence[str], shares: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return group counts with percentages of all rows, each grouped by a subset of ``keys``."""
    result_df = counts_df = materialize(group_counts(df, keys))
    total = counts_df.agg(F.sum("row_count")).scalar()
    for name, level_keys in shares.items():
        if list(level_keys) == list(keys):
            result_df = result_df.withColumn(name, percentage("row_count", total))
            continue
        group_key = struct(*level_keys).alias("_level")
        subtotals_df = counts_df.groupBy(group_key).agg(F.sum("row_count").alias(name))
        result_df = join_lookup(
            result_df.select("*", group_key), subtotals_df, ["_level"], "inner", keys
        )
        result_df = result_df.withColumn(name, percentage(name, total)).drop("_level")
    return result_df


def latest_batch_stats(
    df: DataFrame, is_usable: Column, batch_column: str = "batch_id"
) -> DataFrame:
    """Return one row with the latest batch, its ``batch_rows`` and table-wide ``usable_rows``."""
    batches_df = df.groupBy(batch_column).agg(
        F.count("*").alias("batch_rows"), count_if(is_usable).alias("usable_rows")
    )
    return batches_df.agg(
        F.max(batch_column).alias(batch_column),
        zeroifnull(max_by("batch_rows", batch_column)).alias("batch_rows"),
        zeroifnull(F.sum("usable_rows")).alias("usable_rows"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return column types and counts of missing (null/NaN) and present values and incomplete rows."""
    names, types = zip(*df.dtypes)
    columns = list(map(quoted, names))
    totals_df = replace_nan_with_null(df).selectExpr(
        "count(*) AS row_count",
        f"array({', '.join(f'count({column})' for column in columns)}) AS present",
        f"count_if({' OR '.join(f'{column} IS NULL' for column in columns)}) AS rows_with_gap",
    )
    per_column_df = totals_df.select(
        "*", posexplode("present").alias("position", "present_count")
    )
    return per_column_df.select(
        get(lit(list(names)), "position").alias("column_name"),
        get(lit(list(types)), "position").alias("data_type"),
        expr("row_count - present_count AS missing_count"),
        "present_count",
        "rows_with_gap",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct ``raw_value`` and ``row_count``, including nulls."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "raw_value")
    return group_counts(unpivoted_df, ["column_name", "raw_value"])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over rows where both are finite.

    The correlation is null if either column is constant on those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_df = df.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in columns)
    )
    pairs_sql = ", ".join(
        f"named_struct('x', {quoted(a)}, 'y', {quoted(b)})" for a, b in pairs
    )
    pair_stats_df = (
        numeric_df.selectExpr(f"posexplode(array({pairs_sql})) AS (pair_no, pair)")
        .select("pair_no", "pair.*")
        .dropna()
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_rows"),
            expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
            expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS coefficient"
            ),
        )
    )
    matrix_entries = [
        {
            "column_a": a,
            "column_b": b,
            "pair_no": pairs.index((a, b) if (a, b) in pairs else (b, a)),
        }
        for a, b in product(columns, columns)
    ]
    matrix_df = create_literal_df(
        df.sparkSession, matrix_entries, "column_a string, column_b string, pair_no int"
    )
    return matrix_df.join(pair_stats_df, "pair_no", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "CASE WHEN both_vary THEN "
        "if(column_a = column_b, 1D, greatest(-1D, least(1D, coefficient))) END AS correlation",
    )


def histogram(
    df: DataFrame, columns: Sequence[str], by: str, bins: int = 20
) -> DataFrame:
    """Count each column's finite values in equal-width bins over each group's own range.

    Empty bins are included, and the last bin includes its upper bound. A single-value range is
    widened by 0.5 on both sides. Rows with a null group key are excluded.
    """
    keys = [by, "feature"]
    values_df = df.unpivot([by], list(columns), "feature", "value")
    values_df = values_df.withColumn("value", finite_or_null("value")).dropna()
    bounds_df = materialize(
        values_df.groupBy(*keys).agg(
            expr("min(value) - if(min(value) = max(value), 0.5D, 0D) AS low"),
            expr("max(value) + if(min(value) = max(value), 0.5D, 0D) AS high"),
        )
    )
    bin_no = expr(
        f"int(least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1})) AS bin_no"
    )
    joined_df = join_lookup(
        values_df, bounds_df, keys, "inner", ["value"], fits_broadcast(bounds_df)
    )
    bins_df = bounds_df.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
    return bins_df.join(
        group_counts(joined_df, [*keys, bin_no]), [*keys, "bin_no"], "left"
    ).selectExpr(
        *keys,
        "bin_no",
        f"low + bin_no * (high - low) / {bins} AS bin_start",
        f"low + (bin_no + 1) * (high - low) / {bins} AS bin_end",
        "coalesce(row_count, 0) AS row_count",
    )


def layer_stats(
    layers: Mapping[str, DataFrame],
    distinct: Mapping[str, ColumnLike],
    means: Mapping[str, str],
    time_column: str,
) -> DataFrame:
    """Return each layer's row count, exact distinct counts, finite-value means and time range."""
    agg_exprs = [
        F.count("*").alias("total_records"),
        *(count_distinct(column).alias(name) for name, column in distinct.items()),
        *(avg(finite_or_null(column)).alias(name) for name, column in means.items()),
        F.min(time_column).alias("first_record"),
        F.max(time_column).alias("last_record"),
    ]
    summary_dfs = [
        df.agg(lit(name).alias("layer"), *agg_exprs) for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def get_latest_records(
    df: DataFrame, time_column: str, count: int, tiebreaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``count`` rows per group with a 1-based ``recency``; null times rank last.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most
    ``count`` rows of a large group.
    """
    recency_window = Window.partitionBy(*by).orderBy(
        desc(time_column), desc(tiebreaker)
    )
    ranked_df = df.withColumn("recency", row_number().over(recency_window))
    return ranked_df.where(col("recency") <= count)


def rank_by_count(
    groups_df: DataFrame, count_column: str, output_column: str
) -> DataFrame:
    """Rank groups by descending row count; equal counts share a rank.

    Only the distinct counts are sorted and broadcast. ``n`` rows produce at most
    ``sqrt(2 n)`` distinct counts.
    """
    groups_df = materialize(groups_df)
    frequencies_df = group_counts(groups_df, [count_column], "_groups")
    offsets_df = running_sums(
        frequencies_df,
        [desc(count_column)],
        {output_column: "_groups"},
        inclusive=False,
    )
    ranks_df = offsets_df.select(
        count_column, (col(output_column) + 1).alias(output_column)
    )
    return groups_df.join(broadcast(ranks_df), count_column).select(
        *groups_df.columns, output_column
    )
