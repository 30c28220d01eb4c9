"""Column normalisation, row filtering, deduplication and missing-value imputation."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from driftmill.functions.columns import ColumnLike, all_of, quoted
from driftmill.functions.numbers import is_finite, nan_to_null
from driftmill.operators.ordering import exact_median


def normal_name(name: str) -> str:
    """Lowercase a column name and replace spaces and hyphens with underscores."""
    return re.sub("[ -]", "_", name.lower())


def select_required_columns(
    df: DataFrame, columns: Sequence[str], rename_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` by normalised name, raising an error that lists any missing columns."""
    names = [
        (rename_map or {}).get(name, name) for name in map(normal_name, df.columns)
    ]
    if missing := [name for name in columns if name not in names]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    if ambiguous := [name for name in columns if names.count(name) > 1]:
        raise ValueError(f"ambiguous columns: {', '.join(ambiguous)}")
    return df.toDF(*names).select(*map(quoted, columns))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown into expensive expressions.

    Spark pushes a filter below a projection by inlining the expressions, then infers constraints
    from them, and the number of constraints can double with each column. Filters on a generator's
    output cannot be pushed down, so emitting the values from one evaluates them once per row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_cols, inline(array(values)))


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.withColumns(
        {name: nan_to_null(quoted(name)) for name in float_columns(df)}
    )


def satisfies_rules(rules: Iterable[str]) -> Column:
    """Return whether a row satisfies all SQL conditions, treating a null result as false."""
    return coalesce(all_of(map(expr, rules)), lit(False))


def filter_rows(df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Replace NaN with null and return the rows that satisfy all SQL conditions."""
    return replace_nan_with_null(df).where(all_of(map(expr, rules)))


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return whether a row has no null, NaN or infinite value in ``columns``."""
    float_cols = float_columns(df)
    return all_of(
        is_finite(name) if name in float_cols else isnotnull(name) for name in columns
    )


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``subset`` (all columns by default)."""
    return df.where(is_complete(df, df.columns if subset is None else subset))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    keep: str = "first",
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per key. Null keys compare equal and nulls sort first.

    Uses an aggregation, so duplicates are dropped before the shuffle and heavily duplicated keys
    do not cause skew.
    """
    agg_func = {"first": min_by, "last": max_by}[keep]
    value_struct = struct(*(name for name in df.columns if name not in keys))
    # Spark uses sort aggregation for whole rows; a leading hash short-circuits most comparisons.
    group_cols = [xxhash64(*keys), *keys] if len(keys) > 2 else keys
    deduped = df.groupBy(*group_cols).agg(
        agg_func(value_struct, struct(*order_by)).alias("_kept")
    )
    return deduped.select(*keys, "_kept.*").select(*df.columns)


def with_numeric_features(
    df: DataFrame,
    exclude: Collection[str],
    fill_value: float = 0.0,
    name: str = "features",
) -> DataFrame:
    """Add an array of the numeric (not boolean) columns in schema order, filling null and NaN."""
    feature_cols = [
        coalesce(nan_to_null(col(field.name).cast("double")), lit(fill_value))
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]
    return df.withColumn(name, array(*feature_cols))


def impute(
    df: DataFrame,
    constants: Mapping[str, Any] | None = None,
    medians: Iterable[str] = (),
) -> DataFrame:
    """Fill nulls with constants or exact medians. Medians are truncated for integer columns."""
    fill_values = {
        **(constants or {}),
        **{name: exact_median(df, name) for name in medians},
    }
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(dtypes[name]))
            for name, value in fill_values.items()
        }
    )
