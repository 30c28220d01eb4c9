"""Small helpers for combining columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, struct, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, such as a status or reason code."""
    case_expr = None
    for label, condition in cases.items():
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return (
        lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )


def nulls_last(value: ColumnLike) -> Column:
    """Build a nulls-last sort key that, unlike a sort order, also works inside ``min_by``."""
    return struct(isnull(value).alias("missing"), as_column(value).alias("value"))
