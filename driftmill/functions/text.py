"""String normalisation and value mapping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    lower,
    translate,
    try_element_at,
    when,
)

from driftmill.functions.columns import ColumnLike, as_column

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Strings that represent missing values in source feeds.
MISSING_SENTINELS = ("", "nan", "null", "none")
# Strings that represent boolean true in source files.
TRUTHY_VALUES = ("yes", "true", "t", "1")


def trim_white_space(text: ColumnLike) -> Column:
    """Trim all ASCII whitespace, unlike ``trim``, which only removes spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def normalize_missing(
    text: ColumnLike,
    sentinels: Iterable[str] = MISSING_SENTINELS,
    default: str | None = None,
    ignore_case: bool = False,
) -> Column:
    """Replace nulls and sentinel values with ``default``, leaving other text unchanged."""
    text = as_column(text)
    if ignore_case:
        is_sentinel = lower(text).isin([sentinel.lower() for sentinel in sentinels])
    else:
        is_sentinel = text.isin(list(sentinels))
    return when(~is_sentinel, text).otherwise(default)


def map_values(
    value: ColumnLike,
    mapping: Mapping[Any, Any],
    default: Any = None,
    ignore_case: bool = False,
) -> Column:
    """Look up values in a small literal map; return ``default`` for null and unmapped values."""
    if not mapping:
        return lit(default)
    if ignore_case:
        value, mapping = lower(value), {
            key.lower(): item for key, item in mapping.items()
        }
    lookup = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup, as_column(value)), lit(default))


def to_flag(text: ColumnLike, truthy_values: Iterable[str] = TRUTHY_VALUES) -> Column:
    """Check whether the lowercased text is in ``truthy_values``; return false for null."""
    return coalesce(lower(text).isin(list(truthy_values)), lit(False))


def strip_chars(text: ColumnLike, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return translate(text, chars, "")
