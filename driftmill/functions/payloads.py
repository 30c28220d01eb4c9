"""Helpers for JSON payloads and map columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    isnull,
    json_array_length,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    sort_array,
    to_json,
    try_element_at,
    when,
)

from driftmill.functions.columns import ColumnLike

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_body(body: ColumnLike, schema: str) -> Column:
    """Parse a JSON body with the given schema; pass the result to ``valid_object_or_null``.

    Spark's parser stops at the end of the first value and ignores trailing content. To detect it,
    the body is parsed twice: wrapped in an object and wrapped in an array. Trailing content can
    close or continue only one of the two wrappers, so it is never valid in both.
    """
    array_json = concat(lit("["), body, lit("]"))
    object_json = concat(lit('{"content":'), body, lit("}"))
    parsed = from_json(
        object_json,
        f"content struct<{schema}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    return when(json_array_length(array_json) == 1, parsed)


def valid_object_or_null(parsed: Column) -> Column:
    """Return the parsed struct if the body was one JSON object matching the schema, else null."""
    return when(isnull(parsed["unreadable"]), parsed["content"])


def get_map_value(mapping: ColumnLike, key: str) -> Column:
    """Return the value for ``key``, or null if the key is missing or the map is null."""
    return try_element_at(mapping, lit(key))


def map_to_columns(mapping: ColumnLike, keys: Iterable[str]) -> dict[str, Column]:
    """Extract one column per key, for use with ``withColumns``."""
    return {key: get_map_value(mapping, key) for key in keys}


def merge_maps(mapping: ColumnLike, updates: ColumnLike) -> Column:
    """Upsert ``updates`` into the map; if either map is null, return the other."""
    unchanged = map_filter(mapping, lambda key, _: ~map_contains_key(updates, key))
    return coalesce(map_concat(unchanged, updates), updates, mapping)


def map_to_json(mapping: ColumnLike) -> Column:
    """Serialise a map to compact JSON with sorted keys, preserving null values."""
    return to_json(map_from_entries(sort_array(map_entries(mapping))))
