"""Field validation for string columns and JSON requests, reporting each violation by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    size,
    sort_array,
    when,
)

from driftmill.functions.columns import any_of, first_matching_label
from driftmill.functions.numbers import parse_double, is_whole
from driftmill.functions.text import map_values
from driftmill.schemas import columns_ddl
from driftmill.sources.feeds import parse_bodies

MALFORMED_BODY = "body:malformed"


@dataclass(frozen=True)
class FieldRule:
    """Validation rules for one field. Bounds are inclusive; ``warn_only`` rules never reject a row.

    ``only_if`` is a SQL predicate that selects the rows the rules apply to.
    """

    name: str
    kind: Literal["text", "number", "whole", "flag"] = "text"
    required: bool = True
    low: float | None = None
    high: float | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] | None = None
    warn_only: bool = False
    only_if: str | None = None

    def typed(self) -> Column:
        """Parse a non-text field as a double or boolean; null if it does not match ``kind``."""
        if self.kind == "text":
            return col(self.name)
        if self.kind == "flag":
            return map_values(self.name, {"true": True, "false": False})
        number = parse_double(self.name)
        return when(is_whole(number), number) if self.kind == "whole" else number

    def violation(self, typed_value: Column) -> Column:
        """Return ``name:rule`` for the first rule the field violates, or null if it is valid."""
        checks = {}
        if self.required:
            checks["missing"] = isnull(self.name)
        if self.kind != "text":
            checks["type"] = isnotnull(self.name) & isnull(typed_value)
        out_of_range = [] if self.low is None else [typed_value < self.low]
        out_of_range += [] if self.high is None else [typed_value > self.high]
        if out_of_range:
            checks["range"] = any_of(out_of_range)
        if self.max_length is not None:
            checks["length"] = length(self.name) > self.max_length
        if self.allowed is not None:
            checks["value"] = ~col(self.name).isin(*self.allowed)
        first_violation = first_matching_label(
            {f"{self.name}:{rule}": failed for rule, failed in checks.items()}
        )
        return (
            first_violation
            if self.only_if is None
            else when(expr(self.only_if), first_violation)
        )


def validate_rows(df: DataFrame, fields: Sequence[FieldRule]) -> DataFrame:
    """Parse the string fields and add sorted ``violations`` and ``warnings``, plus ``accepted``."""
    typed_df = df.withColumns(
        {f"_typed_{field.name}": field.typed() for field in fields}
    )
    typed_columns = {field.name: col(f"_typed_{field.name}") for field in fields}

    def build_violations(warn_only: bool) -> Column:
        violations = [
            f.violation(typed_columns[f.name])
            for f in fields
            if f.warn_only == warn_only
        ]
        return sort_array(array_compact(array(*violations).cast("array<string>")))

    validated_df = typed_df.withColumns(
        {"violations": build_violations(False), "warnings": build_violations(True)}
    )
    return validated_df.withColumns(
        {**typed_columns, "accepted": size("violations") == 0}
    ).drop(*(f"_typed_{name}" for name in typed_columns))


def _field_text_sql(field: FieldRule) -> str:
    """Build SQL for a field's text, undoing Spark's rewrite of numeric overflow to "Infinity"."""
    field_path = f"content.{field.name}"
    if field.kind not in ("number", "whole"):
        return field_path
    overflow_cases = (
        """WHEN '"Infinity"' THEN '1e999' WHEN '"-Infinity"' THEN '-1e999'"""
    )
    return f"CASE {field_path} {overflow_cases} ELSE {field_path} END AS {field.name}"


def validate_bodies(requests_df: DataFrame, fields: Sequence[FieldRule]) -> DataFrame:
    """Add the validated fields of the JSON ``body``; numbers and booleans may be quoted or not."""
    input_columns = requests_df.columns
    field_names = [field.name for field in fields]
    parsed_df = parse_bodies(requests_df, columns_ddl(field_names, "string"))
    flattened_df = parsed_df.selectExpr(
        *input_columns, "content IS NULL AS _bad", *map(_field_text_sql, fields)
    )
    validated_df = validate_rows(flattened_df, fields)
    return validated_df.selectExpr(
        *input_columns,
        *field_names,
        "accepted AND NOT _bad AS accepted",
        f"if(_bad, array('{MALFORMED_BODY}'), violations) AS violations",
    )
