"""Numeric parsing, validation and conversion."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    nullifzero,
    regexp_extract,
    rint,
    rlike,
    try_divide,
    when,
)

from driftmill.functions.columns import ColumnLike, as_column
from driftmill.functions.text import trim_white_space

# Spark's casts also accept "Infinity", "1d" and hexadecimal floats, so validate with a regex first.
DECIMAL_PATTERN = (
    r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"

_INTEGER_LIMITS = {"int": 2.0**31, "bigint": 2.0**63}


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Uses a range predicate to allow Parquet filter pushdown; Spark sorts NaN above infinity.
    """
    number = as_column(value)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(value)
    return when(F.abs(number) < math.inf, number)


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(value, lit(None))


def is_whole(value: ColumnLike) -> Column:
    """Check whether a double has no fractional part."""
    return rint(value) == as_column(value)


def parse_double(text: ColumnLike) -> Column:
    """Parse ASCII decimal or scientific notation as a double; return null for other text."""
    text = as_column(text)
    return when(rlike(text, lit(DECIMAL_PATTERN)), text.try_cast("double"))


def parse_integer_strict(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse ASCII digits with optional sign and space padding; null if invalid or out of range."""
    text = as_column(text)
    return when(rlike(text, lit(INTEGER_PATTERN)), text.try_cast(data_type))


def is_plain_integer(text: ColumnLike) -> Column:
    """Check whether text is an unpadded integer too short to overflow (the common fast path)."""
    return rlike(text, lit(PLAIN_INTEGER_PATTERN))


def parse_number_lenient(
    text: ColumnLike, data_type: str = "int", default: float | None = 0
) -> Column:
    """Trim and parse decimal text, returning ``default`` if invalid and null on overflow.

    Integer types truncate toward zero.
    """
    number = coalesce(parse_double(trim_white_space(text)), lit(default))
    direct_cast = as_column(text).try_cast(data_type)
    return when(is_plain_integer(text), direct_cast).otherwise(
        number.try_cast(data_type)
    )


def extract_code(
    text: ColumnLike,
    pattern: str = r"C(\d+)",
    data_type: str = "int",
    default: float | None = 0,
) -> Column:
    """Extract the first number ``pattern`` captures, ignoring case; otherwise parse leniently."""
    code = regexp_extract(text, f"(?i){pattern}", 1).try_cast("double")
    return coalesce(code, parse_number_lenient(text, "double", default)).try_cast(
        data_type
    )


def to_exact_int(value: ColumnLike, data_type: str = "bigint") -> Column:
    """Cast a double to ``int`` or ``bigint``; return null for fractions, NaN and overflow."""
    number = as_column(value)
    in_range = number < _INTEGER_LIMITS[data_type]
    return when(is_whole(number) & in_range, number.try_cast(data_type))


def fits_decimal(value: ColumnLike, precision: int, scale: int) -> Column:
    """Check whether a double fits the decimal type after rounding, avoiding an expensive cast."""
    overflow_threshold = 10 ** (precision - scale) - Decimal("0.5").scaleb(-scale)
    return F.abs(value) < float(overflow_threshold)


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(nan_to_null(denominator) > 0, try_divide(numerator, denominator))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_bounded_decimal(
    value: ColumnLike, limit: float = 9.9999e7, data_type: str = "decimal(12,4)"
) -> Column:
    """Cast to a decimal, rounding half up; magnitudes above ``limit`` become null."""
    number = as_column(value)
    return when(F.abs(number) <= limit, number.try_cast(data_type))


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53-bit precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def percentage(part: ColumnLike, total: ColumnLike) -> Column:
    """Compute ``100 * part / total`` in integer arithmetic, rounding half up to two places."""
    total = as_column(total)
    basis_points = integer_divide(
        as_column(part) * 20_000 + total, nullifzero(total * 2)
    )
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
