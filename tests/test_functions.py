"""Edge-case tests for column functions."""

import hashlib
import math
from decimal import Decimal

from pyspark.sql.functions import col, expr, lit

from driftmill.functions import hashing, numbers, payloads, scores, text
from tests.support import make_df, settings


def assert_column_cases(spark, data_type, column, cases):
    """Check ``column``, an expression over ``x``, against ``(input, expected)`` pairs."""
    df = make_df(spark, f"x {data_type}", [(value,) for value, _ in cases])
    assert [row[0] for row in df.select(column).collect()] == [
        expected for _, expected in cases
    ]


def test_parse_number_lenient_truncates_and_defaults(spark):
    numeric_cases = [
        (" 12.9\r\n", 12),
        ("-6.7", -6),
        ("1e3", 1000),
        ("2147483648", None),
    ]
    invalid_cases = [
        (value, 0) for value in ("", "NaN", "abc", "1d", "Infinity", "0x1p3", None)
    ]
    assert_column_cases(
        spark,
        "string",
        numbers.parse_number_lenient("x"),
        numeric_cases + invalid_cases,
    )
    assert_column_cases(
        spark,
        "string",
        numbers.parse_number_lenient("x", "double", None),
        [(".5", 0.5), ("a", None)],
    )


def test_extract_code_matches_anywhere_ignoring_case(spark):
    cases = [
        ("C7744", 7744),
        ("xc12y", 12),
        ("cC3c4", 3),
        ("40.0", 40),
        ("rock", 0),
        (None, 0),
    ]
    assert_column_cases(spark, "string", numbers.extract_code("x"), cases)


def test_parse_integer_strict_allows_only_space_padding(spark):
    cases = [
        (" +007 ", 7),
        ("7\n", None),
        ("\t7", None),
        ("7.0", None),
        ("2147483648", None),
    ]
    assert_column_cases(spark, "string", numbers.parse_integer_strict("x"), cases)


def test_to_exact_int_rejects_fractions_and_overflow(spark):
    cases = [
        (601.0, 601),
        (2.5, None),
        (2.0**63, None),
        (-(2.0**63), -(2**63)),
        (math.nan, None),
    ]
    assert_column_cases(spark, "double", numbers.to_exact_int("x"), cases)


def test_fits_decimal_matches_try_cast(spark):
    boundary = 9999999999.995
    values = [math.nextafter(boundary, 0), boundary, -boundary, 0.0, math.inf, math.nan]
    is_castable = col("x").try_cast("decimal(12,2)").isNotNull()
    assert_column_cases(
        spark,
        "double",
        numbers.fits_decimal("x", 12, 2) == is_castable,
        [(x, True) for x in values],
    )


def test_bounded_ratio_is_null_for_invalid_divisor_or_overflow(spark):
    ratio = numbers.to_bounded_decimal(numbers.safe_ratio(lit(300_000.0), "x"))
    null_cases = [(divisor, None) for divisor in (0.0, -1.0, 0.001, math.nan, None)]
    assert_column_cases(
        spark, "double", ratio, [(1500.0, Decimal("200.0000")), *null_cases]
    )


def test_percentages_round_half_up(spark):
    cases = [(1, Decimal("0.13")), (800, Decimal("100.00")), (0, Decimal("0.00"))]
    assert_column_cases(spark, "bigint", numbers.percentage("x", lit(800)), cases)


def test_normalize_missing_replaces_sentinels_with_default(spark):
    case_sensitive = text.normalize_missing("x", ["?"], "Unknown")
    assert_column_cases(
        spark,
        "string",
        case_sensitive,
        [("?", "Unknown"), (" ? ", " ? "), (None, "Unknown")],
    )
    case_insensitive = text.normalize_missing("x", ignore_case=True)
    assert_column_cases(
        spark, "string", case_insensitive, [("NULL", None), ("", None), ("Nun", "Nun")]
    )


def test_recoding_and_flags(spark):
    recoded = text.map_values("x", {"M": "Male"}, "other", ignore_case=True)
    assert_column_cases(
        spark, "string", recoded, [("m", "Male"), ("m ", "other"), (None, "other")]
    )
    assert_column_cases(
        spark, "string", text.map_values("x", {"NO": 0}), [("NO", 0), ("no", None)]
    )
    assert_column_cases(
        spark,
        "string",
        text.to_flag("x"),
        [("YES", True), ("No", False), (None, False)],
    )
    assert_column_cases(
        spark, "string", text.strip_chars("x", "[)"), [("[70-80)", "70-80")]
    )


def test_hashes_can_be_reproduced_outside_spark(spark):
    def sha256_hex(value):
        return hashlib.sha256(value.encode()).hexdigest()

    cases = [(" ñ", sha256_hex(" ñ|1")), (None, sha256_hex("None|1"))]
    assert_column_cases(
        spark, "string", hashing.row_fingerprint(["x", lit("1")]), cases
    )
    bucket_cases = [
        (key, int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100) for key in "7añ"
    ]
    assert_column_cases(spark, "string", hashing.hash_bucket("x"), bucket_cases)


def test_map_serialization_and_merge(spark):
    json_cases = [
        ({"b": None, "a": 'é"'}, '{"a":"é\\"","b":null}'),
        ({}, "{}"),
        (None, None),
    ]
    assert_column_cases(
        spark, "map<string,string>", payloads.map_to_json("x"), json_cases
    )
    merge_cases = [
        ({"a": "old", "b": "kept"}, {"a": "new", "b": "kept"}),
        (None, {"a": "new"}),
    ]
    assert_column_cases(
        spark,
        "map<string,string>",
        payloads.merge_maps("x", expr("map('a', 'new')")),
        merge_cases,
    )


def test_decode_scores_breaks_ties_by_first_class(spark):
    label = scores.decode_scores("x", lit(["a", "b", "c"]))["predicted_label"]
    cases = [
        ([0.5], "Negative"),
        ([0.51], "Positive"),
        ([0.1, 0.4, 0.4], "b"),
        ([0.1, 0.9], "1"),
    ]
    assert_column_cases(spark, "array<double>", label, cases)
    assert_column_cases(
        spark, "array<double>", scores.softmax("x", 2), [([1e9, 1e9], [0.5, 0.5])]
    )
