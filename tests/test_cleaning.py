"""Conforming, filtering, validating and batching rows."""

import math
from datetime import datetime

import pytest

from driftmill.operators import batching, cleaning
from driftmill.operators.validation import FieldRule, validate_bodies, validate_rows
from tests.support import make_df, collect_tuples


def test_columns_are_matched_by_normalised_name(spark):
    df = spark.range(1).selectExpr("1 AS `SOIL type-No`", "2 AS Slope", "3 AS `a.b`")
    assert collect_tuples(
        cleaning.select_required_columns(
            df, ["tilt", "soil_type_no"], {"slope": "tilt"}
        )
    ) == [(2, 1)]
    with pytest.raises(ValueError, match="missing columns: aspect, label"):
        cleaning.select_required_columns(df, ["aspect", "slope", "label"])


def test_nan_fails_filters_and_counts_as_missing(spark):
    df = make_df(spark, "x double", [(1.0,), (0.0,), (math.nan,), (math.inf,), (None,)])
    assert collect_tuples(cleaning.filter_rows(df, ["x > 0"])) == [(1.0,), (math.inf,)]
    assert collect_tuples(cleaning.drop_incomplete(df)) == [(0.0,), (1.0,)]


def test_dedup_is_null_safe_and_treats_signed_zeros_as_equal(spark):
    data = [(None, 0.0, "a", 2), (None, -0.0, "a", 1), (None, 0.0, "A", 3)]
    df = make_df(spark, "p int, q double, r string, n int", data)
    assert collect_tuples(cleaning.dedup_by_key(df, ["p", "q", "r"], ["n"]), "n") == [
        (1,),
        (3,),
    ]


def test_impute_truncates_median_for_integer_column(spark):
    df = make_df(
        spark, "year int, sex string", [(2007, "f"), (2008, None), (None, "m")]
    )
    imputed_df = cleaning.impute(df, {"sex": "Unknown"}, medians=["year"])
    assert collect_tuples(imputed_df) == [(2007, "f"), (2007, "m"), (2008, "Unknown")]


def test_violations_reject_rows_unless_warn_only(spark):
    rules = [
        FieldRule("label", "whole", low=0, high=6, warn_only=True),
        FieldRule("state", allowed=("raw",), max_length=5),
    ]
    data = [
        (1, "6", "raw"),
        (2, "7", "raw"),
        (3, "x", "done"),
        (4, "0", "too long"),
        (5, "0", None),
    ]
    validated_df = validate_rows(
        make_df(spark, "n int, label string, state string", data), rules
    )
    assert collect_tuples(validated_df, "n", "accepted", "violations", "warnings") == [
        (1, True, [], []),
        (2, True, [], ["label:range"]),
        (3, False, ["state:value"], ["label:type"]),
        (4, False, ["state:length"], []),
        (5, False, ["state:missing"], []),
    ]


def test_body_must_be_single_json_object(spark):
    # Synthetic bodies; all but the first are deliberately malformed.
    bodies = [
        ' {"x": "3.0"} ',
        '{"x": 3} 4',
        '{"x": 3',
        '[{"x": 3}]',
        "{'x': 3}",
        "null",
        "",
        None,
    ]
    bodies += [
        '{"x": 3}' + suffix
        for suffix in (',"y":1', "}", "]", ',"closed":true} junk', ",{}")
    ]
    validated_df = validate_bodies(
        make_df(spark, "n int, body string", list(enumerate(bodies))),
        [FieldRule("x", "whole")],
    )
    malformed = [(n, None, ["body:malformed"]) for n in range(1, len(bodies))]
    assert collect_tuples(validated_df, "n", "x", "violations") == [
        (0, 3.0, []),
        *malformed,
    ]


def test_overflowing_number_parses_the_same_quoted_or_unquoted(spark):
    bodies = make_df(spark, "body string", [('{"x": -1e999}',), ('{"x": "-1e999"}',)])
    assert (
        collect_tuples(validate_bodies(bodies, [FieldRule("x", "number")]), "x")
        == [(float("-inf"),)] * 2
    )


def test_stamp_batch_assigns_next_batch_id(spark):
    existing = make_df(spark, "batch_id bigint", [(4,), (None,)])
    assert batching.stamp_batch(spark.range(1), existing).first().batch_id == 5
    assert batching.stamp_batch(spark.range(1), existing.limit(0)).first().batch_id == 1
    assert batching.new_batch_name(datetime(2025, 3, 1)).startswith("2025-03-01_")


@pytest.mark.parametrize(
    ("size", "lines"), [(1, [2]), (2, [2, 3]), (4, [1, 2, 3, 4]), (9, [1, 2, 3, 4, 5])]
)
def test_next_batch_uses_lexicographic_order_with_nulls_last(spark, size, lines):
    data = [
        ("9", 1, None),
        ("10", 2, None),
        ("10", 3, None),
        (None, 4, None),
        (None, 5, None),
        ("0", 6, 1),
    ]
    df = make_df(spark, "key string, line int, batch_id bigint", data)
    batch_df = df.where(batching.in_next_batch(df, ["key", "line"], size))
    assert collect_tuples(batch_df, "line") == [(line,) for line in lines]


def test_backlog_is_split_by_batch_size(spark, at_scale):
    df = spark.range(25).selectExpr("id", "if(id < 2, 7L, NULL) AS batch_id")
    sizes = batching.assign_batches(df, ["id"], size=10).groupBy("batch_id").count()
    assert collect_tuples(sizes) == [(8, 10), (9, 10), (10, 3)]
