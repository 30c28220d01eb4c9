"""Tests for running aggregates and the sequential rules built on them, against Python loops."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc_nulls_last

from driftmill.operators import challenges
from driftmill.operators.ordering import (
    RANGE_COLUMN,
    OrderedRanges,
    exact_median,
    with_row_id,
)
from tests.support import make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("at_scale")


def test_row_ids_follow_sort_order_across_partitions(spark):
    keys = [None, *map(str, random.Random(1).sample(range(10_000), 500))]
    df = make_df(spark, "key string", [(key,) for key in keys])
    numbered_df = with_row_id(df, [asc_nulls_last("key")], start=2**40)
    assert collect_tuples(numbered_df, "row_id", "key") == list(
        enumerate([*sorted(keys[1:]), None], 2**40)
    )


def test_skewed_group_is_split_and_running_aggregates_span_ranges(spark):
    rng = random.Random(2)
    data = [
        (rng.choice([None, None, None, "a", f"g{n}"]), n, rng.randrange(99))
        for n in range(600)
    ]
    ranges = OrderedRanges(
        make_df(spark, "name string, n int, x int", data), ["n"], ["name"]
    )
    assert (
        ranges.rows.where("name IS NULL").select(RANGE_COLUMN).distinct().count() >= 4
    )

    expected = []
    for name in {row[0] for row in data}:
        sort_keys, values = zip(*((n, x) for group, n, x in data if group == name))
        expected += zip(
            sort_keys,
            accumulate(values),
            accumulate(values, min),
            accumulate(values, max),
        )
    running_df = ranges.running({agg: (agg, "x") for agg in ("sum", "min", "max")})
    assert collect_tuples(running_df, "n", "sum", "min", "max") == sorted(expected)


@pytest.mark.parametrize("values", [[2007, 2008], [5], [1] * 40 + list(range(60))])
def test_median_is_exact(spark, values):
    df = make_df(spark, "x int", [(None,), *((value,) for value in values)])
    assert exact_median(df, "x") == statistics.median(values)


def test_replay_promotions_matches_sequential_loop(spark, monkeypatch):
    monkeypatch.setattr(challenges, "_CHUNK_ROWS", 30)
    rng = random.Random(3)
    errors_by_model = {
        "steadily better": [100 * 0.99**n for n in range(150)],
        "noisy": [rng.uniform(1, 100) for _ in range(120)],
        "on the margin": [100.0, 95.0, 96.0, 94.9, 91.0, 0.0, 0.0],
        "negative": [5.0, -100.0, -96.0, -80.0, -92.0],
    }
    data, expected = [], []
    for name, errors in errors_by_model.items():
        champion = None
        for version, error in enumerate(errors):
            decision = "not_promoted"
            if champion is None or error < errors[champion] * 0.95:
                decision = "promoted" if version else "promoted_first_model"
                champion = version
            data.append((len(data), name, version, error))
            expected.append((*data[-1], decision, champion, errors[champion]))
    df = make_df(
        spark,
        "version_id bigint, model_name string, model_version bigint, error double",
        data,
    )
    assert collect_tuples(challenges.replay_promotions(df)) == expected
