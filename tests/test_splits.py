"""Tests for exact-size random sampling and train/test splits."""

import math
from collections import Counter

from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from driftmill.operators import splits
from driftmill.plans.cover.analysis import cover_slice_sample, cover_stratified_split
from driftmill.plans.listings.analysis import listing_holdout_split
from tests.support import collect_tuples


@example_settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(), st.integers(1, 10**12), min_size=1))
def test_quotas_sum_to_sample_size_and_are_proportional(sizes):
    quotas = splits.proportional_quotas(sizes, 0.2)
    total = sum(sizes.values())
    sample_size = -(-total // 5)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[stratum] * total - sample_size * size) < total
        for stratum, size in sizes.items()
    )


def test_quotas_are_exact_and_break_ties_by_lowest_class():
    assert splits.proportional_quotas({"all": 342}, 0.2) == {"all": 69}
    assert splits.proportional_quotas({"all": 100}, 0.07) == {"all": 7}
    assert splits.proportional_quotas({2: 2, None: 2, 1: 2}, 0.1) == {
        1: 1,
        2: 0,
        None: 0,
    }


def test_sample_exact_selects_lowest_hashes_with_small_sort_limit(spark, monkeypatch):
    monkeypatch.setattr(splits, "_SORT_LIMIT", 2)
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3500 THEN 'a' WHEN id > 3501 THEN 'b' END s"
    )
    quotas = {"a": 700, "b": 0, None: 2}
    sample = splits.sample_exact(df.repartition(7), "id", lambda sizes: quotas, "s")

    expected, seen_counts = [], Counter()
    for key, stratum in df.orderBy(xxhash64(lit(42), "id")).collect():
        seen_counts[stratum] += 1
        expected += [(key,)] if seen_counts[stratum] <= quotas[stratum] else []
    assert collect_tuples(df.where(sample.is_drawn), "id") == sorted(expected)
    assert (sample.drawn_rows, sample.other_rows) == (702, 4298)


def test_holdout_split_is_determined_by_seed(spark):
    df = spark.range(500).selectExpr("string(id) AS key")
    samples = [
        collect_tuples(df.where(splits.holdout_split(df, "key", seed=seed).is_drawn))
        for seed in (1, 1, 2)
    ]
    assert samples[0] == samples[1] != samples[2]


def test_sample_slices_drops_remainder_rows(spark):
    assert splits.sample_slices(spark.range(9), "id").count() == 0
    assert collect_tuples(splits.sample_slices(spark.range(25), "id")) == [
        (n, n // 2, False) for n in range(20)
    ]


def test_listing_holdout_is_balanced_across_batches(spark, data_dir):
    split_pdf = listing_holdout_split(spark, data_dir).toPandas()
    is_test = split_pdf["split"] == "test"
    assert (
        set(split_pdf["test_rows"])
        == {is_test.sum()}
        == {math.ceil(len(split_pdf) / 5)}
    )
    batch_stats = is_test.groupby(split_pdf["batch_id"]).agg(["mean", "size"])
    assert batch_stats.query("size >= 5000")["mean"].between(0.17, 0.23).all()


def test_cover_stratified_split_matches_class_quotas(spark, data_dir):
    split_pdf = cover_stratified_split(spark, data_dir).toPandas()
    quotas = splits.proportional_quotas(
        split_pdf["cover_type"].value_counts().to_dict(), 0.2
    )
    assert (
        split_pdf.query("split == 'test'")["cover_type"].value_counts().to_dict()
        == quotas
    )
    assert (split_pdf["class_test_rows"] == split_pdf["cover_type"].map(quotas)).all()


def test_cover_slice_sample_selects_ten_percent_of_each_slice(spark, data_dir):
    sample_pdf = cover_slice_sample(spark, data_dir).toPandas().sort_values("raw_id")
    slice_size = len(sample_pdf) // 10
    assert list(sample_pdf["slice_no"]) == [
        position // slice_size for position in range(len(sample_pdf))
    ]
    assert (
        list(sample_pdf.groupby("slice_no")["sampled"].sum()) == [slice_size // 10] * 10
    )
