"""Tests for skewed lookup joins, merges and dictionary encoding."""

import pytest
from pyspark.sql.functions import spark_partition_id

from driftmill.operators import joins
from tests.support import make_df, settings, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/3 null keys) and a lookup covering half its keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(9000).selectExpr("id", key_expr), spark.range(4500).selectExpr(
        "id key", "-id x"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, at_scale, how):
    df, lookup_df = skewed
    assert collect_tuples(
        joins.join_lookup(df, lookup_df, ["key"], how)
    ) == collect_tuples(df.join(lookup_df, "key", how))


def test_salted_join_balances_partitions(skewed, at_scale):
    joined_df = joins.join_lookup(*skewed, ["key"], "left", ["id"])
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task"), "x")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 9000 / 8 * 1.4


def test_broadcasting_depends_on_measured_bytes(spark):
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "5000"}):
        assert joins.fits_broadcast(spark.range(10).selectExpr("'short' AS text"))
        assert not joins.fits_broadcast(
            spark.range(10).selectExpr("array(repeat('x', 900)) AS text")
        )


def test_inserts_only_first_row_per_new_key(spark):
    batch_df = make_df(spark, "key string, n int", [("a", 2), ("a", 1), ("b", 3)])
    existing_df = make_df(spark, "key string, n int", [("b", 0)])
    assert collect_tuples(
        joins.select_rows_to_insert(batch_df, existing_df, "key", ["n"])
    ) == [("a", 1)]


@pytest.mark.parametrize("repeats", [False, True])
def test_history_is_not_broadcast_for_large_batch(spark, tmp_path, repeats):
    batch_df = spark.range(30).selectExpr("sha2(string(id), 256) AS key", "id")
    batch_df.where("id < 28").write.parquet(f"{tmp_path}/history")
    history_df = spark.read.parquet(f"{tmp_path}/history")
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "100"}):
        new_df = joins.filter_new_keys(batch_df, history_df, "key", repeats)
    assert sorted(row.id for row in new_df.collect()) == [28, 29]
    assert "Broadcast" not in new_df._jdf.queryExecution().executedPlan().toString()


def test_upsert_replaces_entire_rows(spark):
    target_df = make_df(spark, "key int, x string", [(1, "old"), (2, "kept")])
    batch_df = make_df(spark, "key int, x string", [(1, None), (3, "new")])
    assert collect_tuples(joins.upsert(target_df, batch_df, ["key"])) == [
        (1, None),
        (2, "kept"),
        (3, "new"),
    ]
