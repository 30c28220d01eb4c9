"""Tests for physical plan properties that determine whether a query scales to very large tables."""

import re

import pytest

from driftmill.operators.joins import filter_new_keys, upsert
from driftmill.plans.listings.analysis import listing_holdout_split
from driftmill.plans.registry.reports import training_history_latest
from driftmill.plans.serving.monitoring import latency_histogram
from driftmill.sources.feeds import POLL_LEDGER_SCHEMA, get_unprocessed_polls
from driftmill.sources.tables import read_table
from tests.support import make_df, sample_dir, settings, collect_tuples


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's formatted plan, with auto-broadcast disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_holdout_split_prunes_columns_and_avoids_shuffle(spark, plan):
    plan_text = plan(listing_holdout_split(spark, sample_dir("sf0.001")))
    assert "ReadSchema: struct<listing_id:bigint,batch_id:bigint>" in plan_text
    assert count_shuffles(plan_text) == 0


def test_top_n_limit_is_applied_before_shuffle(spark, plan):
    plan_text = plan(training_history_latest(spark, sample_dir("sf0.001")))
    assert "row_number(), 20, Partial" in plan_text


def test_histogram_pushes_down_filter_and_shuffles_once(spark, plan):
    plan_text = plan(latency_histogram(spark, sample_dir("sf0.001")))
    assert "IsNull(error_type)" in plan_text and count_shuffles(plan_text) == 1


def test_small_batch_does_not_shuffle_history(spark, plan):
    history_df = read_table(spark, sample_dir("sf0.001"), "cover_raw").select("raw_id")
    batch_df = spark.range(5).toDF("raw_id")
    assert count_shuffles(plan(filter_new_keys(batch_df, history_df, "raw_id"))) == 0
    assert count_shuffles(plan(upsert(history_df, batch_df, ["raw_id"]))) == 0


@pytest.mark.parametrize(
    ("size", "pushed"), [(20, "In(id,"), (900, "GreaterThanOrEqual(id,995)")]
)
def test_batch_key_filter_is_pushed_down_to_history_scan(
    spark, warehouse, plan, size, pushed
):
    history_table = warehouse.table("history", "id bigint")
    history_table.append(spark.range(1000), "old")
    new_df = filter_new_keys(spark.range(995, 995 + size), history_table.read(), "id")
    assert pushed in plan(new_df)
    assert collect_tuples(new_df) == [(n,) for n in range(1000, 995 + size)]


def test_get_unprocessed_polls_shuffles_bodies_once(spark, warehouse, plan):
    ledger = warehouse.table("ledger", POLL_LEDGER_SCHEMA)
    ledger.append(make_df(spark, POLL_LEDGER_SCHEMA, [(1, "landed", None)]), "feed-1")
    unprocessed_df, _ = get_unprocessed_polls(
        read_table(spark, sample_dir("sf0.001"), "cover_feed"), ledger, ledger
    )
    shuffle_column_counts = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\]", plan(unprocessed_df), re.MULTILINE
    )
    assert sorted(shuffle_column_counts) == ["1", "4"]
