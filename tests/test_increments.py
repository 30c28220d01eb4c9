"""Tests that incremental write cost scales with the change, not with table size or history."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from driftmill.ml.registry import ModelRegistry
from driftmill.plans.encounters.batches import raw_table, tag_next_batch
from driftmill.plans.encounters.cleaning import clean_table, upsert_new_batches
from driftmill.schemas import (
    ENCOUNTER_RAW_SCHEMA,
    MODEL_RUNS_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
)
from driftmill.sources import warehouse as storage
from driftmill.sources.files import Files
from tests.small_inputs import make_encounter
from tests.support import make_df, collect_tuples


def count_written_rows(table):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )


@pytest.mark.side_by_side
def test_tagging_and_upsert_write_only_batch_rows(spark, warehouse):
    raw = raw_table(warehouse)
    clean = clean_table(warehouse)
    encounters = [
        make_encounter(n, n % 500, 1 if n < 500 else None) for n in range(900)
    ]
    raw.replace(make_df(spark, ENCOUNTER_RAW_SCHEMA, encounters))
    upsert_new_batches(warehouse, raw.read())
    for batch_id in (2, 3):
        assert tag_next_batch(warehouse, batch_id, size=10)
        upsert_new_batches(warehouse, raw.read())
    assert (count_written_rows(raw), count_written_rows(clean)) == (920, 520)
    batch_counts = collect_tuples(raw.read().groupBy("batch_id").count())
    assert batch_counts == [(None, 380), (1, 500), (2, 10), (3, 10)]
    assert collect_tuples(clean.read().groupBy("batch_id").count()) == [
        (1, 480),
        (2, 10),
        (3, 10),
    ]


@pytest.mark.side_by_side
def test_promote_and_challenge_write_only_affected_rows(spark, warehouse):
    registry = ModelRegistry(warehouse)
    version_numbers = range(1, 301)
    versions = [
        (n, "m", n, str(n), "Production" if n == 1 else "None") for n in version_numbers
    ]
    registry.versions.replace(make_df(spark, MODEL_VERSIONS_SCHEMA, versions))
    runs = [
        {"run_id": str(n), "model_name": "m", "metrics": [("rmse", 1 / n)]}
        for n in version_numbers
    ]
    registry.runs.replace(make_df(spark, MODEL_RUNS_SCHEMA, runs))
    registry.promote("m", 2)
    registry.challenge(
        make_df(spark, "model_name string, run_id string", [("m", "3")]), "duel"
    )
    assert (
        count_written_rows(registry.versions),
        count_written_rows(registry.runs),
    ) == (304, 302)
    version_stages = collect_tuples(
        registry.versions.read().where("stage <> 'None'"), "model_version", "stage"
    )
    assert version_stages == [(1, "Archived"), (2, "Archived"), (3, "Production")]
    assert registry.versions.read().count() == registry.runs.read().count() == 300


def test_compaction_can_sort_by_key(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_FOLDERS", 3)
    table = warehouse.table("t", "id bigint")
    for start in range(3):
        table.append(spark.range(start, 30, 3), f"load-{start}")
    assert table.compact(order_by="id")
    assert [row.id for row in table.read().collect()] == list(range(30))
    assert collect_tuples(table.read(["load-1"])) == [(n,) for n in range(1, 30, 3)]


@pytest.mark.parametrize("size", [5, 500], ids=["rewritten", "merged"])
def test_keyed_table_compaction_keeps_latest_row_per_key(
    spark, warehouse, monkeypatch, size
):
    monkeypatch.setattr(storage, "COMPACT_FOLDERS", 3)
    table = warehouse.keyed_table("t", "key int, step int", "key")
    expected = {}
    for step in range(11):
        updates = {
            key: step for key in (range(size) if step == 0 else (step % 4, step + 3))
        }
        table.upsert(make_df(spark, "key int, step int", list(updates.items())))
        expected |= updates
        assert collect_tuples(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert count_written_rows(table) < size + 60


def test_compaction_preserves_rows_and_load_history(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_FOLDERS", 3)
    table = warehouse.table("t", "id bigint")
    for load_name, id_range in {"a": (0, 2), "empty": (0, 0), "b": (2, 3)}.items():
        assert not table.compact()
        table.append(spark.range(*id_range), load_name)
    assert table.compact() and len(table.superseded()) == 3
    table.append(spark.range(7, 8), "b")
    assert collect_tuples(table.read()) == [(0,), (1,), (7,)]
    assert (
        table.update(col("id") == 0, lambda df: df.where("id > 0")) and table.compact()
    )
    assert not table.compact()
    assert table.loads() == ["a", "empty", "b"] and table.has_held("empty")
    assert collect_tuples(table.read(["a"])) == [(1,)] and table.highest("id") == [7]


def test_table_with_many_compacted_loads_needs_few_filesystem_calls(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t", "id bigint")
    for load_number in range(1, 1001):
        load_dir = Path(
            table.path,
            f"_edition={load_number:09d}-0-part",
            f"_load=poll-{load_number}",
        )
        load_dir.mkdir(parents=True)
        pq.write_table(pa.table({"id": [load_number]}), load_dir / "rows.parquet")
        (load_dir.parent / "_COMPLETE").touch()
    assert table.compact()

    calls, original_resolve = [], Files._resolve
    monkeypatch.setattr(
        Files, "_resolve", lambda *args: calls.append(args) or original_resolve(*args)
    )
    table.append(spark.range(1001, 1002), "poll-1001")
    assert not table.compact()
    assert len(table.loads()) == table.read().count() == table.highest("id")[0] == 1001
    assert len(calls) < 40 and len(table.read().inputFiles()) < 10
