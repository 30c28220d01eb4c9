"""Tests for warehouse tables, CSV I/O and the shared checkpoint directory."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from driftmill import session
from driftmill.sources.delimited import read_csv, write_csv
from driftmill.sources.warehouse import Warehouse
from tests.support import make_df, settings, collect_tuples

SCHEMA = "n int, text string"


def test_append_matches_columns_by_name_and_overwrites_same_load_id(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    assert not table.exists() and table.read().count() == 0
    table.append(make_df(spark, "text string, n bigint", [("a", 1)]), "one")
    table.append(make_df(spark, SCHEMA, [(2, "lost")]), "two")
    table.append(make_df(spark, SCHEMA, [(2, "b")]), "two")
    assert collect_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert len(table.superseded()) == 1
    with pytest.raises(ValueError, match="lack the columns text"):
        table.append(spark.range(1).toDF("n"), "three")


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    failing_df = spark.range(8).selectExpr(
        "id AS n", "if(id = 7, raise_error('stop'), 'x') AS text"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == [(1, "a")]
    table.replace(table.read().withColumn("n", col("n") + 1))
    assert collect_tuples(table.read()) == [(2, "a")]


def test_update_rewrites_only_affected_loads(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), col("text"))
    unaffected_files = table.read(["a"]).inputFiles()
    assert table.update(
        col("n") > 1, lambda df: df.where("n = 2").withColumn("n", lit(9))
    )
    assert not table.update(col("n") == 3, lambda df: df)
    assert collect_tuples(table.read()) == [(1, "a"), (9, "b")]
    assert table.read(["a"]).inputFiles() == unaffected_files
    with pytest.raises(ValueError, match="untouched"):
        table.update(col("n") == 9, lambda df: df, regroup=lit("a"))
    assert collect_tuples(table.read()) == [(1, "a"), (9, "b")]


def test_empty_table_is_seeded_once_and_supports_schema_evolution(spark, warehouse):
    table = warehouse.table("t", SCHEMA).ensure()
    assert table.exists()
    assert [
        table.seed_if_empty(make_df(spark, SCHEMA, [(n, "a")])) for n in (1, 2)
    ] == [True, False]
    evolved_table = warehouse.table("t", f"{SCHEMA}, batch bigint")
    assert [evolved_table.add_missing_columns() for _ in range(2)] == [["batch"], []]
    assert collect_tuples(evolved_table.read()) == [(1, "a", None)]


def test_initial_rows_are_retained_until_table_is_replaced(spark, tmp_path):
    initial_tables = {"t": make_df(spark, SCHEMA, [(1, "old")])}
    table = Warehouse(spark, str(tmp_path), initial_tables).table("t", SCHEMA)
    table.append(make_df(spark, SCHEMA, [(2, "new")]), "more")
    assert collect_tuples(table.read()) == [(1, "old"), (2, "new")]
    table.replace(table.read().where("n = 2"))
    assert collect_tuples(table.read()) == [(2, "new")]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "\t7\r\n",
        "\r",
        "a\rb",
        "\n\n",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "#x",
    ]
    values += ["null", "ñ😀", "﻿", "007", "x" * 100_000]
    df = make_df(
        spark,
        "first string, n int, last string",
        [(x, n, x) for n, x in enumerate(values)],
    )
    write_csv(df.repartition(3), str(tmp_path / "csv"))
    loaded_df = read_csv(
        spark, [str(tmp_path / "absent"), str(tmp_path / "csv")], df.schema.toDDL()
    )
    assert collect_tuples(loaded_df) == collect_tuples(df)


def test_read_csv_infers_types_and_handles_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"n,text\r\n1,a\r\n2,\r\n")
    assert collect_tuples(
        read_csv(spark, [str(tmp_path / "a.csv")], infer_types=True)
    ) == [
        (1, "a"),
        (2, None),
    ]


def test_non_multiline_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(5000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(
            spark, [str(tmp_path / "a.csv")], "n int", line_breaks=False, position="at"
        )
        assert df.select(spark_partition_id()).distinct().count() > 3
        assert [n for _, n in collect_tuples(df, "at", "n")] == list(range(5000))


@pytest.mark.parametrize("content", ["", "n,text\n"])
def test_read_csv_raises_on_missing_or_empty_input(spark, tmp_path, content):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, [str(tmp_path / "a.csv")])
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(ValueError, match="is empty"):
        read_csv(spark, [str(tmp_path / "a.csv")])


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df = session.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3
    assert session.scratch_path(spark, "x").startswith(str(checkpoint_dir))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        session.collect_bounded(spark.range(3), 2, "things")
