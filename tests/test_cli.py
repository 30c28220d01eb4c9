"""Command-line argument parsing and command execution."""

from datetime import UTC, datetime

import pytest

from driftmill.cli import build_parser, main
from driftmill.schemas import MODEL_RUNS_SCHEMA, SERVING_LOG_SCHEMA
from tests.awkward_tables import write_tables
from tests.support import sample_dir, collect_tuples


def test_query_prints_or_writes_result(spark, tmp_path, capsys):
    command = ["query", "cover_table_summary", "--tables", sample_dir("sf0.001")]
    main(command)
    assert "total_rows" in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_cleanup_applies_retention_options_and_is_idempotent(warehouse, tmp_path):
    days = {n: datetime(2025, 1, n, tzinfo=UTC) for n in (5, 6, 7, 8)}
    tables = {
        "serving_log": [
            {"log_id": n, "logged_at": timestamp} for n, timestamp in days.items()
        ],
        "model_runs": [
            {"run_id": str(n), "created_at": timestamp} for n, timestamp in days.items()
        ],
    }
    path_args = [
        "--tables",
        write_tables(tmp_path, tables),
        "--warehouse",
        warehouse.root,
    ]
    for _ in range(2):
        main(["cleanup", *path_args, "--now", "2025-01-10", "--days-to-keep", "2"])
        assert collect_tuples(
            warehouse.table("serving_log", SERVING_LOG_SCHEMA).read(), "log_id"
        ) == [(8,)]
        assert warehouse.table("model_runs", MODEL_RUNS_SCHEMA).read().count() == 3


def test_training_options_are_parsed():
    command = (
        "cover-train --source a.csv b.csv --test-share 0.3 --seed 7 --stage Staging"
    )
    args = build_parser().parse_args(command.split())
    assert (args.source, args.test_share, args.seed, args.stage) == (
        ["a.csv", "b.csv"],
        0.3,
        7,
        "Staging",
    )


def test_missing_warehouse_option_is_reported(spark):
    with pytest.raises(SystemExit, match="--warehouse"):
        main(["listing-job"])
