"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftmill.operators.joins import BROADCAST_LIMIT_SETTING
from driftmill.schemas import SOURCE_SCHEMAS
from driftmill.session import run_in_parallel, create_literal_df

# Force small inputs onto the large-scale code paths: no partition coalescing or broadcast joins.
AT_SCALE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    names = StructType.fromDDL(schema).names
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return create_literal_df(spark, records, schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


class QueryResults:
    """Results of queries run in parallel. Accessing a failed query re-raises its exception."""

    def __init__(
        self, spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
    ) -> None:
        def run(query: Callable) -> pa.Table | Exception:
            try:
                return query(spark, data_dir).toArrow()
            except Exception as error:
                return error

        self.data_dir = data_dir
        outcomes = run_in_parallel(
            spark, [partial(run, query) for query in queries.values()], 5
        )
        self._outcomes = dict(zip(queries, outcomes))

    def __getitem__(self, name: str) -> pa.Table:
        if isinstance(outcome := self._outcomes[name], Exception):
            raise outcome
        return outcome


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in ``data_dir``."""
    with duckdb.connect(config={"memory_limit": "6GB"}) as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly assume the data has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in SOURCE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def _normalize_value(value: Any) -> Any:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sorted_rows(table: pa.Table) -> list[list]:
    exact_mask = ["double" not in str(field.type) for field in table.schema]
    rows = [
        list(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]
    return sorted(
        rows,
        key=lambda row: [repr(x) for x, is_exact in zip(row, exact_mask) if is_exact],
    )


def _type_names(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point noise."""
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_held_out(df: pd.DataFrame, label: str, min_accuracy: float) -> None:
    """Assert that ``held_out`` is a stratified 20% split with at least ``min_accuracy``."""
    test_df = df[df["held_out"]]
    class_counts = df[label].value_counts()
    assert len(test_df) == math.ceil(len(df) / 5)
    test_counts = (
        test_df[label].value_counts().reindex(class_counts.index, fill_value=0)
    )
    assert ((test_counts - class_counts * len(test_df) / len(df)).abs() < 1).all()
    assert set(df["predicted"]) <= set(df[~df["held_out"]][label])
    assert (test_df["predicted"] == test_df[label]).mean() >= min_accuracy
