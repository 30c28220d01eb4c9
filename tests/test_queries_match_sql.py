"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from driftmill.plans import load_duckdb_statements, discover_queries
from tests.awkward_tables import write_cold_start_tables, write_tables
from tests.support import (
    AT_SCALE_SETTINGS,
    QueryResults,
    assert_same_table,
    run_sql,
    sample_dir,
    settings,
)

STATEMENTS = load_duckdb_statements()
QUERIES = {
    name: query for name, query in discover_queries().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def on_sample(spark):
    return QueryResults(spark, QUERIES, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    with settings(
        spark,
        {**AT_SCALE_SETTINGS, "spark.sql.session.timeZone": "America/Los_Angeles"},
    ):
        return QueryResults(spark, QUERIES, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    return QueryResults(
        spark, QUERIES, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.fixture(scope="module")
def on_first_day(spark, tmp_path_factory):
    return QueryResults(
        spark, QUERIES, write_cold_start_tables(tmp_path_factory.mktemp("first_day"))
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize(
    "tables", ["on_sample", "on_awkward", "on_empty", "on_first_day"]
)
def test_query_matches_reference_sql(request, tables, name):
    results = request.getfixturevalue(tables)
    assert_same_table(results[name], run_sql(results.data_dir, STATEMENTS[name]))
