"""Jobs and reports for each dataset, composed from the generic operators.

A *job* takes a ``Warehouse`` and is safe to rerun after being interrupted at any point. A *query*
takes a session and the source table directory and returns a DataFrame; anything it persists goes
to a new warehouse in the cluster's shared directory. If a query can be expressed in plain SQL, the
equivalent statement is in the adjacent ``sql`` directory, and the tests compare their results.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public ``(spark, data_dir, ...)`` functions, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_duckdb_statements() -> dict[str, str]:
    """Load the DuckDB statements by name, expanding each ``{{name}}`` reference as a subquery."""
    sql_dirs = (package / "sql" for package in files(__name__).iterdir())
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
