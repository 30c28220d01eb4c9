"""Apply Python functions to rows that share a resource, such as a model, in bounded-size tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc
from pyspark.sql.types import StructType

from driftmill.session import materialize

LANE_ROWS = 20_000

# Only the largest keys are salted. Any other key holds under 1 / _MAX_SPLIT_KEYS of the rows.
_MAX_SPLIT_KEYS = 100_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def arrow_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length numeric lists to a 2D NumPy array."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D NumPy array to an Arrow column with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def apply_salted_cogroup(
    rows: DataFrame,
    shared: DataFrame,
    key: str,
    spread_by: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    prune_shared: bool = False,
) -> DataFrame:
    """Call ``func`` with each salt bucket of a key's ``rows`` and all of its ``shared`` rows.

    Keys with more than ``LANE_ROWS`` rows are salted with a hash of ``spread_by``, and their shared
    rows are replicated to every bucket. Either table passed to ``func`` may be empty.
    ``prune_shared`` first drops shared rows with no matching key in ``rows``, which is worthwhile
    when most are unmatched.
    """
    rows = materialize(rows)
    salt_counts = rows.groupBy(key).agg(ceil(count("*") / LANE_ROWS).alias("_lanes"))
    skewed_keys = (
        salt_counts.where("_lanes > 1")
        .orderBy(desc("_lanes"))
        .limit(_MAX_SPLIT_KEYS)
        .toArrow()
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        # Re-alias columns to avoid ambiguous references when both sides derive from the same table.
        aliased_cols = [f"{name} AS {name}" for name in df.columns]
        if not skewed_keys.num_rows:
            return df.selectExpr(*aliased_cols, "0L AS _lane")
        skewed_keys_df = broadcast(rows.sparkSession.createDataFrame(skewed_keys))
        joined = df.join(skewed_keys_df, key, "left").fillna({"_lanes": 1})
        return joined.selectExpr(*aliased_cols, f"{salt_expr} AS _lane")

    left = add_salt(rows, f"pmod(xxhash64({spread_by}), _lanes)").groupBy(key, "_lane")
    pruned_shared = (
        shared.join(salt_counts.select(key), key, "left_semi")
        if prune_shared
        else shared
    )
    right = add_salt(pruned_shared, "explode(sequence(0L, _lanes - 1))").groupBy(
        key, "_lane"
    )
    return left.cogroup(right).applyInArrow(func, schema)


register_pickle_by_value(__name__)
