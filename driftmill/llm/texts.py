"""Helpers for applying Python functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmill.functions.columns import quoted
from driftmill.llm.ragged import run_start_mask

SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 aliased to ``text``, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def table_maker(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table from columns in a Spark schema's field order."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def group_evenly(
    df: DataFrame, bucket_col: str, count: int, *extra_cols: str
) -> GroupedData:
    """Group rows by an integer bucket id below ``count``, spreading buckets evenly over partitions.

    With so few, large groups, hash partitioning would cause skew: some tasks would get several
    groups and others none.
    """
    num_partitions = min(
        count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, bucket_col).groupBy(
        bucket_col, *extra_cols
    )


def _iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[0]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        boundaries = [
            *np.flatnonzero(run_start_mask(end_offsets // slice_bytes)),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows holding about ``slice_bytes`` of text each.

    The first column must be non-null text. Slices are never empty, and a text is never split.
    """
    make_table = table_maker(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches, slice_bytes):
            yield from make_table(func(batch)).to_batches()

    return df.mapInArrow(map_partition, schema)


def sum_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Apply ``func`` to each slice and sum the resulting integer arrays element-wise.

    Returns the ``total`` for each array index (``cell``). Each partition is pre-aggregated before
    the shuffle. Cells that are zero in every partition are omitted.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            map(func, _iter_slices(batches, SLICE_BYTES)), np.zeros(1, np.int64)
        )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals[cells]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, total long")
    return partial_sums.groupBy("cell").agg(F.sum("total").alias("total"))


def with_text_results(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns ``func`` computes from the text to the ``keep`` columns (default: all)."""
    result_schema = StructType.fromDDL(schema)
    passthrough_df = df.select(*map(quoted, df.columns if keep is None else keep)).drop(
        *result_schema.names
    )
    aliased_cols = [
        col(quoted(name)).alias(f"kept_{n}")
        for n, name in enumerate(passthrough_df.columns)
    ]
    input_df = df.select(sanitize_text(text_col), *aliased_cols)
    mapped_df = map_slices(
        input_df,
        lambda batch: [*batch.columns[1:], *func(batch[0])],
        StructType([*input_df.schema.fields[1:], *result_schema.fields]),
        slice_bytes,
    )
    return mapped_df.toDF(*passthrough_df.columns, *result_schema.names)


def text_score(func: Callable[[pa.Array], np.ndarray], text_col: str) -> Column:
    """Score a text column with ``func``, one slice at a time, using an Arrow UDF."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = _iter_slices(pa.table({"text": texts}).to_batches(), SLICE_BYTES)
        return pa.array(
            np.concatenate([np.empty(0), *(func(batch[0]) for batch in slices)])
        )

    return score(sanitize_text(text_col))
