"""Batch IDs, incremental loads, status transitions and retention."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from driftmill.functions.columns import ColumnLike, nulls_last
from driftmill.functions.numbers import integer_divide
from driftmill.operators.ordering import with_row_id
from driftmill.sources.warehouse import StoredTable

BATCH_SIZE = 15_000


def high_water_mark(
    df: DataFrame, column: str = "batch_id", default: Any = None
) -> Any:
    """Return the maximum value of a column, or ``default`` if it has no non-null values."""
    max_value = df.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value


def select_older_half(df: DataFrame, column: str) -> DataFrame:
    """Return the rows at or below the approximate median of a column that increases over time."""
    median = df.agg(percentile_approx(column, 0.5, 100)).first()[0]
    return df.where(col(column) <= median)


def new_batch_name(now: datetime | None = None) -> str:
    """Generate a batch name from the load date, an underscore and eight random hex digits."""
    return f"{now or datetime.now(UTC):%Y-%m-%d}_{uuid.uuid4().hex[:8]}"


def stamp_batch(
    df: DataFrame,
    existing_df: DataFrame | None = None,
    batch_id: int | str | None = None,
    now: datetime | None = None,
    time_column: str = "created_at",
) -> DataFrame:
    """Add a timestamp and a ``batch_id``, which defaults to the next ID for ``existing_df``."""
    if batch_id is None:
        batch_id = (
            1 if existing_df is None else high_water_mark(existing_df, default=0) + 1
        )
    batch_id_col = lit(batch_id).cast(
        "string" if isinstance(batch_id, str) else "bigint"
    )
    return df.withColumns(
        {"batch_id": batch_id_col, time_column: lit(now or datetime.now(UTC))}
    )


def read_increment(
    source_df: DataFrame, target: StoredTable, column: str = "batch_id"
) -> tuple[DataFrame, int | None]:
    """Return the source rows above the target's high-water mark, along with the mark.

    The mark is resolved first, so the scan gets a literal predicate and can skip old files.
    """
    (watermark,) = target.highest(column)
    return (
        source_df if watermark is None else source_df.where(col(column) > watermark)
    ), watermark


def append_increment(
    target: StoredTable, source_df: DataFrame, column: str = "batch_id"
) -> None:
    """Idempotently append the source rows above the target's high-water mark."""
    increment_df, watermark = read_increment(source_df, target, column)
    target.append(increment_df, "first" if watermark is None else f"after-{watermark}")
    target.compact()


def is_late_batch(batch_id: int, target: StoredTable) -> bool:
    """Return whether a batch is unprocessed but below the high-water mark, so it will never load."""
    (watermark,) = target.highest("batch_id", default=batch_id)
    return (
        batch_id < watermark
        and target.read().where(col("batch_id") == batch_id).isEmpty()
    )


def assign_batches(
    df: DataFrame, order_by: Sequence[ColumnLike], size: int = BATCH_SIZE
) -> DataFrame:
    """Assign the rows with a null ``batch_id`` to consecutive new batches of ``size`` rows.

    Only those rows are returned, numbered from 1 in ``backlog_no``.
    """
    max_batch_id = high_water_mark(df, default=0)
    backlog_df = with_row_id(
        df.where("batch_id IS NULL").drop("batch_id"), order_by, "backlog_no"
    )
    batch_offset = integer_divide(col("backlog_no") + (size - 1), size)
    return backlog_df.withColumn("batch_id", batch_offset + max_batch_id)


def in_next_batch(
    df: DataFrame, order_by: Sequence[str], size: int = BATCH_SIZE
) -> Column:
    """Build a predicate matching the first ``size`` rows with a null ``batch_id``.

    ``order_by`` must uniquely identify a row; nulls sort last. A top-k over these keys finds the
    batch's upper bound, so neither the backlog nor the wide rows are shuffled.
    """
    backlog_df = df.where("batch_id IS NULL").select(*order_by)
    batch_df = backlog_df.orderBy(*map(asc_nulls_last, order_by)).limit(size)
    last_key = batch_df.agg(
        max_by(struct(*order_by), struct(*map(nulls_last, order_by)))
    ).first()[0]
    if last_key is None:
        return lit(False)
    is_in_range = lit(True)
    for name, bound in reversed(last_key.asDict().items()):
        is_before = isnotnull(name) if bound is None else col(name) < bound
        is_in_range = is_before | (col(name).eqNullSafe(bound) & is_in_range)
    return isnull("batch_id") & is_in_range


def transition_status(
    df: DataFrame,
    from_status: str,
    to_status: str | Column,
    condition: Column | None = None,
    column: str = "processing_status",
) -> DataFrame:
    """Change ``from_status`` to ``to_status`` for rows that match the optional ``condition``."""
    status = col(column)
    should_update = (
        status == from_status
        if condition is None
        else (status == from_status) & condition
    )
    return df.withColumn(column, when(should_update, to_status).otherwise(status))


def is_expired(column: str, days: int, now: datetime) -> Column:
    """Match timestamps strictly before ``now`` minus ``days``, treating a naive ``now`` as UTC."""
    return col(column) < lit(
        now.replace(tzinfo=now.tzinfo or UTC) - timedelta(days=days)
    )


def apply_retention(df: DataFrame, column: str, days: int, now: datetime) -> DataFrame:
    """Filter out expired rows, keeping those with a null timestamp."""
    return df.where(isnull(column) | ~is_expired(column, days, now))
