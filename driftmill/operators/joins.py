"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
)

from driftmill.functions.columns import ColumnLike, any_of, quoted
from driftmill.operators.cleaning import dedup_by_key
from driftmill.session import materialize

BROADCAST_LIMIT_SETTING = "spark.driftmill.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48
# After salting, each join key holds at most about 1 / _KEY_BUCKETS of the rows.
_KEY_BUCKETS = 1000
# Maximum number of keys to push down to a scan as an IN list.
_MAX_LISTED_KEYS = 500


def _variable_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "0"
    return f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the session's broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    row_size_expr = " + ".join(
        [f"{fixed_bytes}L", *map(_variable_size_expr, df.schema)]
    )
    return (df.selectExpr(f"sum({row_size_expr})").first()[0] or 0) <= int(limit)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Join a lookup table with at most one row per key, using an inner or left join type.

    The lookup is materialized and its size estimated, unless ``is_small`` supplies an earlier
    ``fits_broadcast`` result. A small lookup is broadcast to avoid shuffling ``df``. Otherwise,
    skewed keys are salted with a hash of ``spread_by``, which should distinguish rows that share
    a key and defaults to all atomic-type columns.
    """
    on = list(on)
    if is_small is None:
        lookup = materialize(lookup)
        is_small = fits_broadcast(lookup)
    if is_small:
        return df.join(broadcast(lookup), on, how)
    if spread_by is None:
        spread_by = [
            quoted(f.name) for f in df.schema if isinstance(f.dataType, AtomicType)
        ]
    return _salted_join(df, lookup, on, how, spread_by or on)


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Salt skewed keys in proportion to their row counts and replicate their lookup rows per salt.

    Fewer than ``_KEY_BUCKETS`` keys can exceed the bucket size, which bounds the broadcast list.
    Null keys never match, so they are salted without replicating lookup rows.
    """
    key_counts = materialize(df.groupBy(*on).agg(count("*").alias("_size")))
    bucket_size = (key_counts.agg(F.sum("_size")).first()[0] or 0) // _KEY_BUCKETS + 1
    skewed_keys = broadcast(
        key_counts.where(col("_size") > bucket_size).selectExpr(
            *on, f"ceil(_size / {bucket_size}) AS _parts"
        )
    )
    num_salts = coalesce("_parts", lit(1))
    salt_modulus = when(any_of(map(isnull, on)), _KEY_BUCKETS).otherwise(num_salts)
    salted = df.join(skewed_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), salt_modulus)
    )
    replicated = lookup.join(skewed_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _build_pushdown_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching all batch keys that lets Parquet skip files and pages.

    Large key sets use a min/max range for integers only; hash keys would span the whole range.
    """
    key_rows = batch.select(key).limit(_MAX_LISTED_KEYS + 1).collect()
    if len(key_rows) <= _MAX_LISTED_KEYS:
        return col(key).isin([row[0] for row in key_rows])
    if isinstance(batch.schema[key].dataType, IntegralType):
        return col(key).between(*batch.agg(F.min(key), F.max(key)).first())
    return lit(True)


def filter_new_keys(
    batch: DataFrame, history: DataFrame, key: str, repeats: bool = False
) -> DataFrame:
    """Return the batch rows whose key is not in ``history``.

    Batch keys must be unique. Set ``repeats`` if ``history`` may contain duplicate keys.

    A plain anti join would shuffle all of history for every batch. If the batch keys can be
    broadcast, a semi join finds the matches first, so history is scanned with data skipping and
    not shuffled. Otherwise a sort-merge join is forced: Spark underestimates the size of a single
    column of a wide, compressed table and would broadcast all of history without the hint.
    """
    existing_keys = history.select(key)
    if history.inputFiles():
        batch = materialize(batch)
        if fits_broadcast(batch.select(key)):
            existing_keys = existing_keys.where(_build_pushdown_filter(batch, key))
            matches = existing_keys.join(broadcast(batch.select(key)), key, "left_semi")
            return batch.join(
                broadcast(matches.distinct() if repeats else matches), key, "anti"
            )
    return batch.join(
        (existing_keys.distinct() if repeats else existing_keys).hint("merge"),
        key,
        "anti",
    )


def select_rows_to_insert(
    batch: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    repeats: bool = False,
) -> DataFrame:
    """Return the first row for each new key. Set ``repeats`` if ``existing`` has duplicate keys."""
    return filter_new_keys(dedup_by_key(batch, [key], order_by), existing, key, repeats)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted, replacing the entire row when a key matches.

    Keys must be unique on both sides. If the batch keys can be broadcast, the target is not
    shuffled.
    """
    batch = materialize(batch)
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        batch_keys = broadcast(batch_keys)
    return target.join(batch_keys, list(keys), "left_anti").unionByName(batch)


def find_orphans(
    child: DataFrame, parent: DataFrame, on: str, child_key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    non_null_df = child.where(isnotnull(on))
    return join_lookup(
        non_null_df, parent.select(on).distinct(), [on], "left_anti", [child_key]
    )


def drop_orphans(
    child: DataFrame, parent: DataFrame, on: str, child_key: str
) -> DataFrame:
    """Keep child rows with a matching parent or a null foreign key, as in a cascading delete."""
    parent_keys = parent.select(on).distinct().withColumn("_has_parent", lit(True))
    flagged = join_lookup(child, parent_keys, [on], "left", [child_key])
    return flagged.where(isnull(on) | col("_has_parent")).select(*child.columns)
