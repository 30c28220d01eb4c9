"""Hash functions that are reproducible in other SQL engines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, conv, lit, md5, sha2, substring

from driftmill.functions.columns import ColumnLike


def row_fingerprint(fields: Iterable[ColumnLike]) -> Column:
    """Return the hex SHA-256 of the untrimmed fields joined by ``|``, with nulls as ``None``."""
    null_placeholder = lit("None")
    return sha2(
        concat_ws("|", *(coalesce(field, null_placeholder) for field in fields)), 256
    )


def hash_bucket(text: ColumnLike, num_buckets: int = 100) -> Column:
    """Return the first eight MD5 hex digits as an unsigned integer, modulo ``num_buckets``."""
    hash_prefix = conv(substring(md5(text), 1, 8), 16, 10).cast("bigint")
    return (hash_prefix % num_buckets).cast("int")
