"""Reproducible splits and samples.

An exact-size random sample selects the rows with the lowest seeded key hashes. The cutoff hash is
found by counting, so the table is neither sorted nor shuffled, and the result is a plain predicate
that is deterministic across retries and independent of partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from driftmill.functions.columns import ColumnLike, as_column, first_matching_label
from driftmill.functions.hashing import hash_bucket
from driftmill.functions.numbers import integer_divide
from driftmill.functions.text import map_values
from driftmill.operators.ordering import with_row_id
from driftmill.session import collect_bounded

SEED = 42
MAX_STRATA = 1000

_DIGIT_BITS = 8
# The cutoff search narrows until at most this many rows per stratum remain to be sorted.
_SORT_LIMIT = 100_000

QuotaFunction = Callable[[Mapping[Any, int]], Mapping[Any, int]]


def hash_split(key: ColumnLike, train: int = 80, val: int = 10) -> Column:
    """Hash a string key into ``train``, ``val`` or ``test`` by percentage; null for a null key.

    A key stays in the same split as the data grows.
    """
    bucket = hash_bucket(key)
    return first_matching_label(
        {"train": bucket < train, "val": bucket < train + val, "test": isnotnull(key)}
    )


@dataclass(frozen=True)
class ExactSample:
    """A sample without replacement: its membership predicate and per-stratum sizes and quotas."""

    is_drawn: Column
    stratum_quota: Column
    sizes: Mapping[Any, int]
    quotas: Mapping[Any, int]

    @property
    def drawn_rows(self) -> int:
        """The number of rows in the sample."""
        return sum(self.quotas.values())

    @property
    def other_rows(self) -> int:
        """The number of rows not in the sample."""
        return sum(self.sizes.values()) - self.drawn_rows


@dataclass
class _CutoffSearch:
    """Search state for a stratum: its cutoff is at ``rank`` of ``size`` hashes with ``prefix``."""

    rank: int
    size: int
    prefix: int = 0

    def narrow(self, prefix_counts: Mapping[int, int]) -> None:
        """Advance to the longer prefix that contains the cutoff, given row counts per prefix."""
        for prefix, size in sorted(prefix_counts.items()):
            if self.rank <= size:
                self.prefix, self.size = prefix, size
                return
            self.rank -= size


def _lookup_by_stratum(stratum: ColumnLike, values: Mapping[Any, Any]) -> Column:
    non_null_lookup = map_values(
        stratum, {name: value for name, value in values.items() if name is not None}
    )
    return when(isnull(stratum), values.get(None)).otherwise(non_null_lookup)


def sample_exact(
    rows: DataFrame,
    key: str,
    quota_fn: QuotaFunction,
    stratum: str | None = None,
    seed: int = SEED,
    max_strata: int = MAX_STRATA,
) -> ExactSample:
    """Sample exactly ``quota_fn(sizes)`` rows from each stratum; ``key`` must be unique.

    Raises an error if there are more than ``max_strata`` strata.
    """
    stratum_expr = lit(0) if stratum is None else col(stratum)
    key_hash = xxhash64(lit(seed), key)
    hashed_df = rows.select(
        stratum_expr.alias("stratum"), key_hash.alias("ticket"), col(key).alias("key")
    )

    def count_prefixes(
        candidates_df: DataFrame, shift: int
    ) -> dict[Any, dict[int, int]]:
        counts_df = candidates_df.groupBy(
            "stratum", shiftright("ticket", shift)
        ).count()
        prefix_counts = defaultdict(dict)
        for name, prefix, size in collect_bounded(
            counts_df, max_strata << _DIGIT_BITS, "hash buckets"
        ):
            prefix_counts[name][prefix] = size
        return prefix_counts

    shift = 64 - _DIGIT_BITS
    prefix_counts = count_prefixes(hashed_df, shift)
    if len(prefix_counts) > max_strata:
        raise ValueError(f"{stratum} has more than {max_strata} values")
    sizes = {name: sum(counts.values()) for name, counts in prefix_counts.items()}
    quotas = quota_fn(sizes)
    searches = {
        name: _CutoffSearch(quota, sizes[name])
        for name, quota in quotas.items()
        if quota > 0
    }
    quota = _lookup_by_stratum(stratum_expr, quotas).cast("bigint")
    if not searches:
        return ExactSample(lit(False), quota, sizes, quotas)

    while True:
        for name, search in searches.items():
            search.narrow(prefix_counts[name])
        prefix = _lookup_by_stratum(
            "stratum", {name: s.prefix for name, s in searches.items()}
        )
        candidates_df = hashed_df.where(shiftright("ticket", shift) == prefix)
        if shift == 0 or all(
            search.size <= _SORT_LIMIT for search in searches.values()
        ):
            break
        shift -= _DIGIT_BITS
        prefix_counts = count_prefixes(candidates_df, shift)

    bucket_window = Window.partitionBy("stratum", shiftright("ticket", shift)).orderBy(
        "ticket", "key"
    )
    cutoff_rank = _lookup_by_stratum(
        "stratum", {name: search.rank for name, search in searches.items()}
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(bucket_window))
    cutoff_rows = ranked_df.where(col("rank") == cutoff_rank).collect()
    cutoff_hash = _lookup_by_stratum(
        stratum_expr, {row.stratum: row.ticket for row in cutoff_rows}
    )
    cutoff_key = _lookup_by_stratum(
        stratum_expr, {row.stratum: row.key for row in cutoff_rows}
    )
    is_sampled = (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key) <= cutoff_key)
    )
    return ExactSample(coalesce(is_sampled, lit(False)), quota, sizes, quotas)


def proportional_quotas(
    sizes: Mapping[Any, int], share: float | Fraction
) -> dict[Any, int]:
    """Allocate ``ceil(share * n)`` rows by largest remainder; ties go to the lower stratum."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    total = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(share)) * total)
    quotas = {name: sample_size * size // total for name, size in sizes.items()}
    ranked_strata = sorted(
        sizes,
        key=lambda name: (-(sample_size * sizes[name] % total), name is None, name),
    )
    for name in ranked_strata[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def holdout_split(
    rows: DataFrame, key: str, test_share: float = 0.2, seed: int = SEED
) -> ExactSample:
    """Randomly sample exactly ``ceil(test_share * n)`` test rows."""
    return stratified_split(rows, key, None, test_share, seed)


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str | None,
    test_share: float = 0.2,
    seed: int = SEED,
    max_strata: int = MAX_STRATA,
) -> ExactSample:
    """Sample exactly ``ceil(test_share * n)`` test rows, preserving ``label`` proportions."""
    quota_fn = partial(proportional_quotas, share=test_share)
    return sample_exact(rows, key, quota_fn, label, seed, max_strata)


def sample_slices(
    rows: DataFrame,
    key: str,
    num_slices: int = 10,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Split the rows into equal slices in ``key`` order and flag an exact fraction of each.

    Adds ``slice_no`` and ``sampled``. Rows remaining after the last full slice are dropped.
    """
    numbered_df = with_row_id(rows, [key], "_position", start=0)
    slice_size = rows.count() // num_slices
    slice_no = integer_divide("_position", max(slice_size, 1)).cast("int")
    sliced_df = numbered_df.where(
        as_column("_position") < slice_size * num_slices
    ).withColumn("slice_no", slice_no)
    quota = math.floor(Fraction(str(fraction)) * slice_size)
    sample = sample_exact(
        sliced_df, key, lambda sizes: dict.fromkeys(sizes, quota), "slice_no", seed
    )
    return sliced_df.withColumn("sampled", sample.is_drawn).drop("_position")
