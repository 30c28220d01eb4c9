"""A k-nearest-neighbour join that avoids a cross join.

Indexed points are partitioned into cells of roughly equal size. Each query is first shuffled to its
own cell to get an upper bound on the distance to its k-th neighbour. It is then sent only to the
other cells within that radius, of which there are usually none. Points are deduplicated on both
sides first, so heavily duplicated points add no search cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    forall,
    get,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmill.functions.numbers import is_finite, nan_to_null
from driftmill.operators.cells import (
    DECIMAL_PLACES,
    KDTree,
    LocalNeighbourSearch,
    group_indices_by_key,
)
from driftmill.operators.cleaning import with_columns_no_pushdown
from driftmill.operators.joins import join_lookup
from driftmill.operators.lanes import apply_salted_cogroup, arrow_to_matrix
from driftmill.operators.splits import SEED
from driftmill.session import materialize

MIN_CELL_ROWS, MAX_CELL_ROWS = 500, 100_000

# Cell boundaries are computed from a sample of at most _MAX_CELLS * _SAMPLE_PER_CELL points.
_MAX_CELLS, _SAMPLE_PER_CELL = 32_768, 40


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-nearest-neighbour index over rows of ``id``, ``label``, ``point`` and ``cell``.

    ``layout`` holds the ``KDTree`` node lists and ``parts``, the number of sub-partitions per cell
    needed to stay within ``MAX_CELL_ROWS``. For an approximate index it also holds each cell's
    expected squared search radius.
    """

    points: DataFrame
    layout: dict[str, Any]
    k: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key: str,
        label: str,
        point: str,
        k: int,
        exact: bool = True,
    ) -> NeighbourIndex:
        """Index the rows whose ``point``, an array of doubles, is finite. Ties go to the lower key.

        If ``exact`` is false, joins save one pass by using each cell's expected search radius,
        which can miss a few neighbours for queries near a cell boundary.
        """
        rows = with_columns_no_pushdown(rows, {point: col(point)})
        index_points = rows.where(forall(point, is_finite)).selectExpr(
            f"{key} AS id", f"{label} AS label", f"{point} AS point"
        )
        # Only the first k duplicates of a point can be returned; Spark drops the rest as it reads.
        point_window = Window.partitionBy(xxhash64("point"), "point").orderBy("id")
        row_num = row_number().over(point_window)
        index_points = materialize(
            index_points.withColumn("_copy", row_num)
            .where(f"_copy <= {k}")
            .drop("_copy")
        )
        layout = _build_cell_layout(index_points, k, exact)
        assigned = _replicate_to_cells(
            index_points.withColumn("reach", lit(-1.0)), layout
        ).drop("reach")
        partition_id = expr(
            f"cell * {layout['parts']}L + pmod(xxhash64(id), {layout['parts']})"
        )
        return cls(materialize(assigned.withColumn("cell", partition_id)), layout, k)

    def join(self, rows: DataFrame, point: str, only: str | None = None) -> DataFrame:
        """Add a ``neighbours`` array of ``id``, ``label`` and ``distance``, nearest first.

        The array is null if ``point`` has a missing value or the index is empty. Set ``only`` to
        return just one of the three fields, which greatly reduces the data stored and joined back.
        """
        is_complete = forall(point, lambda value: isnotnull(nan_to_null(value)))
        points = with_columns_no_pushdown(rows.select(point), {point: col(point)})
        queries = points.where(is_complete).selectExpr(f"{point} AS point").distinct()
        is_exact = "expected_reach" not in self.layout
        queries = queries.withColumn("reach", lit(-1.0 if is_exact else math.nan))
        cell_queries = _replicate_to_cells(queries, self.layout)
        matches = self._search(cell_queries.withColumn("reach", lit(math.inf)))
        if is_exact:
            matches = materialize(
                matches if self.layout["parts"] == 1 else self._nearest(matches)
            )
            sq_radius = (
                get("candidates", self.k - 1)["rank"] * (1 + 1e-12)
                + 2 * 10.0**-DECIMAL_PLACES
            )
            radius_queries = matches.select(
                "point", coalesce(sq_radius, lit(math.inf)).alias("reach")
            )
            other_cell_matches = self._search(
                _replicate_to_cells(radius_queries, self.layout, at_home=False)
            )
            matches = matches.union(other_cell_matches.where(size("candidates") > 0))
        output_col = "candidates" if only is None else f"candidates.{only}"
        neighbours = (
            self._nearest(matches).select("point", output_col).toDF(point, "neighbours")
        )
        # Arrays are slow to sort; a leading hash short-circuits most comparisons.
        point_hash = xxhash64(col(point).cast("array<double>"))
        hashed = (df.withColumn("_point_hash", point_hash) for df in (rows, neighbours))
        return join_lookup(*hashed, ["_point_hash", point]).select(
            *rows.columns, "neighbours"
        )

    def _nearest(self, matches: DataFrame) -> DataFrame:
        candidates = sort_array(flatten(collect_list("candidates")))
        return matches.groupBy("point").agg(
            F.slice(candidates, 1, self.k).alias("candidates")
        )

    def _search(self, cell_queries: DataFrame) -> DataFrame:
        k, dtypes = self.k, dict(self.points.dtypes)
        candidate_schema = (
            f"rank double, id {dtypes['id']}, label {dtypes['label']}, distance double"
        )
        schema = f"point array<double>, candidates array<struct<{candidate_schema}>>"
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def search_cell(queries: pa.Table, index_points: pa.Table) -> pa.Table:
            if not queries.num_rows or not index_points.num_rows:
                return empty_result
            index_points = index_points.sort_by("id")
            query_indices, point_indices, sq_distances = LocalNeighbourSearch(
                arrow_to_matrix(index_points["point"]), k
            ).nearest(arrow_to_matrix(queries["point"]), queries["reach"].to_numpy())
            ids, labels = (
                index_points[name].combine_chunks().take(point_indices)
                for name in ("id", "label")
            )
            candidate_structs = pa.StructArray.from_arrays(
                [
                    sq_distances.round(DECIMAL_PLACES),
                    ids,
                    labels,
                    np.sqrt(sq_distances),
                ],
                ["rank", "id", "label", "distance"],
            )
            offsets = np.searchsorted(
                query_indices, np.arange(queries.num_rows + 1)
            ).astype(np.int32)
            candidates = pa.ListArray.from_arrays(offsets, candidate_structs)
            return pa.table({"point": queries["point"], "candidates": candidates})

        num_parts = self.layout["parts"]
        partition_ids = expr(
            f"explode(sequence(cell * {num_parts}L, cell * {num_parts}L + {num_parts - 1}))"
        )
        cell_queries = cell_queries.withColumn("cell", partition_ids)
        return apply_salted_cogroup(
            cell_queries, self.points, "cell", "point", search_cell, schema
        )


def _build_cell_layout(index_points: DataFrame, k: int, exact: bool) -> dict[str, Any]:
    """Compute cell boundaries from a bounded sample. They affect search cost, not results.

    Every cell contains at least ``k`` sample points, and therefore at least ``k`` indexed points.
    """
    num_points = index_points.count()
    num_tasks = 2 * index_points.sparkSession.sparkContext.defaultParallelism
    rows_per_cell = max(
        min(num_points // num_tasks, MAX_CELL_ROWS),
        MIN_CELL_ROWS,
        num_points // _MAX_CELLS,
    )
    fraction = min(_SAMPLE_PER_CELL / rows_per_cell, 1.0)
    sample_table = (
        index_points.select("point").sample(fraction=fraction, seed=SEED).toArrow()
    )
    if sample_table.num_rows < 2:
        return {"axis": [-1], "cut": [0.0], "child": [0], "parts": 1}

    sample = arrow_to_matrix(sample_table["point"])
    tree = KDTree.grow(sample, _SAMPLE_PER_CELL, k)
    layout = {name: getattr(tree, name).tolist() for name in ("axis", "cut", "child")}
    layout["parts"] = math.ceil(rows_per_cell / MAX_CELL_ROWS)
    if exact:
        return layout
    # The distance to the nearest sample point covers about 1 / fraction indexed points; scale to k.
    sq_radii = LocalNeighbourSearch(sample, 2).reach(sample) * (k * fraction) ** (
        2 / sample.shape[1]
    )
    expected_sq_radii = np.zeros(len(tree.axis))
    for cell, indices in group_indices_by_key(tree.locate(sample)):
        expected_sq_radii[cell] = np.quantile(sq_radii[indices], 0.75)
    return layout | {"expected_reach": expected_sq_radii.tolist()}


def _replicate_to_cells(
    rows: DataFrame, layout: dict[str, Any], at_home: bool = True
) -> DataFrame:
    """Replicate each row to every ``cell`` within its squared search radius, ``reach``.

    A NaN ``reach`` uses the expected value for the row's own cell. ``at_home`` controls whether
    that cell is included.
    """
    tree = KDTree(layout["axis"], layout["cut"], layout["child"])
    expected_sq_radii = np.array(layout.get("expected_reach", []))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = arrow_to_matrix(batch["point"])
            sq_radii = batch["reach"].to_numpy()
            if np.isnan(sq_radii).any():
                sq_radii = np.where(
                    np.isnan(sq_radii), expected_sq_radii[tree.locate(points)], sq_radii
                )
            row_indices, cells = tree.within(points, sq_radii)
            if not at_home:
                is_other_cell = cells != tree.locate(points)[row_indices]
                row_indices = row_indices[is_other_cell]
                cells = cells[is_other_cell]
            yield batch.take(row_indices).append_column(
                "cell", pa.array(cells, pa.int32())
            )

    return rows.mapInArrow(
        assign_cells, ", ".join([*map(" ".join, rows.dtypes), "cell int"])
    )
