"""Connected components, and pairwise comparisons within groups of any size.

A *node* represents all rows with the same content, so exact duplicates are never compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from driftmill.operators.joins import join_lookup
from driftmill.session import materialize, scratch_path


class UnionFind:
    """Task-local union-find, used to reduce the links between nodes to one edge per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._groups = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the nodes at each pair of indices."""
        parents = self._groups
        while (disjoint := parents[left] != parents[right]).any():
            left = parents[left[disjoint]]
            right = parents[right[disjoint]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parents[parents], parents):
                parents[:] = parents[parents]

    def roots(self) -> np.ndarray:
        """Return the smallest node in each node's component."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._groups, self._nodes)
        return min_nodes[self._groups]


def _materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    A checkpoint would inherit the plan's size estimate. Every join multiplies these estimates, so
    after a few iterations Spark would spend minutes on big-integer arithmetic.
    """
    path = scratch_path(df.sparkSession, "edges")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_star_forest(edges: DataFrame, num_tasks: int) -> bool:
    endpoints = edges.selectExpr(
        "inline(array((node AS end, 1 AS up), (root AS end, 0 AS up)))"
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("up").alias("up"), count("*").alias("all")
    )
    return degrees.coalesce(num_tasks).where("up > 0 AND all > 1").count() == 0


def connected_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Input edges must satisfy ``root <= node``. The algorithm alternates large-star and small-star
    steps (Kiveris et al., 2014) and converges quickly even on long chains. Neither step adds edges,
    so the initial edge count determines the number of tasks for all iterations.
    """
    edges = materialize(edges.where("node > root").select("node", "root").distinct())
    num_tasks = edges.count() // task_edges + 1
    edges = edges.coalesce(num_tasks)

    def with_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        min_roots = df.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("lowest")
        )
        return join_lookup(df, min_roots.coalesce(num_tasks), [join_key])

    while not _is_star_forest(edges, num_tasks):
        large_star = with_min_neighbour(edges, "root")
        large_star = large_star.select("node", coalesce("lowest", "root").alias("root"))
        small_star = with_min_neighbour(large_star, "node")
        small_star = small_star.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = _materialize_to_storage(small_star.distinct().coalesce(num_tasks))
    return edges


def compute_node_stats(
    nodes: DataFrame, roots: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``digest`` whose rows have any link.

    ``nodes`` has the columns ``node``, ``digest``, ``copies`` (the row count) and ``first_id``.
    ``roots`` comes from ``connected_components``, and ``links`` holds partial counts per node.
    """
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialize(
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            "first_id",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .where("n_links > 0")
    )
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_lookup(linked, component_ids, ["root"]).select(
        "digest", "n_links", "component_id"
    )


def replicate_to_grid_cells(
    df: DataFrame,
    group_col: str,
    weight: Column,
    limit: int,
    is_indexed: Column | None = None,
) -> DataFrame:
    """Replicate each ``node`` to grid cells, pairing it once with each indexed node in its group.

    Each group's grid has one row of indexed nodes (``is_indexed``) and one column of query nodes
    (``is_query``) per roughly ``limit`` of weight, so cells stay small regardless of group size.
    By default all nodes are indexed.
    """
    is_indexed = lit(True) if is_indexed is None else is_indexed
    grid_dims = df.groupBy(group_col).agg(
        ceil(F.sum(when(is_indexed, weight)) / limit).alias("height"),
        ceil(F.sum(weight) / limit).alias("width"),
    )
    with_dims = join_lookup(
        df, grid_dims.where("width > 1"), [group_col], spread_by=["node"]
    )
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    row_start = pmod(xxhash64("node"), height) * width
    grid_column = pmod(xxhash64("node"), width)
    query_cells = sequence(grid_column, height * width - 1, width)
    index_cells = sequence(row_start, row_start + width - 1)
    cells = when(is_indexed, array_union(query_cells, index_cells)).otherwise(
        query_cells
    )
    cell = col("cell")
    return with_dims.withColumn("cell", explode(cells)).select(
        group_col,
        "cell",
        "node",
        (is_indexed & (cell - cell % width == row_start)).alias("is_indexed"),
        (cell % width == grid_column).alias("is_query"),
    )
