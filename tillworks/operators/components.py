"""Connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import (
    frees_its_passes,
    materialize,
    materialize_with_count,
)


def build_edges_by_shared_value(
    rows: DataFrame, node: str, value_col: str
) -> DataFrame:
    """Build edges (`a`, `b`) between nodes that share a non-null value, as a star graph rather than a clique."""
    hubs = (
        rows.groupBy(value_col)
        .agg(F.min(node).alias("b"), count("*").alias("_nodes"))
        .filter(col("_nodes") > 1)
    )
    return lookup(rows, hubs, value_col).select(col(node).alias("a"), "b")


@frees_its_passes
def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `component`, the smallest node reachable via edges (`a`, `b`), and `component_size` to each node.

    In each iteration, every node points to the node with the lowest hash in its neighbourhood, then
    merges into that node's own target (pointer jumping). This removes a constant fraction of the nodes
    regardless of topology, so even a long chain needs only O(log n) iterations on a shrinking graph.
    """
    merge_maps = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count:
        merge_maps.append(materialize(_merge_targets(edges, seed=len(merge_maps))))
        edges, edge_count = materialize_with_count(
            _normalize_edges(
                _apply_merges(
                    _apply_merges(edges, "a", merge_maps[-1]), "b", merge_maps[-1]
                )
            )
        )

    labelled = nodes.withColumn("_label", col(node))
    if merge_maps:
        final_map = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            final_map = _apply_merges(merge_map, "_target", final_map)
        labelled = materialize(_apply_merges(labelled, "_label", final_map))
    components = labelled.groupBy("_label").agg(
        F.min(node).alias("component"), count("*").alias("component_size")
    )
    return lookup(labelled, components, "_label").drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("_node"),
        least(priority("a"), priority("b")).alias("p"),
    )
    targets = candidates.groupBy("_node").agg(F.min("p")["node"].alias("_target"))
    return _apply_merges(targets, "_target", targets)


def _apply_merges(rows: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    targets = merge_map.select(
        col("_node").alias(column), col("_target").alias("_next")
    )
    return (
        lookup(rows, targets, column, "left")
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )
