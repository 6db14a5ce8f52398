"""Compute link counts and connected components from links found in many small tiles.

Instead of emitting pairs, each tile emits one row per linked node, containing the number of rows
that node links to in the tile and a tile-local component label.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from tillworks.llm.arrays import splitmix64
from tillworks.llm.batches import Columns, map_groups
from tillworks.llm.frames import checkpoint_and_cleanup, checkpoint_with_metric
from tillworks.operators.joins import lookup

TILE_LINKS_SCHEMA = "node long, root long, links long"
BLOCK_EDGES = 500_000


def compute_tile_links(
    nodes: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns | None:
    """Summarize the pairs `nodes[left]`, `nodes[right]` as `TILE_LINKS_SCHEMA` columns.

    `weights` holds the number of rows each node represents.
    """
    if not len(left):
        return None
    link_counts = np.bincount(left, weights[right], len(nodes)) + np.bincount(
        right, weights[left], len(nodes)
    )
    labels = splitmix64(nodes.view(np.uint64)).view(np.int64)
    roots = _union_find(len(nodes), left, right)
    np.minimum.at(labels, roots, labels.copy())
    has_links = link_counts > 0
    return (
        nodes[has_links],
        labels[roots[has_links]],
        link_counts[has_links].astype(np.int64),
    )


def assign_connected_components(
    nodes: DataFrame, tiles: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Add `n_links` and `component_id` (the component's minimum ID) to `nodes` (`node`, `least_id`, `copies`).

    Rows represented by the same node count as linked to each other. Every other link must appear in
    exactly one tile.
    """
    linked = checkpoint_and_cleanup(
        _label_components(tiles, block_edges).join(
            nodes.select("node", "least_id"), "node"
        )
    )
    component_ids = linked.groupBy("label").agg(F.min("least_id").alias("component_id"))
    assignments = lookup(linked, component_ids, "label").select(
        "node", "links", "component_id"
    )
    return nodes.join(assignments, "node", "left").select(
        *nodes.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "least_id").alias("component_id"),
    )


def _label_components(tiles: DataFrame, block_edges: int) -> DataFrame:
    """Return each node with its total `links` and a `label` that uniquely identifies its component.

    A node with multiple roots creates edges between them. These edges are hash-partitioned into
    bounded blocks, which become the tiles of the next, smaller pass. Roots are relabelled
    pseudorandomly on each pass, so a chain contracts by a constant fraction.
    """
    merged = tiles.groupBy("node").agg(
        F.sum("links").alias("links"), collect_set("root").alias("roots")
    )
    merged, edge_count = checkpoint_with_metric(merged, F.sum(size("roots") - 1))
    labelled = merged.withColumn("label", array_min("roots"))
    if not edge_count:
        return labelled.drop("roots")

    edges = labelled.select("label", explode("roots").alias("root")).filter(
        col("label") != col("root")
    )
    block = pmod(xxhash64("label", "root"), lit(math.ceil(edge_count / block_edges)))
    contracted = map_groups(
        edges.distinct().withColumn("block", block),
        ["block"],
        _contract,
        TILE_LINKS_SCHEMA,
    )
    label_map = _label_components(contracted, block_edges).select(
        col("node").alias("label"), col("label").alias("final")
    )
    return lookup(labelled, label_map, "label", "left").select(
        "node", "links", coalesce("final", "label").alias("label")
    )


def _contract(edges: pa.RecordBatch) -> Columns | None:
    nodes, endpoints = np.unique(
        np.concatenate([edges["label"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    return compute_tile_links(nodes, np.ones(len(nodes)), *np.split(endpoints, 2))


def _union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
