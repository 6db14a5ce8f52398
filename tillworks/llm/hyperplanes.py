"""Find near-duplicate embeddings with random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

Each hash table buckets vectors by the signs of their random projections. Candidates in the same
bucket are verified by exact cosine similarity, so there are no false positives. A link is counted
only in the first table where its vectors collide, so pairs never need to be materialized for
deduplication. Oversized buckets are compared in tiles of bounded size, and exact duplicates are
hashed once. Tables are processed a few at a time, so shuffle disk usage does not grow with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.batches import Columns, map_groups, with_computed_columns
from tillworks.llm.components import (
    TILE_LINKS_SCHEMA,
    assign_connected_components,
    compute_tile_links,
)
from tillworks.llm.frames import checkpoint_and_cleanup, checkpoint_with_metric
from tillworks.llm.vectors import is_valid_vector, to_matrix
from tillworks.operators.joins import lookup
from tillworks.operators.tables import union_all

_MIN_BITS = 8
_BUCKET_SIZE = 256


def choose_lsh_parameters(
    num_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the bits per table that keep buckets small and the table count that achieves `recall` at `threshold`."""
    num_bits = max(math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_SIZE)), _MIN_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, (
        math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    tile_size: int = 512,
    tables_per_pass: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by linking embeddings with double-precision cosine similarity of at least `threshold`.

    If `within` names a column, only rows with the same non-null value in it are compared. A pair exactly
    at the threshold is found with probability `recall` regardless of input size, and more similar pairs
    with higher probability.

    Returns `vec_id`, `n_links` (the number of other rows linked directly) and `component_id` (the minimum
    ID in the connected component) for each input row. Vectors that are null, empty or zero, or that contain
    a null or non-finite element, are never linked, nor are vectors of different dimensions. Duplicate rows
    are linked to each other, and `component_id` is null only if the component has no non-null ID.
    """
    vector = col("embedding")
    scope = col(within) if within else lit(0)
    df = embeddings.select(
        "vec_id",
        when(
            is_valid_vector(vector) & scope.isNotNull(),
            struct(scope.alias("scope"), vector),
        ).alias("content"),
    )
    by_content = df.dropna(subset="content").groupBy("content")
    nodes = by_content.agg(
        F.min("vec_id").alias("least_id"), count("*").alias("copies")
    )
    nodes, num_nodes = checkpoint_with_metric(
        nodes.withColumn("node", monotonically_increasing_id()), count("*")
    )

    num_bits, num_tables = choose_lsh_parameters(num_nodes, threshold, recall)
    hashed = checkpoint_and_cleanup(
        _with_lsh_signatures(
            nodes.select("node", "copies", "content.*"), num_bits, num_tables, seed
        )
    )
    sizes = (
        _entries(hashed, range(num_tables))
        .groupBy("bucket")
        .agg(ceil(count("*") / tile_size).alias("parts"))
    )
    oversized = checkpoint_and_cleanup(sizes.filter(col("parts") > 1))
    passes = [
        range(start, min(start + tables_per_pass, num_tables))
        for start in range(0, num_tables, tables_per_pass)
    ]
    links = [
        checkpoint_and_cleanup(
            _verify_candidates(
                _assign_tiles(_entries(hashed, tables), oversized), threshold
            )
        )
        for tables in passes
    ]
    components = assign_connected_components(nodes, union_all(links))

    assignments = lookup(df.dropna(subset="content"), components, "content").select(
        "vec_id", "n_links", "component_id"
    )
    return assignments.union(
        df.filter(col("content").isNull()).select("vec_id", lit(0), "vec_id")
    )


def _with_lsh_signatures(
    vectors: DataFrame, num_bits: int, num_tables: int, seed: int
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        signatures = np.empty((len(batch), num_tables), np.int64)
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            normals = np.random.default_rng(seed).normal(
                size=(dimension, num_tables * num_bits)
            )
            sign_bits = _rescale_vectors(batch["embedding"].take(indices)) @ normals > 0
            signatures[indices] = sign_bits.reshape(
                len(indices), num_tables, num_bits
            ) @ (1 << np.arange(num_bits))
        return [pa.FixedSizeListArray.from_arrays(signatures.ravel(), num_tables)]

    return with_computed_columns(
        vectors, "embedding", compute_signatures, "signs array<long>", 1 << 16
    )


def _entries(hashed: DataFrame, tables: range) -> DataFrame:
    """Return one row per vector and hash table, with its `bucket` and its signatures from all earlier tables."""
    table = col("table")
    return hashed.withColumn("table", explode(lit(list(tables)))).select(
        "node",
        "copies",
        "embedding",
        xxhash64("scope", size("embedding"), table, get("signs", table)).alias(
            "bucket"
        ),
        F.slice("signs", 1, table).alias("earlier_signs"),
    )


def _assign_tiles(entries: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Hash-partition oversized buckets into `parts`, with one tile per pair of parts. Other buckets get one tile."""
    with_part_counts = lookup(entries, oversized_buckets, "bucket", "left").fillna(
        1, ["parts"]
    )
    salted = with_part_counts.withColumn("part", pmod(xxhash64("node"), col("parts")))
    salted = salted.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tile_keys = {"low": least("part", "other"), "high": greatest("part", "other")}
    return salted.withColumns(tile_keys).drop("parts", "other")


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    def verify_tile(tile: pa.RecordBatch) -> Columns | None:
        if len(tile) == 1:
            return None
        vectors = _rescale_vectors(tile["embedding"])
        parts = tile["part"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(parts == low)
        right = np.flatnonzero(parts == high)
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        left_matches, right_matches = np.nonzero(
            np.triu(is_similar, 1) if low == high else is_similar
        )
        left = left[left_matches]
        right = right[right_matches]
        for signatures in (
            tile["earlier_signs"].flatten().to_numpy().reshape(len(tile), -1).T
        ):
            if not len(left):
                break
            is_new_pair = signatures[left] != signatures[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        return compute_tile_links(
            tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right
        )

    return map_groups(tiles, ["bucket", "low", "high"], verify_tile, TILE_LINKS_SCHEMA)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
