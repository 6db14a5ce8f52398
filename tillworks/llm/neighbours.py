"""Approximate nearest neighbour search using one small-world graph per shard and a global top-k merge.

Rows are hash-partitioned on the whole row into shards of bounded size, so clusters and duplicate vectors
do not cause skew. The index is a regular DataFrame that can be saved and reused. Each block of queries
is replicated to every shard, and each shard returns only its local top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillworks.llm.arrays import (
    run_start_mask,
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    expand_ranges,
)
from tillworks.llm.batches import Columns, map_groups
from tillworks.llm.frames import (
    checkpoint_and_cleanup,
    checkpoint_with_metric,
    repartition_for_compute,
)
from tillworks.llm.small_world import SmallWorldGraph
from tillworks.llm.vectors import is_valid_vector, to_matrix

_SEARCH_GROUP_KEYS = ["dimensions", "shard", "block"]
_QUERY_BATCH_SIZE = 128
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "vec_id": pa.int64(),
        "distance": pa.float64(),
    }
)


def build_index(
    embeddings: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    beam_width: int = 80,
    seed: int = 0,
) -> DataFrame:
    """Build a sharded index of the `embedding` column, keyed by integer `vec_id`.

    Returns one row per node: `dimensions` and `shard`, which identify its graph, `node`, `level`, `embedding`,
    `vec_ids` (the ids in the shard with that vector) and `neighbours`, its slice of the flat adjacency array.
    A node has up to `degree` edges on each upper layer and twice as many on the base layer, selected from
    the `beam_width` nearest candidates found by a search.

    Input rows are deduplicated. Rows with a null id are dropped, as are vectors that are null, empty or
    all zeros, or that contain a null or non-finite component.
    """
    valid_df, row_count = checkpoint_with_metric(
        _filter_valid_embeddings(embeddings), count("*")
    )
    num_shards = max(math.ceil(row_count / shard_size), 2)

    def build_shard_graph(shard: pa.RecordBatch) -> Columns:
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        vectors, first_indices, inverse = np.unique(
            to_matrix(shard["embedding"]), True, True, axis=0
        )
        permutation = rng.permutation(len(vectors))
        graph = SmallWorldGraph.build(vectors[permutation], degree, beam_width, rng)
        nodes = np.argsort(permutation)[inverse.ravel()]
        vec_ids = shard["vec_id"].to_numpy()
        return (
            *shard.select(["dimensions", "shard", "embedding"])
            .take(first_indices[permutation])
            .columns,
            np.arange(len(vectors)),
            graph.levels,
            to_list_array(vec_ids[np.lexsort([vec_ids, nodes])], np.bincount(nodes)),
            to_list_array(graph.neighbours, np.diff(graph.offsets)),
        )

    sharded_df = valid_df.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), lit(num_shards)).cast("int")
    )
    schema = (
        f"dimensions int, shard int, embedding {dict(valid_df.dtypes)['embedding']}, "
        "node int, level int, vec_ids array<long>, neighbours array<int>"
    )
    return checkpoint_and_cleanup(
        map_groups(sharded_df, ["dimensions", "shard"], build_shard_graph, schema)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 192,
    block_size: int = 8192,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact Euclidean `distance` in double precision.
    Ties are broken by ascending id. A larger `beam_width` improves recall. Queries are filtered and
    deduplicated as in `build_index`, and are compared only with vectors of the same dimension. Different
    vectors with the same id are treated as separate queries.
    """
    queries_df = _filter_valid_embeddings(queries).withColumn(
        "query", xxhash64("vec_id", "embedding")
    )
    queries_df, query_count = checkpoint_with_metric(queries_df, count("*"))
    num_blocks = max(math.ceil(query_count / block_size), 1)
    max_shard = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node").combine_chunks().to_batches()[0]
        graph = SmallWorldGraph(
            to_matrix(nodes["embedding"]),
            nodes["level"].to_numpy(),
            flatten_lists(nodes["neighbours"])[0],
        )
        batches = query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        return pa.concat_tables(
            _query_graph(graph, nodes["vec_ids"], batch, k, max(beam_width, k + 1))
            for batch in batches
        )

    query_blocks_df = queries_df.withColumn(
        "block", pmod("query", lit(num_blocks)).cast("int")
    )
    query_blocks_df = query_blocks_df.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard)))
    )
    replicated_index_df = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    cogrouped = (
        repartition_for_compute(replicated_index_df, *_SEARCH_GROUP_KEYS)
        .groupBy(*_SEARCH_GROUP_KEYS)
        .cogroup(
            repartition_for_compute(query_blocks_df, *_SEARCH_GROUP_KEYS).groupBy(
                *_SEARCH_GROUP_KEYS
            )
        )
    )
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id long, query long, vec_id long, distance double"
    )

    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy("distance", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    valid_df = embeddings.select(col("vec_id").cast("long"), vector).filter(
        isnotnull("vec_id") & is_valid_vector(vector)
    )
    return valid_df.distinct().withColumn("dimensions", size(vector))


def _query_graph(
    graph: SmallWorldGraph,
    ids_by_node: pa.Array,
    queries: pa.RecordBatch,
    k: int,
    beam_width: int,
) -> pa.Table:
    vectors = to_matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    candidates = graph.search(vectors, beam_width)
    rows = np.nonzero(candidates >= 0)[0]
    nodes = candidates[candidates >= 0]
    distances = np.linalg.norm(graph.vectors[nodes] - vectors[rows], axis=1)

    # A node's ids are sorted and tie on distance, so only the first k + 1 are needed (one may be a self-match).
    all_ids, counts = flatten_lists(ids_by_node)
    capped_counts = np.minimum(counts[nodes], k + 1)
    ids = all_ids[expand_ranges(counts_to_offsets(counts)[nodes], capped_counts)]
    rows = np.repeat(rows, capped_counts)
    distances = np.repeat(distances, capped_counts)
    order = np.lexsort([ids, distances, rows])
    order = order[ids[order] != query_ids[rows[order]]]
    top_k = order[
        expand_ranges(
            0, np.diff(np.flatnonzero(run_start_mask(rows[order])), append=len(order))
        )
        < k
    ]
    columns = [
        query_ids[rows[top_k]],
        queries["query"].take(rows[top_k]),
        ids[top_k],
        distances[top_k],
    ]
    return pa.table(columns, schema=_SEARCH_RESULT_SCHEMA)
