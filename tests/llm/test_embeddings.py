"""Test nearest-neighbour search and near-duplicate clustering against brute-force results."""

import math

import numpy as np
import pytest

from tests.llm.corpus import sorted_tuples, table
from tests.llm.graphs import summarize_components
from tillworks.llm.hyperplanes import cluster_embeddings, choose_lsh_parameters
from tillworks.llm.neighbours import build_index, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def search(spark, rows, query_filter="true", block_size=8192, **index_options):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df, **index_options),
        vectors_df.filter(query_filter),
        block_size=block_size,
    )
    return sorted(map(tuple, neighbours_df.collect()))


@pytest.mark.parametrize("shape", ["uniform", "clusters and copies"])
def test_recall_against_exact_search(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 48))
    if shape != "uniform":
        points[:2000] = points[0]
        points[2000:5000] = (
            points[5000:5010].repeat(300, axis=0) + 0.02 * points[2000:5000]
        )
    points = rng.permutation(points)

    neighbours = search(
        spark,
        list(enumerate(points.tolist())),
        "vec_id % 50 = 0",
        block_size=70,
        shard_size=2000,
    )

    hits = 0
    for query_id in range(0, len(points), 50):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / len(neighbours) >= 0.95


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 1.0]),
        (7, [1.0, 4.0]),
        (3, [4.0, 1.0]),
        (3, [4.0, 1.0]),
        (9, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(10, [1.0, 1.0, 1.0]), *enumerate(INVALID_VECTORS, 20)]
    assert search(spark, rows, "vec_id % 10 = 0") == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 3.0),
        (0, 3, 7, 3.0),
    ]


def test_index_contains_all_vectors_with_bounded_degree_per_layer(spark):
    points = np.random.default_rng(2).normal(size=(900, 8)).tolist()
    vectors_df = table(
        spark,
        [(*row, "mine") for row in enumerate(points)],
        f"{VECTORS_SCHEMA}, shard string",
    )
    nodes = build_index(vectors_df, shard_size=300, degree=4).collect()
    levels = {(node.shard, node.node): node.level for node in nodes}
    assert sorted(id_ for node in nodes for id_ in node.vec_ids) == list(range(900))
    assert {node.shard for node in nodes} == {0, 1, 2} and max(levels.values()) >= 2
    for node in nodes:
        assert len(node.neighbours) == 4 * (node.level + 2)
        assert all(
            levels[node.shard, neighbour] >= i // 4 - 1
            for i, neighbour in enumerate(node.neighbours)
            if neighbour >= 0
        )


def make_labelled_vectors():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(420, 24))
    points[:120] = points[400] + 0.05 * points[:120]
    points[120:160] = points[401]
    points[160:320] = points[402:410].repeat(20, axis=0) + 0.27 * points[160:320]
    rows = [
        (n, point, int(rng.integers(2)))
        for n, point in enumerate(rng.permutation(points).tolist())
    ]
    rows += [(n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 500)]
    rows += [
        (600, [1.0, 2.0], None),
        (601, [1.0, 2.0], None),
        (602, [1.0, 2.0], 5),
        (602, [1.0, 2.0], 5),
    ]
    return [
        *rows,
        (None, [1e200, 2e200], 5),
        (603, [1e-200, 2e-200], 5),
        (604, [1.0, 2.0, 0.0], 5),
    ]


@pytest.mark.parametrize("tile_size", [512, 16])
def test_clusters_match_brute_force(cluster, tile_size):
    rows = make_labelled_vectors()
    unit_vectors = [
        None if vector in INVALID_VECTORS else np.array(vector) / math.hypot(*vector)
        for _, vector, _ in rows
    ]

    def has_edge(a, b):
        comparable = (
            unit_vectors[a] is not None
            and unit_vectors[b] is not None
            and len(unit_vectors[a]) == len(unit_vectors[b])
        )
        return (
            comparable
            and rows[a][2] is not None
            and rows[a][2] == rows[b][2]
            and unit_vectors[a] @ unit_vectors[b] >= 0.93
        )

    vectors_df = table(
        cluster,
        [(*row, "mine") for row in rows],
        f"{VECTORS_SCHEMA}, label int, node string",
    )
    result_df = cluster_embeddings(
        vectors_df, within="label", recall=0.999999, tile_size=tile_size
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        summarize_components([row[0] for row in rows], has_edge)
    )


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_lsh_parameters_meet_target_recall_across_dataset_sizes(vectors):
    num_bits, num_tables = choose_lsh_parameters(vectors, 0.93, 0.999)
    assert vectors / 2**num_bits <= 256
    assert 1 - (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables >= 0.999


def test_empty_tables(spark):
    assert search(spark, []) == []
    assert cluster_embeddings(table(spark, [], VECTORS_SCHEMA)).count() == 0
