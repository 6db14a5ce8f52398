"""Test connected components that span multiple tiles and blocks."""

import random

import numpy as np

from tests.llm.corpus import sorted_tuples, table
from tests.llm.graphs import summarize_components
from tillworks.llm.components import (
    TILE_LINKS_SCHEMA,
    assign_connected_components,
    compute_tile_links,
)


def test_path_star_and_random_graphs_match_brute_force_with_small_blocks(spark):
    rng = random.Random(4)
    edges = {(n, n + 1) for n in range(150)} | {(160, n) for n in range(161, 260)}
    edges |= {tuple(sorted(rng.sample(range(260, 400), 2))) for _ in range(100)}
    tiles = [
        compute_tile_links(np.array(edge), np.ones(2), np.array([0]), np.array([1]))
        for edge in edges
    ]
    rows = [tuple(map(int, row)) for tile in tiles for row in zip(*tile)]
    ids = rng.sample(range(1000), 400)
    nodes_df = table(
        spark,
        [(node, id_, 1) for node, id_ in enumerate(ids)],
        "node long, least_id long, copies long",
    )

    result_df = assign_connected_components(
        nodes_df, table(spark, rows, TILE_LINKS_SCHEMA), block_edges=40
    )

    expected = summarize_components(ids, lambda a, b: (a, b) in edges)
    assert sorted_tuples(
        result_df.select("least_id", "n_links", "component_id").collect()
    ) == sorted_tuples(expected)
