"""Compare the DataFrame operators with brute-force results on inputs with skewed keys, nulls and edge cases."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations as subsets
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, rows
from tillworks.operators.combinations import combinations
from tillworks.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillworks.operators.cooccurrence import frequent_sets, count_neighbours, page_rank
from tillworks.operators.dedupe import deduplicate_by_key
from tillworks.operators.diff import compare_versions
from tillworks.operators.edit_distance import find_similar_texts
from tillworks.operators.joins import (
    flag_parent,
    lookup,
    semi_join_parent,
    anti_join_parent,
)
from tillworks.operators.running import exact_quantiles, with_preceding


def test_null_and_inexact_join_keys_do_not_match_parent(spark):
    child_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (2, 'A'), (3, 'a '), (4, NULL) AS t(n, key)"
    )
    parent_df = spark.sql("SELECT * FROM VALUES ('a'), (NULL) AS t(key)")
    assert rows(semi_join_parent(child_df, parent_df, "key")) == [(1, "a")]
    assert_same_rows(
        rows(anti_join_parent(child_df, parent_df, "key"), "n"), [(2,), (3,), (4,)]
    )
    assert_same_rows(
        rows(lookup(child_df, parent_df, "key", nulls_match=True)),
        [(1, "a"), (4, None)],
    )
    flags = dict(rows(flag_parent(child_df, parent_df, "key", "known"), "n", "known"))
    assert flags == {1: True, 2: False, 3: False, 4: False}


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id is bigint"):
        lookup(spark.range(3), spark.sql("SELECT 1 AS id"), "id")


def test_deduplicate_keeps_first_row_in_byte_order_with_nulls_last(spark):
    df = spark.createDataFrame(
        [
            ("a", None, 1),
            ("a", "x", 10),
            ("a", "x", 9),
            ("b", "\U0001f600", 1),
            ("b", "Ａ", 2),
            (None, "x", 1),
        ],
        "id string, text string, number int",
    )
    assert_same_rows(
        rows(deduplicate_by_key(df, "id")), [("a", "x", 9), ("b", "Ａ", 2)]
    )


def test_compare_versions_reports_change_type_and_changed_columns(spark):
    old_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a', NULL), (2, 'a', 1), (3, NULL, NULL) AS t(id, x, y)"
    )
    new_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a', NULL), (2, 'b', NULL), (4, NULL, 1) AS t(id, x, y)"
    )
    assert_same_rows(
        rows(
            compare_versions(old_df, new_df, "id"),
            "id",
            "change_type",
            "changed_columns",
        ),
        [
            (1, "unchanged", None),
            (2, "changed", "x,y"),
            (3, "removed", None),
            (4, "added", None),
        ],
    )


def make_skewed_groups():
    rng = Random(3)
    return [
        (rng.choice(("hot",) * 12 + (None, "a", "z")), position, rng.randrange(40))
        for position in range(900)
    ]


def test_running_aggregates_carry_across_partitions(cluster):
    expected, preceding = [], defaultdict(list)
    for group, position, value in make_skewed_groups():
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding[group]),
                max(preceding[group], default=None),
            )
        )
        preceding[group].append(value)
    df = cluster.createDataFrame(
        make_skewed_groups(), "grp string, place int, value int"
    )
    result_df = with_preceding(
        df,
        ["grp"],
        ["place"],
        sums={"total": col("value")},
        maxima={"top": col("value")},
    )
    assert_same_rows(rows(result_df), expected)


def test_quantiles_are_exact(cluster):
    records = [*make_skewed_groups(), ("single", 0, 5)]
    fractions = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    expected = []
    for group in {record[0] for record in records}:
        sorted_values = sorted(value for key, _, value in records if key == group)
        quantiles = [
            sorted_values[math.ceil(fraction * len(sorted_values)) - 1]
            for fraction in fractions.values()
        ]
        expected.append((group, len(sorted_values), *quantiles))
    df = cluster.createDataFrame(records, "grp string, place int, value int")
    assert_same_rows(rows(exact_quantiles(df, ["grp"], "value", fractions)), expected)


def test_chunked_combinations_emit_each_pair_once(cluster):
    sizes = {"single": 1, "pair": 2, "large": 45}
    df = cluster.createDataFrame(
        [(group, n) for group, size in sizes.items() for n in range(size)], ["grp", "n"]
    )
    expected = [
        (group, *pair)
        for group, size in sizes.items()
        for pair in subsets(range(size), 2)
    ]
    assert_same_rows(rows(combinations(df, ["grp"], col("n"), chunk_size=4)), expected)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(349, leaf) for leaf in range(300, 350)],
        (301, 349),
        (350, 350),
    ]
    components_df = connected_components(
        spark.range(352), "id", spark.createDataFrame(edges, ["a", "b"])
    )
    expected = [(n, 0, 300) for n in range(300)] + [
        (n, 300, 50) for n in range(300, 350)
    ]
    assert_same_rows(rows(components_df), [*expected, (350, 350, 1), (351, 351, 1)])


def test_shared_value_produces_one_edge_per_node(spark):
    nodes_df = spark.range(1000).selectExpr(
        "id", "if(id < 900, 'shared', NULL) AS value"
    )
    assert_same_rows(
        rows(build_edges_by_shared_value(nodes_df, "id", "value")),
        [(n, 0) for n in range(900)],
    )


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_finds_all_text_pairs_within_max_edit_distance(spark, crowd):
    rng = Random(5)
    templates = ("{}", "a common prefix {}", "{} and a suffix")
    texts = {
        (
            rng.randrange(2),
            rng.choice(templates).format(
                "".join(rng.choices("ab é😀", k=rng.randrange(7)))
            ),
        )
        for _ in range(240)
    }
    distances = [
        (group_a, a, b, edit_distance(a, b))
        for (group_a, a), (group_b, b) in subsets(sorted(texts), 2)
        if group_a == group_b
    ]
    df = spark.createDataFrame([*texts, *texts, (0, None)], "grp int, name string")
    assert_same_rows(
        rows(find_similar_texts(df, ["grp"], "name", crowd)),
        [pair for pair in distances if pair[3] <= 2],
    )


@pytest.fixture
def baskets():
    """Return small baskets sharing a best seller, large overlapping baskets, and an item that is only bought alone."""
    rng = Random(6)
    small_baskets = [{0, *rng.sample(range(12), rng.randrange(4))} for _ in range(120)]
    large_baskets = [
        set(rng.sample(range(400), size)) for size in (390, 90, 80, 70, *[20] * 8)
    ]
    return [*small_baskets, *large_baskets, *[{500, 501, 502, 503}] * 5, {999}]


def make_baskets_df(spark, baskets):
    return spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        ["basket", "item"],
    )


@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (3, 2), (5, None)])
def test_finds_all_frequent_itemsets(spark, baskets, min_baskets, max_size):
    def mine_itemsets(itemset, supporting_baskets):
        if len(itemset) > 1:
            yield itemset, len(supporting_baskets)
        counts = Counter(
            item
            for basket in supporting_baskets
            for item in basket
            if item > max(itemset, default=-1)
        )
        for item, count in counts.items():
            if count >= min_baskets and len(itemset) != max_size:
                yield from mine_itemsets(
                    [*itemset, item],
                    [basket for basket in supporting_baskets if item in basket],
                )

    assert_same_rows(
        rows(frequent_sets(make_baskets_df(spark, baskets), min_baskets, max_size)),
        list(mine_itemsets([], baskets)),
    )


def test_counts_distinct_neighbours(spark, baskets):
    items = set().union(*baskets)
    expected = {
        item: len(set().union(*[basket for basket in baskets if item in basket])) - 1
        for item in items
    }
    assert dict(rows(count_neighbours(make_baskets_df(spark, baskets)))) == expected


def test_page_rank_matches_reference_on_expanded_graph(spark, baskets):
    weights = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    out_weights = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        previous = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (src, dst), weight in weights.items():
            scores[dst] += 0.85 * previous[src] * weight / out_weights[src]
    assert dict(
        rows(page_rank(make_baskets_df(spark, baskets), 7, 0.85))
    ) == pytest.approx(scores, rel=1e-9)
