"""Tests for basket reports that cannot be expressed in SQL, compared with brute force on the dirty dataset."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, rows, run_sql
from tillworks.definitions import load_sql_definition
from tillworks.operators.cooccurrence import frequent_sets, count_neighbours
from tillworks.reports.baskets import (
    find_bundle_candidates,
    frequent_product_sets,
    product_copurchase_rank,
)


@pytest.fixture(scope="module")
def baskets(data_dirs):
    items = run_sql(
        load_sql_definition("silver_order_items"), data_dirs["messy"]
    ).to_pandas()
    return items.groupby("order_id").product_id.agg(set).tolist()


def test_finds_all_frequent_itemsets(spark, data_dirs, baskets):
    expected, itemsets = [], [()]
    while itemsets:
        counts = Counter(
            (*products, next_product)
            for products in itemsets
            for basket in baskets
            if basket.issuperset(products)
            for next_product in basket
            if not products or next_product > products[-1]
        )
        itemsets = [products for products, count in counts.items() if count >= 5]
        expected += [
            (",".join(ids), len(ids), counts[ids], counts[ids] / len(baskets))
            for ids in itemsets
            if len(ids) > 1
        ]
    assert expected
    assert_same_rows(rows(frequent_product_sets(spark, data_dirs["messy"])), expected)


@pytest.mark.parametrize("large_basket", [0, 4])
def test_large_basket_threshold_does_not_affect_results(spark, large_basket):
    rng = Random(3)
    all_baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 4, 9, 14])))
        for _ in range(40)
    ]
    records = [
        (basket_id, item)
        for basket_id, basket in enumerate(all_baskets)
        for item in basket
    ]
    basket_items = spark.createDataFrame(records, "basket int, item int")
    counts = Counter(
        items
        for basket in all_baskets
        for size in range(2, 6)
        for items in combinations(basket, size)
    )

    actual = rows(frequent_sets(basket_items, 3, max_size=5, large_basket=large_basket))
    assert {tuple(items): count for items, count in actual} == {
        items: n for items, n in counts.items() if n >= 3
    }
    neighbour_counts = Counter(
        item for items in counts if len(items) == 2 for item in items
    )
    assert (
        Counter(dict(rows(count_neighbours(basket_items, large_basket))))
        == neighbour_counts
    )


def test_min_support_scales_with_basket_count(spark):
    items = spark.range(30_001).selectExpr(
        "id AS order_id",
        "explode(CASE WHEN id < 7 THEN array('a', 'b') WHEN id < 13 THEN array('a', 'c') ELSE array('a') END) "
        "AS product_id",
    )
    assert rows(find_bundle_candidates(items), "product_ids", "basket_count") == [
        ("a,b", 7)
    ]


def test_copurchase_rank_matches_twenty_pagerank_iterations(spark, data_dirs, baskets):
    products = sorted(set().union(*[basket for basket in baskets if len(basket) > 1]))
    incidence_matrix = np.array(
        [[product in basket for product in products] for basket in baskets], float
    )
    weights = incidence_matrix.T @ incidence_matrix
    np.fill_diagonal(weights, 0)
    scores = np.full(len(products), 1 / len(products))
    for _ in range(20):
        scores = 0.15 / len(products) + 0.85 * weights @ (scores / weights.sum(axis=0))
    expected = zip(products, np.count_nonzero(weights, axis=0), scores)
    assert_same_rows(rows(product_copurchase_rank(spark, data_dirs["messy"])), expected)
