"""Market basket analysis. A basket is the set of products in an order, and all baskets are included."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillworks.operators.cooccurrence import frequent_sets, count_neighbours, page_rank
from tillworks.operators.joins import lookup
from tillworks.operators.sieve import merge_duplicates
from tillworks.plans.silver import load_silver
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize


def get_basket_members(items: DataFrame) -> DataFrame:
    lines = materialize(
        items.select(col("order_id").alias("basket"), col("product_id").alias("item"))
    )
    return materialize(
        merge_duplicates(lines, lines.columns, lambda candidates: candidates.distinct())
    )


def count_baskets(basket_members: DataFrame) -> int:
    return basket_members.select("basket").distinct().count()


def compute_pair_affinity(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that appear in at least `min_orders` orders.

    Confidence is the fraction of one product's orders that contain the other. A lift of 1 indicates independence.
    """
    basket_members = get_basket_members(items)
    pairs = frequent_sets(basket_members, min_orders, max_size=2).select(
        col("items")[0].alias("product_id_a"),
        col("items")[1].alias("product_id_b"),
        col("baskets").alias("pair_orders"),
    )
    order_counts = basket_members.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            order_counts.toDF(f"product_id_{side}", f"orders_{side}"),
            f"product_id_{side}",
        )
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_b": pair_orders / orders_a,
            "confidence_b_a": pair_orders / orders_b,
            "lift": pair_orders * count_baskets(basket_members) / (orders_a * orders_b),
        }
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support, confidence and lift for product pairs that appear in at least three orders."""
    return compute_pair_affinity(load_silver(spark, data_dir).order_items)


def find_bundle_candidates(
    items: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Find frequent itemsets, with no size limit, that meet both the `min_orders` count and `min_support` fraction."""
    basket_members = get_basket_members(items)
    total_baskets = count_baskets(basket_members)
    return frequent_sets(
        basket_members, max(min_orders, math.ceil(total_baskets * min_support))
    ).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / total_baskets).alias("support"),
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more products as bundle candidates."""
    return find_bundle_candidates(load_silver(spark, data_dir).order_items)


def compute_copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` and degree (`neighbours`) of each product that shares a basket with another."""
    basket_members = get_basket_members(items)
    degrees, scores = run_concurrently(
        items.sparkSession,
        [
            lambda: materialize(count_neighbours(basket_members)),
            lambda: page_rank(basket_members, iterations, damping),
        ],
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "product_id")


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph to identify cross-sell drivers."""
    return compute_copurchase_rank(load_silver(spark, data_dir).order_items)
