"""Detect orders submitted twice under different ids, which deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from tillworks.functions import money
from tillworks.operators.joins import lookup
from tillworks.operators.sieve import (
    sieve_of,
    split_by_bloom_filters,
    split_duplicate_candidates,
    should_use_bloom_filter,
)
from tillworks.plans.lines import load_lines
from tillworks.plans.rules import has_order_date
from tillworks.sources.scratch import materialize


def find_duplicate_orders(lines: DataFrame) -> DataFrame:
    """Return orders with the same customer, date and basket as an order with a lower id, along with that id.

    Baskets are never collected into a single value, as a wholesale order may be huge. Orders are grouped
    by a 128-bit fingerprint that can be aggregated incrementally, and the few candidates are then
    verified against their original product by product.
    """
    order_cols = ["order_id", "customer_id", "order_date"]
    baskets = materialize(
        lines.groupBy(*order_cols, "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            money.total(money.line_amount()).alias("amount"),
        )
        .filter(has_order_date())
    )
    basket_hashes = [
        bit_xor(xxhash64(lit(seed), "product_id", "quantity")).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    orders = materialize(
        baskets.groupBy(*order_cols).agg(
            count("*").alias("products"),
            *basket_hashes,
            money.sum_and_round("amount").alias("revenue"),
        )
    )
    match_cols = ["customer_id", "order_date", "products", "hash_1", "hash_2"]
    candidates = split_duplicate_candidates(orders, match_cols).suspects
    originals = candidates.groupBy(*match_cols).agg(
        F.min("order_id").alias("original_order_id"), count("*").alias("twins")
    )
    candidate_pairs = materialize(
        lookup(candidates, originals.filter("twins > 1"), match_cols).filter(
            "order_id != original_order_id"
        )
    )

    candidate_ids = candidate_pairs.selectExpr(
        "explode(array(order_id, original_order_id)) AS order_id"
    )
    items = baskets.select("order_id", "product_id", "quantity")
    if should_use_bloom_filter(items):
        items = split_by_bloom_filters(
            items, sieve_of(candidate_ids, ["order_id"])
        ).suspects
    original_items = items.withColumnRenamed("order_id", "original_order_id")
    output_cols = [
        "order_id",
        "original_order_id",
        "customer_id",
        "order_date",
        "revenue",
    ]
    return (
        lookup(
            lookup(items, candidate_pairs, "order_id"),
            original_items,
            original_items.columns,
        )
        .groupBy(*output_cols, "products")
        .count()
        .filter("count = products")
        .select(*output_cols)
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that duplicate another from the same customer and day, with the revenue they add."""
    return find_duplicate_orders(load_lines(spark, data_dir))
