"""Fast approximate aggregations using sketches, whose size is bounded regardless of input row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillworks.feeds import ITEMS, ORDERS
from tillworks.plans.lines import load_lines, order_totals, join_items_to_orders
from tillworks.plans.rules import has_order_date
from tillworks.plans.silver import load_silver
from tillworks.sources.dataset import Dataset
from tillworks.sources.warehouse import Warehouse

BUYER_SKETCHES = "daily_buyer_sketches"

# 2^14 buckets give a standard error of 0.8% in at most 16 kB. Small sets use less space and are counted exactly.
SKETCH_BITS = 14
# Rank and frequency errors are bounded by a small multiple of n / 10,000.
RESOLUTION = 10_000
# Number of intermediate merge buckets, so that no single task merges the sketches of every input partition.
MERGE_PARTS = 256

BUYER_WINDOW_DAYS = (1, 7, 30)
PERCENTILES = (25, 50, 75, 90, 99)


def build_hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64(column), SKETCH_BITS)


def estimate_product_buyers(lines: DataFrame) -> DataFrame:
    """Compute each product's exact line count and HyperLogLog estimates of its distinct orders and customers."""
    return lines.groupBy("product_id").agg(
        count("*").alias("line_count"),
        hll_sketch_estimate(build_hll_sketch("order_id")).alias("approx_orders"),
        hll_sketch_estimate(build_hll_sketch("customer_id")).alias("approx_customers"),
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per product with low memory usage."""
    silver = load_silver(spark, data_dir)
    return estimate_product_buyers(join_items_to_orders(silver)).join(
        silver.products.select("product_id"), "product_id"
    )


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_date")
        .agg(build_hll_sketch("customer_id").alias("buyers"))
        .filter(has_order_date())
    )


def estimate_rolling_buyers(
    sketches: DataFrame, window_days: Sequence[int] = BUYER_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-day windows, using only the daily sketches."""
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("buyers")))
        ).alias(f"buyers_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("order_date", day_offset).alias("order_date"))
        .agg(bool_or(day_offset == 0).alias("has_sales"), *estimates)
        .filter("has_sales")
        .drop("has_sales")
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily buyer sketches to the warehouse and use them to estimate rolling 1-, 7- and 30-day buyer counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace(
        BUYER_SKETCHES, build_daily_buyer_sketches(order_totals(spark, data_dir))
    )
    return estimate_rolling_buyers(warehouse.read(BUYER_SKETCHES))


def estimate_line_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate line revenue percentiles per category using KLL sketches.

    Each estimate is an observed value at approximately the requested rank.
    """
    partial_sketch = kll_sketch_agg_double("line_revenue", RESOLUTION).alias("sketch")
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return (
        _with_merge_bucket(lines)
        .groupBy("category", "part")
        .agg(count("*").alias("line_count"), partial_sketch)
        .groupBy("category")
        .agg(
            F.sum("line_count").alias("line_count"),
            kll_merge_agg_double("sketch", RESOLUTION).alias("sketch"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
                "pct", "line_value"
            ),
        )
        .select("category", "pct", "line_count", "line_value")
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of line revenue per category."""
    return estimate_line_value_quantiles(load_lines(spark, data_dir))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0035
) -> DataFrame:
    """Find values estimated to account for at least `min_share` of a column's non-null rows, in a single pass."""
    most_frequent = expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})")
    return (
        _with_merge_bucket(
            df.unpivot([], list(columns), "column_name", "value").filter(
                isnotnull("value")
            )
        )
        .groupBy("column_name", "part")
        .agg(
            expr(f"approx_top_k_accumulate(value, {RESOLUTION}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {RESOLUTION}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "column_name",
            inline(most_frequent).alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the raw feeds, such as best sellers, guest accounts and placeholder IDs."""
    dataset = Dataset(spark, data_dir)
    customer_hot_keys = find_hot_keys(dataset.feed(ORDERS), ["customer_id"])
    return customer_hot_keys.unionByName(
        find_hot_keys(dataset.feed(ITEMS), ["order_id", "product_id"])
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("part", spark_partition_id() % MERGE_PARTS)
