"""Two denormalized sales tables for reporting: one at order item grain and one at order grain."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tillworks.functions.dates import truncate_to_month
from tillworks.operators.broadcasts import lookup_with_hot_key_broadcast
from tillworks.operators.joins import lookup
from tillworks.operators.sieve import should_use_bloom_filter
from tillworks.plans.gold import revenue, units_sold
from tillworks.plans.silver import SilverTables, load_silver
from tillworks.sources.warehouse import Warehouse, build_partition_filter

ORDER_LINES = "order_lines"
ORDER_ATTRIBUTES = [
    "customer_id",
    "order_date",
    "order_month",
    "status",
    "payment_method",
    "shipping_city",
]
LINE_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    *ORDER_ATTRIBUTES,
    "category",
    "country",
    "quantity",
    "unit_price",
    "catalog_price",
    "line_revenue",
]


def with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", truncate_to_month("order_date"))


def with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup(orders, customers.select("customer_id", "country"), "customer_id")


def with_catalog(
    items: DataFrame, products: DataFrame, source_items: DataFrame | None = None
) -> DataFrame:
    """Add category and catalog price. If `source_items` is given, items with hot product keys are not shuffled."""
    catalog = products.select(
        "product_id", "category", col("price").alias("catalog_price")
    )
    if source_items is None:
        return lookup(items, catalog, "product_id")
    return lookup_with_hot_key_broadcast(items, catalog, "product_id", source_items)


def get_orders_with_country(silver: SilverTables) -> DataFrame:
    """Return the clean orders with their customer's country."""
    return with_country(silver.for_join(ORDERS, CUSTOMERS), silver.customers)


def join_items_to_orders(silver: SilverTables) -> DataFrame:
    """Add order attributes to items, for jobs that aggregate them before joining to the clean products.

    This avoids shuffling the items by product, their most skewed key.
    """
    return lookup(
        silver.for_join(ITEMS, ORDERS, PRODUCTS), with_month(silver.orders), "order_id"
    )


def build_sales_lines(silver: SilverTables, country: bool = False) -> DataFrame:
    """Enrich every clean item with its order and product attributes.

    The customer's country is opt-in because it requires reading the full customer feed, not just its ids.
    """
    items = with_catalog(
        silver.for_join(ITEMS, ORDERS, PRODUCTS), silver.products, silver.links(ITEMS)
    )
    lines = lookup(
        items,
        with_month(get_orders_with_country(silver) if country else silver.orders),
        "order_id",
    )
    return lines.withColumn("line_revenue", col("quantity") * col("unit_price"))


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_lines(load_silver(spark, data_dir))


def write_sales_lines(
    warehouse: Warehouse,
    silver: SilverTables,
    months: Collection[date | None] | None = None,
) -> None:
    """Overwrite the month-partitioned sales lines table, or only `months`, where a None entry means undated orders.

    A full write of a large table skips repartitioning, so each join task writes one file per month.
    """
    lines = build_sales_lines(silver, country=True).select(*LINE_COLUMNS)
    if months is None:
        warehouse.replace(
            ORDER_LINES,
            lines,
            partition_by="order_month",
            gather=not should_use_bloom_filter(silver.links(ITEMS)),
        )
    else:
        filtered_lines = lines.filter(build_partition_filter("order_month", months))
        warehouse.replace_partitions(ORDER_LINES, filtered_lines, "order_month", months)


def order_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return every valid item with its order, product and customer attributes, partitioned by month."""
    warehouse = warehouse or Warehouse.scratch(spark)
    write_sales_lines(warehouse, load_silver(spark, data_dir))
    return warehouse.read(ORDER_LINES).select(*LINE_COLUMNS)


def total_orders(silver: SilverTables) -> DataFrame:
    """Return one row per order with at least one valid item. Items are aggregated before the join to orders."""
    totals = (
        silver.for_join(ITEMS, ORDERS)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("product_id").alias("product_count"),
            units_sold().alias("units"),
            revenue().alias("revenue"),
        )
    )
    return (
        with_month(silver.orders)
        .select("order_id", *ORDER_ATTRIBUTES)
        .join(totals, "order_id")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, distinct product count, units and revenue of each order."""
    return total_orders(load_silver(spark, data_dir))
