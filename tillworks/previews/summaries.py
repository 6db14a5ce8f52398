"""Previews of the gold summaries' input rows, and of their metrics grouped by other dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PRODUCTS, FeedTables
from tillworks.operators.joins import lookup, semi_join_parent
from tillworks.operators.tables import count_table_rows, sort_by_date, sort_by_value
from tillworks.plans import gold
from tillworks.plans.lines import load_lines, order_totals
from tillworks.plans.refresh import with_source_counts
from tillworks.plans.rules import has_order_date
from tillworks.plans.silver import (
    QUARANTINE,
    get_clean_ids,
    clean_order_items,
    clean_orders,
    load_silver,
    build_quarantine,
)
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product summary's input rows: silver order items joined to products."""
    silver = load_silver(spark, data_dir)
    return lookup(silver.for_join(ITEMS, PRODUCTS), silver.products, "product_id")


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary's input rows: silver order items joined to orders and customers."""
    silver = load_silver(spark, data_dir)
    orders = lookup(silver.for_join(ORDERS, CUSTOMERS), silver.customers, "customer_id")
    return lookup(silver.for_join(ITEMS, ORDERS), orders, "order_id")


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders included in the summaries by status."""
    return (
        load_lines(spark, data_dir)
        .groupBy("status")
        .agg(gold.distinct_orders().alias("total_orders"))
    )


def units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by category."""
    return (
        load_lines(spark, data_dir)
        .groupBy("category")
        .agg(gold.units_sold().alias("units"))
    )


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by payment method."""
    return (
        load_lines(spark, data_dir)
        .groupBy("payment_method")
        .agg(gold.revenue().alias("revenue"))
    )


def product_selling_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order date for each product."""
    return (
        load_lines(spark, data_dir).groupBy("product_id").agg(*gold.order_date_span())
    )


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders included in the daily summary, oldest first."""
    dated_orders = (
        order_totals(spark, data_dir)
        .filter(has_order_date())
        .select("order_date", "order_id", "revenue")
    )
    return sort_by_date(dated_orders, key="order_id")


def orders_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with sales, sorted by descending revenue."""
    order_revenue = order_totals(spark, data_dir).select(
        "order_id", "customer_id", "revenue"
    )
    return sort_by_value(order_revenue, "revenue", "order_id")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts that a full refresh of these feeds would report, as a dry run."""
    raw = Dataset(spark, data_dir).feeds()
    return with_source_counts(count_table_rows(get_layer_keys(raw)))


def get_layer_keys(raw: FeedTables) -> dict[str, DataFrame]:
    """Map each of the twelve refresh tables to a DataFrame with the same row count, cleaning each feed only once."""
    clean_ids = get_clean_ids(raw)
    customers = materialize(clean_ids.customers)
    products = materialize(clean_ids.products)
    orders = materialize(
        clean_orders(raw.orders, customers).select(
            "order_id", "customer_id", "order_date"
        )
    )
    items = materialize(
        clean_order_items(raw.order_items, orders, products).select(
            "order_id", "product_id"
        )
    )
    silver = FeedTables(dict(zip(FEEDS, (customers, products, orders, items))).get)
    orders_with_items = semi_join_parent(
        orders, items.select("order_id").distinct(), "order_id"
    )
    return {
        **{feed.bronze_table: raw.of(feed) for feed in FEEDS},
        **{feed.silver_table: silver.of(feed) for feed in FEEDS},
        QUARANTINE: build_quarantine(raw, silver),
        gold.DAILY_SALES: orders_with_items.filter(has_order_date())
        .select("order_date")
        .distinct(),
        gold.PRODUCT_SALES: items.select("product_id").distinct(),
        gold.CUSTOMER_SALES: orders_with_items.select("customer_id").distinct(),
    }
