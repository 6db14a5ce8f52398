"""Gold layer: sales aggregated by day, by product and by customer.

Revenue uses the price paid, not the catalog price, and includes every order status, even cancelled
and returned. Only the daily summary excludes orders with a null date, so its totals are lower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Feed
from tillworks.functions import money
from tillworks.functions.dates import truncate_to_month
from tillworks.operators.sieve import merge_duplicates
from tillworks.operators.tables import with_audit_timestamp, sort_by_date, sort_by_value
from tillworks.plans.rules import has_order_date
from tillworks.plans.silver import SilverTables, write_silver_tables, read_silver_tables
from tillworks.session import once
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

DAILY_SALES = "gold_daily_sales"
PRODUCT_SALES = "gold_product_sales"
CUSTOMER_SALES = "gold_customer_sales"
GOLD_TABLES = (DAILY_SALES, PRODUCT_SALES, CUSTOMER_SALES)
GOLD_TIMESTAMP_COLUMN = "gold_timestamp"
# The daily summary is partitioned by month, so that a single month can be restated.
DAILY_SALES_MONTH = "_month"


def distinct_orders() -> Column:
    return count_distinct("order_id")


def units_sold() -> Column:
    return F.sum("quantity")


def revenue() -> Column:
    """Sum quantity times unit price, rounding only the total to cents."""
    return money.sum_and_round(money.line_amount())


def order_date_span() -> list[Column]:
    return [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def sum_items(
    items: DataFrame, keys: Sequence[str], amount: Column | str = "amount"
) -> DataFrame:
    """Sum `quantity` and unrounded `amount`, grouped by `keys`."""
    return items.groupBy(*keys).agg(
        units_sold().alias("quantity"), money.total(amount).alias("amount")
    )


def join_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that have at least one item, with their total `quantity` and unrounded `amount`.

    Pre-aggregating the items makes the join one-to-one, so summaries can count orders without a distinct count.
    """
    return orders.join(sum_items(items, ["order_id"], money.line_amount()), "order_id")


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order count, units and revenue for each day with sales."""
    return sales_by_day(join_order_totals(orders, items))


def sales_by_day(order_totals: DataFrame) -> DataFrame:
    return (
        order_totals.groupBy("order_date")
        .agg(
            count("*").alias("total_orders"),
            units_sold().alias("total_items_sold"),
            money.sum_and_round("amount").alias("total_revenue"),
        )
        .filter(has_order_date())
    )


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count, units and revenue for each product sold. Names are joined after aggregation.

    The few lines that repeat a product within an order are merged first, which avoids a distinct count of orders.
    """
    merge_keys = ["product_id", "order_id"]
    lines = items.select(*merge_keys, "quantity", money.line_amount().alias("amount"))
    merged_lines = merge_duplicates(
        lines, merge_keys, partial(sum_items, keys=merge_keys)
    )
    totals = merged_lines.groupBy("product_id").agg(
        count("order_id").alias("total_orders"),
        units_sold().alias("total_quantity_sold"),
        money.sum_and_round("amount").alias("total_revenue"),
    )
    return products.select("product_id", "product_name", "category").join(
        totals, "product_id"
    )


def customer_sales(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute order count, units, spend, and first and last order dates for each customer with a purchase."""
    return sales_by_customer(join_order_totals(orders, items), customers)


def sales_by_customer(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    totals = order_totals.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        units_sold().alias("total_items_bought"),
        money.sum_and_round("amount").alias("total_spent"),
        *order_date_span(),
    )
    return customers.select(
        "customer_id", "customer_name", "email", "city", "country"
    ).join(totals, "customer_id")


class SummarySpec(NamedTuple):
    """Gold table definition: `compute` takes the silver tables of `sources`, and `sort` orders the result."""

    compute: Callable[..., DataFrame]
    sources: tuple[Feed, ...]
    sort: Callable[[DataFrame], DataFrame]


SUMMARY_SPECS = {
    DAILY_SALES: SummarySpec(daily_sales, (ORDERS, ITEMS), sort_by_date),
    PRODUCT_SALES: SummarySpec(
        product_sales,
        (ITEMS, PRODUCTS),
        partial(sort_by_value, measure="total_revenue", key="product_id"),
    ),
    CUSTOMER_SALES: SummarySpec(
        customer_sales,
        (ORDERS, ITEMS, CUSTOMERS),
        partial(sort_by_value, measure="total_spent", key="customer_id"),
    ),
}


def summarize(table: str, silver: SilverTables) -> DataFrame:
    """Compute a gold table without sorting it."""
    compute, sources, _ = SUMMARY_SPECS[table]
    return compute(*[silver.for_join(feed, *sources) for feed in sources])


def with_partition_month(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn(DAILY_SALES_MONTH, truncate_to_month("order_date"))


def write_gold(
    warehouse: Warehouse, table: str, rows: DataFrame, run_time: datetime | None = None
) -> int:
    output_df = with_audit_timestamp(
        SUMMARY_SPECS[table].sort(rows), GOLD_TIMESTAMP_COLUMN, run_time
    )
    if table == DAILY_SALES:
        return warehouse.replace(
            table, with_partition_month(output_df), DAILY_SALES_MONTH
        )
    return warehouse.replace(table, output_df)


def run_gold(warehouse: Warehouse, table: str, run_time: datetime | None = None) -> int:
    """Rebuild one gold table from the stored silver tables and return the number of rows written."""
    return write_gold(
        warehouse, table, summarize(table, read_silver_tables(warehouse)), run_time
    )


def build_gold_tasks(
    warehouse: Warehouse, run_time: datetime | None = None
) -> dict[str, Callable[[], int]]:
    """Build a task like `run_gold` per table, computing order totals once for the daily and customer summaries."""
    silver = read_silver_tables(warehouse)

    @once
    def get_order_totals() -> DataFrame:
        order_totals = join_order_totals(silver.orders, silver.order_items)
        return materialize(
            order_totals.select("customer_id", "order_date", "quantity", "amount")
        )

    write_table = partial(write_gold, warehouse, run_time=run_time)
    return {
        DAILY_SALES: lambda: write_table(DAILY_SALES, sales_by_day(get_order_totals())),
        PRODUCT_SALES: partial(run_gold, warehouse, PRODUCT_SALES, run_time),
        CUSTOMER_SALES: lambda: write_table(
            CUSTOMER_SALES, sales_by_customer(get_order_totals(), silver.customers)
        ),
    }


def read_gold(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a gold table without its audit timestamp and re-sort it, since a scan does not guarantee row order."""
    return SUMMARY_SPECS[table].sort(warehouse.read(table).drop(GOLD_TIMESTAMP_COLUMN))


def _write_and_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, table: str
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    write_silver_tables(
        warehouse,
        Dataset(spark, data_dir).feeds(),
        [feed.silver_table for feed in SUMMARY_SPECS[table].sources],
    )
    run_gold(warehouse, table)
    return read_gold(warehouse, table)


def gold_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the feeds, then write and return order count, units and revenue per day."""
    return _write_and_read(spark, data_dir, warehouse, DAILY_SALES)


def gold_product_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the feeds, then write and return sales per product, highest revenue first."""
    return _write_and_read(spark, data_dir, warehouse, PRODUCT_SALES)


def gold_customer_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the feeds, then write and return purchases per customer, highest spend first."""
    return _write_and_read(spark, data_dir, warehouse, CUSTOMER_SALES)
