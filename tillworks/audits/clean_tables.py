"""Data quality and reconciliation checks on cleaned tables. Checks report issues and never drop rows."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.feeds import CUSTOMERS, FEEDS, ORDERS
from tillworks.functions import money
from tillworks.operators.joins import lookup
from tillworks.operators.running import exact_quantiles
from tillworks.operators.tables import union_all, union_labelled
from tillworks.plans import rules
from tillworks.plans.gold import (
    CUSTOMER_SALES,
    DAILY_SALES,
    GOLD_TABLES,
    PRODUCT_SALES,
    build_gold_tasks,
    join_order_totals,
)
from tillworks.plans.silver import (
    SilverTables,
    load_silver,
    write_silver_tables,
    read_silver_tables,
)
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

QUANTITY_AND_REVENUE_COLUMNS = {
    DAILY_SALES: ("total_items_sold", "total_revenue"),
    PRODUCT_SALES: ("total_quantity_sold", "total_revenue"),
    CUSTOMER_SALES: ("total_items_bought", "total_spent"),
}


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Compare each gold table's totals with the silver order items, allowing one cent of rounding error per row."""
    gold_totals = {
        table: warehouse.read(table).agg(
            count("*").alias("summary_rows"),
            zeroifnull(F.sum(quantity_col)).alias("units"),
            money.from_cents(zeroifnull(F.sum(money.to_cents(revenue_col)))).alias(
                "revenue"
            ),
        )
        for table, (quantity_col, revenue_col) in QUANTITY_AND_REVENUE_COLUMNS.items()
    }
    silver = read_silver_tables(warehouse)
    is_undated = ~rules.has_order_date()
    silver_totals = join_order_totals(silver.orders, silver.order_items).agg(
        zeroifnull(F.sum(when(is_undated, col("quantity")))).alias("undated_units"),
        money.sum_and_round(when(is_undated, col("amount"))).alias("undated_revenue"),
        zeroifnull(F.sum("quantity")).alias("silver_units"),
        money.sum_and_round("amount").alias("silver_revenue"),
    )
    is_daily = col("table_name") == DAILY_SALES
    expected = silver_totals.withColumn(
        "table_name", explode(lit(list(GOLD_TABLES)))
    ).select(
        "table_name",
        when(is_daily, col("undated_units")).otherwise(0).alias("excluded_units"),
        when(is_daily, col("undated_revenue")).otherwise(0.0).alias("excluded_revenue"),
        "silver_units",
        "silver_revenue",
    )
    diff_cents = (
        money.to_cents("revenue")
        + money.to_cents("excluded_revenue")
        - money.to_cents("silver_revenue")
    )
    units_match = col("units") + col("excluded_units") == col("silver_units")
    return (
        union_labelled(gold_totals, "table_name")
        .join(expected, "table_name")
        .withColumn(
            "balanced", units_match & (F.abs(diff_cents) <= col("summary_rows") + 1)
        )
        .drop("summary_rows")
    )


def gold_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the stored gold tables against the silver order items, accounting for undated orders.

    Tables missing from the warehouse are first built from the feeds.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    silver_tables = [feed.silver_table for feed in FEEDS]
    if not all(map(warehouse.holds, silver_tables)):
        write_silver_tables(warehouse, Dataset(spark, data_dir).feeds(), silver_tables)
    run_concurrently(
        spark,
        [
            task
            for table, task in build_gold_tasks(warehouse).items()
            if not warehouse.holds(table)
        ],
    )
    return reconcile(warehouse)


def run_checks(
    df: DataFrame, key: str, checks: Mapping[str, Column], weight: Column | None = None
) -> DataFrame:
    """Count failures for all checks in one pass. Each row counts as `weight` records (default 1)."""
    weight = lit(1) if weight is None else weight
    results = [
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum(weight)).alias("checked_rows"),
            zeroifnull(F.sum(when(is_failure, weight))).alias("failed_rows"),
            F.min(when(is_failure, col(key))).alias("first_failed_id"),
        )
        for name, is_failure in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def run_quality_checks(silver: SilverTables) -> DataFrame:
    """Run the checks in one pass per table. Customers are grouped by email to find duplicates without a join."""
    emails = silver.customers.groupBy("email").agg(
        count("*").alias("accounts"), F.min("customer_id").alias("first")
    )
    has_at_sign = col("email").contains("@")
    email_checks = {
        "email_without_at": ~has_at_sign,
        "shared_email": has_at_sign & (col("accounts") > 1),
    }

    orders = lookup(silver.for_join(ORDERS, CUSTOMERS), silver.customers, "customer_id")
    order_checks = {
        "undated_order": ~rules.has_order_date(),
        "unknown_status": isnull("status") | ~col("status").isin(*rules.KNOWN_STATUSES),
        "unknown_payment": isnull("payment_method")
        | ~col("payment_method").isin(*rules.PAYMENT_ALIASES),
        "order_before_signup": col("order_date") < col("signup_date"),
    }
    return union_all(
        [
            run_checks(emails, "first", email_checks, weight=col("accounts")),
            run_checks(orders, "order_id", order_checks),
            run_checks(
                silver.order_items,
                "order_item_id",
                {"zero_unit_price": col("unit_price") == 0},
            ),
        ]
    )


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver data quality checks and return each check's failure count and first failing id."""
    return run_quality_checks(load_silver(spark, data_dir))


def find_price_outliers(
    items: DataFrame, factor: float = 4.0, min_items: int = 5
) -> DataFrame:
    """Return items priced above `median * factor` or below `median / factor`, using each product's exact median."""
    item_prices = materialize(items.select("order_item_id", "product_id", "unit_price"))
    medians = exact_quantiles(
        item_prices, ["product_id"], "unit_price", {"median_price": Fraction(1, 2)}
    )
    baselines = medians.filter(col("row_count") >= min_items).select(
        "product_id", "median_price", col("row_count").alias("product_items")
    )
    median = col("median_price")
    return lookup(item_prices, baselines, "product_id").filter(
        ~col("unit_price").between(median / factor, median * factor)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items priced far from their product's median, for example because of a missing decimal point."""
    return find_price_outliers(load_silver(spark, data_dir).order_items)
