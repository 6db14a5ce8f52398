"""Product performance reports."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_diff,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.feeds import ITEMS, PRODUCTS
from tillworks.functions import money
from tillworks.functions.text import first_matching_label
from tillworks.operators.dedupe import window_by_key, top_n_per_key
from tillworks.operators.joins import lookup
from tillworks.operators.running import exact_quantiles, with_preceding
from tillworks.plans.gold import (
    PRODUCT_SALES,
    distinct_orders,
    revenue,
    summarize,
    units_sold,
)
from tillworks.plans.lines import load_lines, join_items_to_orders, with_catalog
from tillworks.plans.silver import SilverTables, load_silver
from tillworks.reports import AS_OF
from tillworks.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
RECENT_DAYS = 28


def aggregate_monthly_product_sales(silver: SilverTables) -> DataFrame:
    """Aggregate `units` and `revenue` by product and month of sale, adding the product name and category."""
    return (
        join_items_to_orders(silver)
        .groupBy("order_month", "product_id")
        .agg(units_sold().alias("units"), revenue().alias("revenue"))
        .filter(isnotnull("order_month"))
        .join(
            silver.products.select("product_id", "product_name", "category"),
            "product_id",
        )
    )


def rank_best_sellers(silver: SilverTables, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue per month and category, breaking ties by lowest product ID."""
    order_by = [desc("revenue"), asc("product_id")]
    top_products = top_n_per_key(
        aggregate_monthly_product_sales(silver),
        ["order_month", "category"],
        order_by,
        n,
        "sales_rank",
    )
    return top_products.select(
        "order_month",
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and category."""
    return rank_best_sellers(load_silver(spark, data_dir))


def classify_products_abc(product_sales: DataFrame) -> DataFrame:
    """Rank products by revenue and classify them using `ABC_CLASS_THRESHOLDS`, comparing exact cent amounts."""
    sales = materialize(product_sales.select("product_id", "total_revenue"))
    revenue_cents = money.to_cents("total_revenue")
    total_cents = sales.agg(F.sum(revenue_cents)).first()[0] or 0.0
    ranked = with_preceding(
        sales,
        [],
        [desc("total_revenue"), "product_id"],
        sums={"products_before": lit(1), "cents_before": revenue_cents},
    )
    conditions = {
        label: col("cents_before") * 100 < total_cents * pct
        for label, pct in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        "product_id",
        "total_revenue",
        (col("products_before") + 1).alias("sales_rank"),
        try_divide(col("cents_before") + revenue_cents, lit(total_cents)).alias(
            "cumulative_share"
        ),
        first_matching_label(conditions, "C").alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products with sales by revenue and assign ABC classes by cumulative revenue share."""
    return classify_products_abc(summarize(PRODUCT_SALES, load_silver(spark, data_dir)))


def compute_discounts(silver: SilverTables) -> DataFrame:
    """Compute discount metrics per product, pre-aggregating items by unit price before the catalog join."""
    unit_price = col("unit_price")
    catalog_price = col("catalog_price")
    quantity = col("quantity")
    sales_by_price = (
        silver.for_join(ITEMS, PRODUCTS)
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("lines"), units_sold().alias("quantity"))
    )
    return (
        with_catalog(sales_by_price, silver.products)
        .groupBy("product_id", "catalog_price")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(unit_price < catalog_price, col("lines")).otherwise(0)).alias(
                "discounted_lines"
            ),
            F.sum(when(unit_price > catalog_price, col("lines")).otherwise(0)).alias(
                "marked_up_lines"
            ),
            money.sum_and_round(money.line_amount(price=catalog_price)).alias(
                "list_revenue"
            ),
            revenue().alias("revenue"),
            (F.sum(quantity * unit_price) / F.sum(quantity * catalog_price)).alias(
                "price_realization"
            ),
        )
    )


def product_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's selling prices with its catalog price."""
    return compute_discounts(load_silver(spark, data_dir))


def compute_days_of_stock(silver: SilverTables, as_of: date = AS_OF) -> DataFrame:
    """Compute days of cover for every silver product, including those never sold.

    `days_of_cover` is null if the stock quantity is unknown or the product has no recent sales.
    """
    order_date = col("order_date")
    is_recent = order_date.between(as_of - timedelta(days=RECENT_DAYS - 1), as_of)
    sales = (
        join_items_to_orders(silver)
        .groupBy("product_id")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("units"),
            F.max(when(order_date <= as_of, order_date)).alias("last"),
        )
    )
    return silver.products.join(sales, "product_id", "left").select(
        "product_id",
        "category",
        "stock_quantity",
        zeroifnull("units").alias("units_28d"),
        col("last").alias("last_sale_date"),
        (col("stock_quantity").cast("bigint") * RECENT_DAYS / col("units")).alias(
            "days_of_cover"
        ),
    )


def stock_cover(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each product's days of stock cover, based on its sales rate over the last four weeks."""
    return compute_days_of_stock(load_silver(spark, data_dir), as_of)


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute the repeat purchase count and quartiles of days between purchases for each repurchased product."""
    # Deduplicate to one row per day to bound window size, even for a hot key such as a guest account's best seller.
    purchases = lines.select("customer_id", "product_id", "order_date").distinct()
    previous_date = lag("order_date").over(
        window_by_key(["customer_id", "product_id"]).orderBy("order_date")
    )
    intervals = purchases.select(
        "product_id", date_diff("order_date", previous_date).alias("days")
    ).dropna()
    quartiles = {
        "early_days": Fraction(1, 4),
        "median_days": Fraction(1, 2),
        "late_days": Fraction(3, 4),
    }
    return exact_quantiles(
        intervals, ["product_id"], "days", quartiles
    ).withColumnRenamed("row_count", "repeat_purchases")


def replenishment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repurchase intervals per product, for identifying consumables and scheduling reminders."""
    return compute_repurchase_intervals(load_lines(spark, data_dir))


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute returned orders as a fraction of delivered or returned orders, per product and category.

    Category rates count each order once, even if it contains several products in that category.
    """
    category_keys = ["status", "category"]
    rates = materialize(
        lines.filter(col("status").isin("delivered", "returned"))
        .groupingSets(
            [[*category_keys, "product_id"], category_keys],
            *category_keys,
            "product_id",
        )
        .agg(distinct_orders().alias("orders"))
        .groupBy("product_id", "category")
        .agg(
            F.sum("orders").alias("finished_orders"),
            F.sum(when(col("status") == "returned", col("orders")).otherwise(0)).alias(
                "returned_orders"
            ),
        )
        .withColumn("return_rate", col("returned_orders") / col("finished_orders"))
    )
    is_category_total = isnull("product_id")
    category_rates = rates.filter(is_category_total).select(
        "category", col("return_rate").alias("category_return_rate")
    )
    return lookup(rates.filter(~is_category_total), category_rates, "category")


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's return rate with that of its category."""
    return compute_return_rates(load_lines(spark, data_dir))
