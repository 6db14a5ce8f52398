"""Sales reports by time period and location."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    explode,
    get,
    grouping,
    isnull,
    lit,
    rint,
    sequence,
    sort_array,
    sqrt,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillworks.feeds import ITEMS, ORDERS, PRODUCTS
from tillworks.functions import money
from tillworks.operators.joins import lookup
from tillworks.operators.running import exact_quantiles
from tillworks.plans.gold import join_order_totals
from tillworks.plans.lines import (
    load_lines,
    get_orders_with_country,
    order_totals,
    with_catalog,
    with_month,
)
from tillworks.plans.rules import has_order_date
from tillworks.plans.silver import SilverTables, load_silver
from tillworks.reports import AS_OF
from tillworks.reports.products import aggregate_monthly_product_sales
from tillworks.sources.scratch import materialize

# 52 weeks, so year-over-year comparisons fall on the same weekday.
YEAR_IN_DAYS = 364
BASELINE_WEEKS = 8


def build_sales_cube(silver: SilverTables) -> DataFrame:
    """Build a sales cube over month, category and country, with exact distinct order and customer counts.

    A plain cube with two distinct counts would expand each line into 24 rows. Instead, dimensions are
    rolled up one at a time on progressively smaller aggregates: categories per order, months per customer,
    then countries. An order has one month and a customer one country, so the distinct counts become sums.
    `rolled_up` is a grouping bitmask: 4 for all months, 2 for all categories and 1 for all countries.
    """
    sum_exprs = [
        F.sum("quantity").alias("quantity"),
        money.total("amount").alias("amount"),
    ]

    def roll_up_dimension(
        df: DataFrame, dimension: str, *group_cols: str
    ) -> GroupedData:
        return df.groupingSets(
            [[*group_cols, dimension], group_cols], *group_cols, dimension
        )

    items = with_catalog(
        silver.for_join(ITEMS, ORDERS, PRODUCTS), silver.products, silver.links(ITEMS)
    )
    items = items.withColumn("amount", money.line_amount())
    per_order = roll_up_dimension(items, "category", "order_id").agg(*sum_exprs)
    enriched_orders = lookup(
        per_order, with_month(get_orders_with_country(silver)), "order_id"
    )
    per_customer = roll_up_dimension(
        enriched_orders, "order_month", "customer_id", "country", "category"
    ).agg(
        grouping("order_month").alias("all_months"),
        count("*").alias("orders"),
        *sum_exprs,
    )
    # Cleaned products always have a category, so null can only mean the all-categories subtotal.
    grouping_id = (
        4 * col("all_months") + 2 * isnull("category").cast("int") + grouping("country")
    )
    cube_df = roll_up_dimension(
        per_customer, "country", "all_months", "order_month", "category"
    ).agg(
        grouping_id.alias("rolled_up"),
        F.sum("orders").alias("total_orders"),
        count("*").alias("total_customers"),
        F.sum("quantity").alias("units"),
        money.sum_and_round("amount").alias("revenue"),
    )
    return cube_df.select(
        "rolled_up",
        "order_month",
        "category",
        "country",
        "total_orders",
        "total_customers",
        "units",
        "revenue",
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month, category and customer country with all subtotals, for dashboards."""
    return build_sales_cube(load_silver(spark, data_dir))


def compute_net_sales(silver: SilverTables) -> DataFrame:
    """Aggregate gross, cancelled, returned and net revenue by month and payment method.

    Net revenue covers all orders that are neither cancelled nor returned, including unknown statuses.
    """
    is_cancelled = col("status").eqNullSafe("cancelled")
    is_returned = col("status").eqNullSafe("returned")
    conditions = {
        "cancelled_revenue": is_cancelled,
        "returned_revenue": is_returned,
        "net_revenue": ~(is_cancelled | is_returned),
    }
    return (
        with_month(join_order_totals(silver.orders, silver.for_join(ITEMS, ORDERS)))
        .groupBy("order_month", "payment_method")
        .agg(
            count("*").alias("total_orders"),
            money.sum_and_round("amount").alias("gross_revenue"),
            *[
                money.sum_and_round(when(condition, col("amount"))).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def net_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per payment method, split into cancelled, returned and net."""
    return compute_net_sales(load_silver(spark, data_dir))


def build_monthly_revenue_bridge(silver: SilverTables) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive effects.

    For a product sold in both months, the volume effect is the change in units times the previous
    average price, and the remainder is the price effect. A product sold in only one of the months
    contributes its full revenue to the entering or leaving effect.
    """
    measures = {"units": col("units"), "cents": money.to_cents("revenue")}
    # Duplicate each month's sales so they also serve as the next month's prior period.
    month_pairs = (
        aggregate_monthly_product_sales(silver)
        .withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(
            add_months("order_month", "months_ago").alias("order_month"),
            "category",
            "product_id",
        )
        .agg(
            *[
                F.max(when(col("months_ago") == months_ago, measure)).alias(
                    f"{prefix}_{name}"
                )
                for months_ago, prefix in enumerate(("new", "old"))
                for name, measure in measures.items()
            ]
        )
    )
    old_cents = col("old_cents")
    new_cents = col("new_cents")
    volume_effect = rint(
        (col("new_units") - col("old_units")) * old_cents / col("old_units")
    )
    components = {
        "previous_revenue": old_cents,
        "price_effect": new_cents - old_cents - volume_effect,
        "volume_effect": volume_effect,
        "entering_products": when(old_cents.isNull(), new_cents),
        "leaving_products": when(new_cents.isNull(), -old_cents),
        "revenue": new_cents,
    }
    return month_pairs.groupBy("order_month", "category").agg(
        *[
            money.from_cents(zeroifnull(F.sum(cents))).alias(name)
            for name, cents in components.items()
        ]
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's month-over-month revenue change to price, volume and assortment."""
    return build_monthly_revenue_bridge(load_silver(spark, data_dir))


def compute_revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute rolling revenue totals over calendar days.

    Lines are pre-aggregated, so each window partition has one row per day regardless of category size.
    """
    daily_revenue = (
        lines.groupBy("category", "order_date")
        .agg(money.total(money.line_amount()).alias("amount"))
        .filter(has_order_date())
    )
    date_window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    windows = {
        "revenue_7d": date_window.rangeBetween(-6, 0),
        "revenue_28d": date_window.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("category", year("order_date")).orderBy(
            "order_date"
        ),
        "revenue_year_ago": date_window.rangeBetween(-YEAR_IN_DAYS, -YEAR_IN_DAYS),
    }
    return daily_revenue.select(
        "category",
        "order_date",
        money.round_amount("amount").alias("revenue"),
        *[
            money.round_amount(money.total("amount", over=window)).alias(name)
            for name, window in windows.items()
        ],
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with 7-day, 28-day and year-to-date totals and the prior-year value."""
    return compute_revenue_trend(load_lines(spark, data_dir))


def compute_daily_demand(silver: SilverTables) -> DataFrame:
    """Count distinct `orders` per category and day, omitting days with no sales.

    Items are deduplicated by order and category before the join to orders.
    """
    items = with_catalog(
        silver.for_join(ITEMS, ORDERS, PRODUCTS), silver.products, silver.links(ITEMS)
    )
    order_categories = lookup(
        items.select("order_id", "category").distinct(), silver.orders, "order_id"
    )
    return (
        order_categories.groupBy("category", "order_date")
        .agg(count("*").alias("orders"))
        .filter(has_order_date())
    )


def detect_demand_anomalies(
    demand: DataFrame, as_of: date = AS_OF, z_threshold: float = 3.0
) -> DataFrame:
    """Return days whose order count deviates from the same-weekday median of the previous eight weeks.

    Each daily count is exploded to the eight later dates that use it in their baseline, so days with
    no sales are also checked without needing a calendar table.
    """
    weeks_later = col("weeks_later")
    demand_history = (
        demand.withColumn("weeks_later", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .groupBy(
            "category", date_add("order_date", 7 * weeks_later).alias("order_date")
        )
        .agg(
            F.sum(when(weeks_later == 0, col("orders")).otherwise(0)).alias(
                "total_orders"
            ),
            sort_array(
                collect_list(when(weeks_later > 0, col("orders"))), asc=False
            ).alias("earlier"),
        )
    )
    upper_median, lower_median = (
        zeroifnull(get("earlier", BASELINE_WEEKS // 2 - offset)) for offset in (1, 0)
    )
    deviation = col("total_orders") - col("baseline")
    return (
        demand_history.select(
            "category",
            "order_date",
            "total_orders",
            ((upper_median + lower_median) / 2).alias("baseline"),
        )
        .filter((col("order_date") <= as_of) & (col("baseline") > 0))
        .filter(F.abs(deviation) > z_threshold * sqrt(col("baseline") + 1))
        .withColumn("direction", when(deviation > 0, "spike").otherwise("drop"))
    )


def daily_sales_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return days when a category's orders spike or drop relative to the same weekday in previous weeks."""
    return detect_demand_anomalies(
        compute_daily_demand(load_silver(spark, data_dir)), as_of
    )


def summarize_order_values_by_city(totals: DataFrame) -> DataFrame:
    """Compute order value statistics per shipping city, treating null as its own group.

    Percentiles are actual order values and are never interpolated.
    """
    orders = materialize(totals.select("shipping_city", "customer_id", "revenue"))
    summary = orders.groupBy("shipping_city").agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
        money.from_cents(avg(money.to_cents("revenue"))).alias("mean_value"),
        F.max("revenue").alias("max_value"),
    )
    quantiles = exact_quantiles(
        orders,
        ["shipping_city"],
        "revenue",
        {"median_value": Fraction(1, 2), "p90_value": Fraction(9, 10)},
    )
    return lookup(summary, quantiles, "shipping_city", nulls_match=True).select(
        "shipping_city",
        "total_orders",
        "total_customers",
        "mean_value",
        "median_value",
        "p90_value",
        "max_value",
    )


def city_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean, median, 90th percentile and maximum order value per shipping city."""
    return summarize_order_values_by_city(order_totals(spark, data_dir))
