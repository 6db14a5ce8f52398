"""Customer conversion, retention and churn reports. Orders may be heavily skewed toward a guest account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    create_map,
    date_diff,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    months_between,
    product,
    when,
)

from tillworks.feeds import ITEMS, ORDERS
from tillworks.functions import money
from tillworks.functions.dates import truncate_to_month
from tillworks.functions.text import first_matching_label
from tillworks.operators.dedupe import top_n_per_key
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_preceding
from tillworks.plans.gold import join_order_totals
from tillworks.plans.lines import order_totals, total_orders, with_country, with_month
from tillworks.plans.rules import has_order_date
from tillworks.plans.silver import SilverTables, load_silver
from tillworks.reports import AS_OF
from tillworks.sources.scratch import materialize, materialize_with_count

SCORE_LEVELS = 5
QUICK_PURCHASE_DAYS = 30
LIFECYCLE_STATES = ("new", "retained", "reactivated", "lapsed")


def compute_rfm_metrics(totals: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer from orders on or before `as_of`."""
    return (
        totals.filter(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            date_diff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            money.from_cents(F.sum(money.to_cents("revenue"))).alias("monetary"),
        )
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score each RFM metric by the fraction of customers ranked strictly lower, so ties get the same score.

    Only the distinct values of each metric are ranked, weighted by their customer counts.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metrics = {
        score_name: metric.cast("double") for score_name, metric in metrics.items()
    }
    customers, customer_count = materialize_with_count(rfm_metrics)
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    ranked = with_preceding(
        metric_values.groupBy("measure", "merit").count(),
        ["measure"],
        ["merit"],
        sums={"worse": col("count")},
    )
    scores = materialize(
        ranked.withColumn(
            "score",
            expr(f"int(1 + {SCORE_LEVELS} * worse DIV {max(customer_count, 1)})"),
        )
    )
    for score_name, metric in metrics.items():
        score_lookup = scores.filter(col("measure") == score_name).select(
            "merit", col("score").alias(score_name)
        )
        customers = lookup(
            customers.withColumn("merit", metric), score_lookup, "merit"
        ).drop("merit")
    return customers


def customer_rfm(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(compute_rfm_metrics(order_totals(spark, data_dir), as_of))


def with_order_sequence(totals: DataFrame) -> DataFrame:
    """Number each customer's orders by date, then by ID. Orders without a date are excluded."""
    orders = totals.filter(has_order_date()).select(
        "order_id", "customer_id", "order_date", "revenue"
    )
    revenue_cents = money.to_cents("revenue")
    sequenced = with_preceding(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        sums={"orders_before": lit(1), "cents_before": revenue_cents},
        maxima={"previous_date": col("order_date")},
    )
    return sequenced.select(
        *orders.columns,
        (col("orders_before") + 1).alias("order_no"),
        date_diff("order_date", "previous_date").alias("days_since_previous"),
        money.from_cents(col("cents_before") + revenue_cents).alias("spend_to_date"),
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's dated orders with sequence number, days since the previous order and cumulative spend."""
    return with_order_sequence(order_totals(spark, data_dir))


def get_active_months(silver: SilverTables) -> DataFrame:
    """Aggregate to one row per customer and purchase month, which bounds the size of per-customer windows."""
    return (
        with_month(join_order_totals(silver.orders, silver.for_join(ITEMS, ORDERS)))
        .groupBy("customer_id", "order_month")
        .agg(money.total("amount").alias("amount"))
        .filter(isnotnull("order_month"))
    )


def compute_cohort_retention(active_months: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month. Inactive months are omitted."""
    cohorts = active_months.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("order_month", "cohort_month").cast("int").alias("months_since")
    )
    activity = cohorts.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        money.sum_and_round("amount").alias("revenue"),
    )
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return compute_cohort_retention(get_active_months(load_silver(spark, data_dir)))


def compute_lifecycle_transitions(active_months: DataFrame) -> DataFrame:
    """Count customers by month and lifecycle state.

    Each active month emits its own state, plus a lapsed event for the following month if that month is inactive.
    """
    month = col("order_month")
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    adjacent_months = active_months.select(
        month,
        lag(month).over(customer_window).alias("previous"),
        lead(month).over(customer_window).alias("next"),
    )
    active_state = first_matching_label(
        {
            "new": isnull("previous"),
            "retained": col("previous") == add_months(month, -1),
        },
        "reactivated",
    )
    lapsed_state = when(~col("next").eqNullSafe(add_months(month, 1)), "lapsed")
    events = explode(
        create_map(month, active_state, add_months(month, 1), lapsed_state)
    )
    return (
        adjacent_months.select(events.alias("order_month", "movement"))
        .filter(isnotnull("movement"))
        .groupBy("order_month")
        .agg(
            *[
                count_if(col("movement") == state).alias(f"{state}_customers")
                for state in LIFECYCLE_STATES
            ]
        )
    )


def monthly_customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month."""
    return compute_lifecycle_transitions(
        get_active_months(load_silver(spark, data_dir))
    )


def compute_repurchase_curve(silver: SilverTables, as_of: date = AS_OF) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative repurchase rate by country and days since first order.

    Customers without a repeat purchase are right-censored at `as_of`, so recent buyers
    are neither excluded nor treated as churned.
    """
    purchases = (
        total_orders(silver)
        .filter(col("order_date") <= as_of)
        .select("customer_id", "order_date")
        .distinct()
    )
    has_repurchased = count("*") == 2
    observation_end = when(has_repurchased, F.max("order_date")).otherwise(as_of)
    durations = (
        top_n_per_key(purchases, ["customer_id"], [col("order_date")], 2, "visit")
        .groupBy("customer_id")
        .agg(
            date_diff(observation_end, F.min("order_date")).alias("days"),
            has_repurchased.alias("came_back"),
        )
    )
    # Each window partition contains only one row per distinct duration.
    country_window = Window.partitionBy("country")
    survival_prob = product(1 - col("repeat_buyers") / col("waiting")).over(
        country_window.orderBy("days")
    )
    return (
        with_country(durations, silver.customers)
        .groupBy("country", "days")
        .agg(
            count("*").alias("customers"), count_if("came_back").alias("repeat_buyers")
        )
        .withColumn(
            "waiting", F.sum("customers").over(country_window.orderBy(desc("days")))
        )
        .filter(col("repeat_buyers") > 0)
        .select(
            "country",
            "days",
            "waiting",
            "repeat_buyers",
            (1 - survival_prob).alias("repeat_share"),
        )
    )


def repeat_purchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the repurchase curve of first-time buyers by country, for scheduling reminders."""
    return compute_repurchase_curve(load_silver(spark, data_dir), as_of)


def compute_signup_conversion(silver: SilverTables) -> DataFrame:
    """Compute conversion from signup to first purchase.

    The first purchase is the earliest order on or after signup. Accounts without a signup date are excluded.
    """
    accounts = materialize(
        silver.customers.select("customer_id", "country", "signup_date")
    )
    orders = lookup(
        total_orders(silver),
        accounts.select("customer_id", "signup_date"),
        "customer_id",
    )
    elapsed_days = date_diff("order_date", "signup_date")
    first_purchases = orders.groupBy("customer_id").agg(
        F.min(when(elapsed_days >= 0, elapsed_days)).alias("days")
    )
    return (
        accounts.filter(isnotnull("signup_date"))
        .join(first_purchases, "customer_id", "left")
        .groupBy(truncate_to_month("signup_date").alias("signup_month"), "country")
        .agg(
            count("*").alias("customers"),
            count("days").alias("buyers"),
            count_if(col("days") <= QUICK_PURCHASE_DAYS).alias("buyers_30d"),
            avg("days").alias("mean_days_to_purchase"),
        )
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion counts and mean days to first purchase by signup month and country."""
    return compute_signup_conversion(load_silver(spark, data_dir))
