"""Operational reports built from change data: order backlog, stockouts and price change impact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillworks.changes.history import build_timeline
from tillworks.changes.upsert import update_version
from tillworks.feeds import ITEMS, ORDERS, PRODUCTS
from tillworks.functions.dates import to_micros, utc_date
from tillworks.operators.dedupe import (
    dedupe_by_key,
    window_by_key,
    drop_null_keys,
    deduplicate_by_key,
)
from tillworks.operators.joins import anti_join_parent
from tillworks.operators.running import with_preceding
from tillworks.operators.tables import union_all
from tillworks.plans.rules import clean_value, has_price, has_quantity
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize

# Only item events have an update_id, so they sort after a product's other events with the same timestamp.
_EVENT_SORT_COLUMNS = ["changed_at", "update_id"]


def compute_daily_status_counts(
    raw_orders: DataFrame, order_updates: DataFrame
) -> DataFrame:
    """Count the orders entering, exiting and remaining in each status per UTC day, from the first change to the last.

    Only an order's last change of each day is used, which also bounds the window over its history.
    Closing counts are running sums of the transitions, which avoids generating a row per order per day.
    """
    changes = drop_null_keys(order_updates, [ORDERS.key, "changed_at"]).withColumn(
        "day", utc_date("changed_at")
    )
    daily_latest = dedupe_by_key(
        changes, [ORDERS.key, "day"], [update_version().desc()]
    )
    initial_orders = deduplicate_by_key(raw_orders, ORDERS.key).withColumn(
        "is_deleted", lit(False)
    )
    status = when(~col("is_deleted"), clean_value(ORDERS, "status"))
    transitions = (
        union_all([initial_orders, daily_latest])
        .select(
            "day",
            status.alias("new"),
            lag(status).over(window_by_key([ORDERS.key]).orderBy("day")).alias("old"),
        )
        .filter("NOT new <=> old")
        .selectExpr("day", "stack(2, new, true, old, false) AS (status, enters)")
        .filter(isnotnull("status"))
        .groupBy("day", "status")
        .agg(
            count_if("enters").alias("entered"),
            count_if(~col("enters")).alias("exited"),
        )
    )
    transitions = materialize(transitions)
    days = changes.agg(sequence(F.min("day"), F.max("day"))).scalar()
    statuses = transitions.select("status").distinct()
    date_spine = statuses.withColumn("days", days).selectExpr(
        "explode(days) AS day", "status"
    )
    running_count = F.sum(col("entered") - col("exited")).over(
        Window.partitionBy("status").orderBy("day")
    )
    return (
        union_all([transitions, date_spine])
        .groupBy("day", "status")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in ("entered", "exited")])
        .withColumn("orders_at_close", running_count)
        .filter(isnotnull("day"))
    )


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of each day to track the pending backlog."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_status_counts(dataset.feed(ORDERS), dataset.updates(ORDERS))


def find_stockout_periods(
    raw_products: DataFrame, product_updates: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return each period in which a non-deleted product had zero stock, with the items and units ordered during it.

    `out_from` is null if the product was out of stock in the snapshot; `out_until` is null for an ongoing stockout.
    Stockouts and restocks alternate, so a running count of transitions numbers the periods and assigns items to them.
    """
    is_out_of_stock = (~col("is_deleted") & (col("stock_quantity") == 0)).eqNullSafe(
        True
    )
    states = build_timeline(raw_products, product_updates, PRODUCTS).select(
        "product_id", "changed_at", is_out_of_stock.alias("out")
    )
    states_with_previous = with_preceding(
        states,
        ["product_id"],
        ["changed_at"],
        maxima={"previous": struct("changed_at", "out")},
    )
    transitions = states_with_previous.filter(
        "out != coalesce(previous.out, false)"
    ).drop("previous")
    events = with_preceding(
        union_all([transitions, order_items]),
        ["product_id"],
        _EVENT_SORT_COLUMNS,
        sums={"turns": isnotnull("out").cast("int")},
    )
    return (
        events.filter("out IS NOT NULL OR bit_get(turns, 0) = 1")
        .groupBy("product_id", expr("int(turns DIV 2 + 1) AS period_no"))
        .agg(
            expr("max(changed_at) FILTER (WHERE out) AS out_from"),
            expr("max(changed_at) FILTER (WHERE NOT out) AS out_until"),
            count("quantity").alias("items_ordered"),
            zeroifnull(F.sum("quantity")).alias("units_ordered"),
        )
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's stockout periods and the quantity ordered during them."""
    dataset = Dataset(spark, data_dir)
    return find_stockout_periods(
        dataset.feed(PRODUCTS), dataset.updates(PRODUCTS), _get_new_order_items(dataset)
    )


def compare_sales_around_price_changes(
    raw_products: DataFrame,
    product_updates: DataFrame,
    order_items: DataFrame,
    observation_period: Column,
    window_size: timedelta = timedelta(days=3),
) -> DataFrame:
    """Return each change between valid prices, with the units ordered within `window_size` before and after it.

    The product's cumulative units are sampled at the change and at both window boundaries, which avoids joining
    a best seller's items to each of its many price changes. A window that extends outside `observation_period`
    (`start` to `end`) has null units, since a partial count could be mistaken for a price effect.
    """
    price = when(has_price() & ~col("is_deleted"), col("price")).alias("price")
    prices = build_timeline(raw_products, product_updates, PRODUCTS).select(
        "product_id", "changed_at", price
    )
    boundaries = (
        with_preceding(
            prices,
            ["product_id"],
            ["changed_at"],
            maxima={"previous": struct("changed_at", "price")},
        )
        .filter("price != previous.price")
        .selectExpr(
            "product_id",
            "changed_at AS repriced_at",
            "previous.price AS old_price",
            "price AS new_price",
        )
        .withColumn("spans", explode(lit([-1, 0, 1])))
        .withColumn(
            "changed_at",
            timestamp_micros(
                unix_micros("repriced_at") + expr(f"spans * {to_micros(window_size)}L")
            ),
        )
    )
    events = union_all([boundaries, order_items])

    def get_units_at(offset: int) -> Column:
        return F.max(when(col("spans") == offset, col("units")))

    is_observed = col("changed_at").between(
        observation_period["start"], observation_period["end"]
    )
    return (
        with_preceding(
            events, ["product_id"], _EVENT_SORT_COLUMNS, sums={"units": col("quantity")}
        )
        .filter(isnotnull("repriced_at"))
        .withColumn("units", when(is_observed, col("units")))
        .groupBy("product_id", "repriced_at", "old_price", "new_price")
        .agg(
            (get_units_at(0) - get_units_at(-1)).alias("units_before"),
            (get_units_at(1) - get_units_at(0)).alias("units_after"),
        )
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's units ordered in the three days before and after each price change."""
    dataset = Dataset(spark, data_dir)
    arrival_range = struct(
        F.min("received_at").alias("start"), F.max("received_at").alias("end")
    )
    observation_period = dataset.updates(ITEMS).agg(arrival_range).scalar()
    products = dataset.feed(PRODUCTS)
    updates = dataset.updates(PRODUCTS)
    return compare_sales_around_price_changes(
        products, updates, _get_new_order_items(dataset), observation_period
    )


def _get_new_order_items(dataset: Dataset) -> DataFrame:
    """Return the latest version of each item missing from the snapshot, with the timestamp of its first write."""
    latest_update = F.max(
        struct(
            update_version().alias("version"), "product_id", "quantity", "is_deleted"
        )
    )
    first_written_at = F.min(when(~col("is_deleted"), col("changed_at")))
    updates = drop_null_keys(dataset.updates(ITEMS), [ITEMS.key])
    items = updates.groupBy(ITEMS.key).agg(
        latest_update.alias("winner"), first_written_at.alias("changed_at")
    )
    new_items = anti_join_parent(
        items, dataset.feed(ITEMS).select(ITEMS.key).distinct(), ITEMS.key
    )
    valid_items = new_items.select("winner.*", "changed_at").filter(
        ~col("is_deleted") & has_quantity()
    )
    return valid_items.select(
        "product_id", "changed_at", "version.update_id", "quantity"
    ).dropna()
