"""Change history for records. Keys may be skewed: one record can account for a large share of all changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Feed
from tillworks.functions.dates import to_micros, micros_between
from tillworks.operators.dedupe import dedupe_by_key, drop_null_keys, deduplicate_by_key
from tillworks.operators.running import with_preceding
from tillworks.operators.tables import union_all
from tillworks.plans.rules import has_price, standardize
from tillworks.sources.dataset import Dataset
from tillworks.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"


def get_timestamped_changes(updates: DataFrame, feed: Feed) -> DataFrame:
    """Drop updates with a null id or timestamp, then deduplicate on both, keeping the last to arrive."""
    dedupe_keys = [feed.key, "changed_at"]
    return dedupe_by_key(
        drop_null_keys(updates, dedupe_keys), dedupe_keys, [desc("update_id")]
    )


def build_timeline(raw: DataFrame, updates: DataFrame, feed: Feed) -> DataFrame:
    """Union each record's initial snapshot (null `changed_at`) with its changes and standardize the values."""
    snapshot = deduplicate_by_key(raw, feed.key).withColumn("is_deleted", lit(False))
    return standardize(
        union_all([snapshot, get_timestamped_changes(updates, feed)]), feed
    )


def build_scd2_history(raw: DataFrame, updates: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history of numbered record versions with `valid_from` and `valid_to`.

    A delete closes the current version. Updates that leave the standardized values unchanged are ignored.
    """
    state = when(~col("is_deleted"), struct(*feed.attributes)).alias("state")
    states = build_timeline(raw, updates, feed).select(feed.key, "changed_at", state)
    lagged = with_preceding(
        states,
        [feed.key],
        ["changed_at"],
        maxima={"previous": struct("changed_at", "state")},
    )
    state_changes = lagged.filter("NOT state <=> previous.state").select(
        *states.columns, isnotnull("previous.state").alias("closes")
    )
    versioned = with_preceding(
        state_changes,
        [feed.key],
        ["changed_at"],
        sums={"opened": isnotnull("state").cast("int")},
    )
    version_starts = versioned.filter(isnotnull("state")).selectExpr(
        feed.key, "int(opened + 1) AS version_no", "state.*", "changed_at AS valid_from"
    )
    version_ends = versioned.filter("closes").selectExpr(
        feed.key, "int(opened) AS version_no", "changed_at AS valid_to"
    )
    return version_starts.join(version_ends, [feed.key, "version_no"], "left")


def customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer history, preserving versions that a full refresh would overwrite."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.replace(
        CUSTOMER_HISTORY,
        build_scd2_history(
            dataset.feed(CUSTOMERS), dataset.updates(CUSTOMERS), CUSTOMERS
        ),
    )
    return warehouse.read(CUSTOMER_HISTORY)


def join_prices_as_of(
    items: DataFrame, raw_products: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """As-of join items to prices by unioning both in time order and forward-filling the latest price version.

    This avoids a range join, which would pair every item of a popular product with each of its price changes.
    """
    price = when(has_price() & ~col("is_deleted"), col("price")).alias("price")
    versions = build_timeline(raw_products, product_updates, PRODUCTS).select(
        "product_id",
        "changed_at",
        struct("changed_at", "update_id", price).alias("version"),
    )
    item_events = drop_null_keys(
        items.filter("NOT is_deleted"), ["product_id", "changed_at"]
    )
    item_events = item_events.select("update_id", "product_id", "changed_at")
    # Price versions have a null top-level update_id, so they sort before items with the same timestamp.
    merged = with_preceding(
        union_all([versions, item_events]),
        ["product_id"],
        ["changed_at", "update_id"],
        maxima={"latest": col("version")},
    )
    return merged.filter(isnull("version")).selectExpr(
        *item_events.columns,
        "latest.update_id AS price_update_id",
        "latest.price AS catalog_price",
    )


def item_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item update with the catalog price in effect at its `changed_at` timestamp."""
    dataset = Dataset(spark, data_dir)
    return join_prices_as_of(
        dataset.updates(ITEMS), dataset.feed(PRODUCTS), dataset.updates(PRODUCTS)
    )


def compute_status_transitions(order_updates: DataFrame) -> DataFrame:
    """Count status transitions and time them from one status's start to the next, ignoring consecutive duplicates."""

    def with_previous_status(df: DataFrame) -> DataFrame:
        statuses = df.select("order_id", "changed_at", "status")
        return with_preceding(
            statuses,
            ["order_id"],
            ["changed_at"],
            maxima={"previous": struct("changed_at", "status")},
        )

    status_events = standardize(
        get_timestamped_changes(
            order_updates.filter("NOT is_deleted AND status IS NOT NULL"), ORDERS
        ),
        ORDERS,
    )
    status_changes = with_previous_status(
        with_previous_status(status_events).filter("NOT status <=> previous.status")
    )
    hours = micros_between("previous.changed_at", "changed_at") / to_micros(
        timedelta(hours=1)
    )
    return (
        status_changes.filter(isnotnull("previous"))
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of each order status transition."""
    return compute_status_transitions(Dataset(spark, data_dir).updates(ORDERS))
