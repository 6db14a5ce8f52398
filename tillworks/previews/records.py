"""Previews of the records that each data quality check accepts or rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import ITEMS, PRODUCTS, Feed
from tillworks.operators.dedupe import drop_null_keys, deduplicate_by_key
from tillworks.operators.joins import semi_join_parent
from tillworks.operators.tables import with_audit_timestamp
from tillworks.plans import rules
from tillworks.plans.silver import (
    ITEM_ORDER,
    ITEM_PRODUCT,
    ORDER_CUSTOMER,
    SILVER_TIMESTAMP_COLUMN,
    ForeignKey,
    load_silver,
    find_orphans,
    to_quarantine_records,
    deduplicate_and_standardize,
)
from tillworks.sources.dataset import Dataset


def deduplicated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order items deduplicated by primary key."""
    return deduplicate_by_key(Dataset(spark, data_dir).feed(ITEMS), ITEMS.key)


def items_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order items with non-null item, order and product IDs."""
    return drop_null_keys(
        Dataset(spark, data_dir).feed(ITEMS), [ITEMS.key, "order_id", "product_id"]
    )


def priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a parseable, positive price."""
    return _load_standardized(spark, data_dir, PRODUCTS).filter(rules.has_price())


def categorized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have a category."""
    return _load_standardized(spark, data_dir, PRODUCTS).filter(rules.has_category())


def positive_quantity_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a positive quantity."""
    return _load_standardized(spark, data_dir, ITEMS).filter(rules.has_quantity())


def priced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a valid unit price, including zero."""
    return _load_standardized(spark, data_dir, ITEMS).filter(rules.has_unit_price())


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders that have an order date. Only these feed the daily summary."""
    return load_silver(spark, data_dir).orders.filter(rules.has_order_date())


def stamped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders with their audit timestamp, as they would be written."""
    return with_audit_timestamp(
        load_silver(spark, data_dir).orders, SILVER_TIMESTAMP_COLUMN
    )


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated raw orders that reference a silver customer."""
    return _load_matched(spark, data_dir, ORDER_CUSTOMER)


def items_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated raw order items that reference a silver order."""
    return _load_matched(spark, data_dir, ITEM_ORDER)


def items_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated raw order items that reference a silver product."""
    return _load_matched(spark, data_dir, ITEM_PRODUCT)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of raw orders whose customer is null or unknown."""
    return _load_orphans(spark, data_dir, ORDER_CUSTOMER)


def orphan_items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of raw order items that reference a missing or rejected order."""
    return _load_orphans(spark, data_dir, ITEM_ORDER)


def orphan_items_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of raw order items that reference a missing or rejected product."""
    return _load_orphans(spark, data_dir, ITEM_PRODUCT)


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan orders formatted as quarantine records."""
    return to_quarantine_records(orphan_orders(spark, data_dir), ORDER_CUSTOMER)


def _load_standardized(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return deduplicate_and_standardize(Dataset(spark, data_dir).feed(feed), feed)


def _load_matched(spark: SparkSession, data_dir: str, fk: ForeignKey) -> DataFrame:
    child_df = deduplicate_by_key(Dataset(spark, data_dir).feed(fk.child), fk.child.key)
    return semi_join_parent(
        child_df, load_silver(spark, data_dir).of(fk.parent), fk.parent.key
    )


def _load_orphans(spark: SparkSession, data_dir: str, fk: ForeignKey) -> DataFrame:
    return find_orphans(
        Dataset(spark, data_dir).feed(fk.child),
        load_silver(spark, data_dir).of(fk.parent),
        fk,
    )
