"""Previews of individual cleaning rules, showing each row's ID, raw value and cleaned value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Feed
from tillworks.plans.rules import clean_value
from tillworks.sources.dataset import Dataset


def preview_rule(
    spark: SparkSession, data_dir: str, feed: Feed, column: str
) -> DataFrame:
    raw = Dataset(spark, data_dir).feed(feed)
    return raw.select(
        feed.key,
        col(column).alias("raw_value"),
        clean_value(feed, column).alias("clean_value"),
    )


def tidy_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer names, trimmed and title-cased."""
    return preview_rule(spark, data_dir, CUSTOMERS, "customer_name")


def tidy_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview emails, trimmed and lowercased but not validated."""
    return preview_rule(spark, data_dir, CUSTOMERS, "email")


def tidy_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview title-cased customer cities, with 'n/a' replaced by null."""
    return preview_rule(spark, data_dir, CUSTOMERS, "city")


def tidy_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview phone numbers in their original format, with 'unknown' replaced by null."""
    return preview_rule(spark, data_dir, CUSTOMERS, "phone")


def canonical_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview countries mapped to their canonical names."""
    return preview_rule(spark, data_dir, CUSTOMERS, "country")


def parse_signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview signup dates parsed from the three supported formats."""
    return preview_rule(spark, data_dir, CUSTOMERS, "signup_date")


def bound_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ages, with out-of-range values replaced by null."""
    return preview_rule(spark, data_dir, CUSTOMERS, "age")


def tidy_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product names, trimmed and title-cased."""
    return preview_rule(spark, data_dir, PRODUCTS, "product_name")


def canonical_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview categories standardized by the first matching keyword."""
    return preview_rule(spark, data_dir, PRODUCTS, "category")


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview catalog prices parsed as numbers after stripping dollar signs and whitespace."""
    return preview_rule(spark, data_dir, PRODUCTS, "price")


def parse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview stock quantities parsed as non-negative integers."""
    return preview_rule(spark, data_dir, PRODUCTS, "stock_quantity")


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview order dates parsed from the three supported formats."""
    return preview_rule(spark, data_dir, ORDERS, "order_date")


def canonical_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview order statuses, trimmed and lowercased."""
    return preview_rule(spark, data_dir, ORDERS, "status")


def canonical_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview payment methods mapped to their canonical names."""
    return preview_rule(spark, data_dir, ORDERS, "payment_method")


def canonical_shipping_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview shipping cities, title-cased and mapped to their current names."""
    return preview_rule(spark, data_dir, ORDERS, "shipping_city")


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview quantities parsed as integers."""
    return preview_rule(spark, data_dir, ITEMS, "quantity")


def parse_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview unit prices parsed as numbers, with negative values replaced by null."""
    return preview_rule(spark, data_dir, ITEMS, "unit_price")
