"""Populate a test environment with an anonymized, referentially consistent sample of production data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, conv, lit, sha2, substring

from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PII_COLUMNS, PRODUCTS, Feed
from tillworks.operators.joins import semi_join_parent
from tillworks.operators.tables import union_labelled
from tillworks.plans.silver import SilverTables, load_silver, read_silver, write_silver
from tillworks.sources.warehouse import Warehouse


def is_sampled(customer_id: Column, sample_sixteenths: int) -> Column:
    """Sample customers deterministically by the first hex digit of their id's SHA-256, independently of other rows."""
    return (
        conv(substring(sha2(customer_id, 256), 1, 1), 16, 10).cast("int")
        < sample_sixteenths
    )


def write_extract(
    target: Warehouse, silver: SilverTables, sample_sixteenths: int = 2
) -> None:
    """Write sampled customers, with PII columns set to null, and all their orders, items and products."""

    def write_and_read(feed: Feed, df: DataFrame) -> DataFrame:
        write_silver(target, feed, df)
        return read_silver(target, feed)

    redacted_columns = {column: lit(None).cast("string") for column in PII_COLUMNS}
    sampled_customers = silver.customers.filter(
        is_sampled(col(CUSTOMERS.key), sample_sixteenths)
    )
    customers = write_and_read(
        CUSTOMERS, sampled_customers.withColumns(redacted_columns)
    )
    orders = write_and_read(
        ORDERS,
        semi_join_parent(silver.for_join(ORDERS, CUSTOMERS), customers, CUSTOMERS.key),
    )
    items = write_and_read(
        ITEMS, semi_join_parent(silver.for_join(ITEMS, ORDERS), orders, ORDERS.key)
    )
    write_and_read(
        PRODUCTS,
        semi_join_parent(
            silver.products, items.select(PRODUCTS.key).distinct(), PRODUCTS.key
        ),
    )


def environment_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy a 1/8 sample of customers and their related records to another environment and return the copied ids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    write_extract(warehouse, load_silver(spark, data_dir))
    ids = {
        feed.silver_table: read_silver(warehouse, feed).select(
            col(feed.key).alias("record_id")
        )
        for feed in FEEDS
    }
    return union_labelled(ids, "table_name")
