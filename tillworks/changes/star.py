"""A sales star schema whose integer surrogate keys are stable across loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayname,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    year,
)

from tillworks.changes.upsert import get_updated_records, build_updated_silver
from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PRODUCTS, Feed
from tillworks.operators.broadcasts import lookup_label, lookup_with_hot_key_broadcast
from tillworks.operators.joins import lookup, semi_join_parent
from tillworks.operators.running import with_preceding
from tillworks.operators.sieve import split_join_candidates
from tillworks.operators.tables import union_all
from tillworks.plans.silver import SilverTables, clean_feeds, build_duplicate_id_filters
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

SALES_FACTS = "fact_sales"
DATE_DIMENSION = "dim_date"
# Table name and key column of each dimension with generated surrogate keys.
DIMENSIONS = {
    CUSTOMERS: ("dim_customer", "customer_key"),
    PRODUCTS: ("dim_product", "product_key"),
}
UNKNOWN_DATE_KEY = 0


def load_dimension(warehouse: Warehouse, feed: Feed, records: DataFrame) -> DataFrame:
    """Upsert a feed's clean records into a dimension (SCD Type 1) and return their ids and surrogate keys.

    Existing ids keep their keys and get the new attributes. Ids missing from the source are retained, so
    keys are never reused. New ids get sequential keys after the current maximum, in id order. Keys are
    assigned from the ids alone, so the attributes are shuffled only once.
    """
    table, surrogate_key = DIMENSIONS[feed]
    columns = [surrogate_key, *records.columns]
    empty_dim = records.withColumn(surrogate_key, lit(0).cast("bigint")).limit(0)
    existing_dim = warehouse.read(table) if warehouse.holds(table) else empty_dim
    max_key = existing_dim.agg(F.max(surrogate_key)).first()[0] or 0

    source_ids = records.select(feed.key, lit(True).alias("delivered"))
    joined = materialize(
        source_ids.join(existing_dim.select(feed.key, surrogate_key), feed.key, "full")
    )
    existing_keys = joined.filter(col("delivered") & isnotnull(surrogate_key)).select(
        feed.key, surrogate_key
    )
    new_ids = with_preceding(
        joined.filter(isnull(surrogate_key)).select(feed.key),
        [],
        [feed.key],
        sums={surrogate_key: lit(1)},
    )
    key_mapping = materialize(
        existing_keys.unionByName(
            new_ids.withColumn(surrogate_key, col(surrogate_key) + max_key + 1)
        )
    )

    dim_parts = [lookup(records, key_mapping, feed.key)]
    if existing_dim is not empty_dim:
        missing_ids = joined.filter("delivered IS NULL").select(feed.key)
        dim_parts.append(
            semi_join_parent(
                split_join_candidates(existing_dim, missing_ids, [feed.key]).suspects,
                missing_ids,
                feed.key,
            )
        )
    warehouse.replace(table, union_all(dim_parts).select(*columns))
    return key_mapping


def load_star_schema(warehouse: Warehouse, silver: SilverTables) -> None:
    """Upsert the dimensions from the silver tables, then overwrite the fact table. The load is idempotent."""
    load_tasks = [
        partial(load_dimension, warehouse, feed, silver.of(feed)) for feed in DIMENSIONS
    ]
    customer_keys, product_keys = run_concurrently(warehouse.spark, load_tasks)

    day = col("order_date")
    date_key = coalesce(
        year(day) * 10_000 + month(day) * 100 + F.day(day), lit(UNKNOWN_DATE_KEY)
    ).alias("date_key")
    keyed_orders = lookup(
        silver.for_join(ORDERS, CUSTOMERS), customer_keys, CUSTOMERS.key
    )
    orders = materialize(keyed_orders.select(ORDERS.key, "customer_key", day, date_key))

    # Retain existing dates so the old facts' date keys stay valid until the fact table is overwritten.
    days = [
        orders.select(day),
        warehouse.spark.sql("SELECT CAST(NULL AS date) AS order_date"),
    ]
    days += (
        [warehouse.read(DATE_DIMENSION).select(day)]
        if warehouse.holds(DATE_DIMENSION)
        else []
    )
    date_attributes = {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "weekday": dayname(day),
    }
    warehouse.replace(
        DATE_DIMENSION,
        union_all(days).distinct().select(date_key, day).withColumns(date_attributes),
    )

    items = silver.for_join(ITEMS, ORDERS, PRODUCTS)
    items = lookup_with_hot_key_broadcast(
        items, product_keys, PRODUCTS.key, silver.links(ITEMS)
    )
    revenue = (col("quantity") * col("unit_price")).alias("line_revenue")
    facts = lookup(items, orders, ORDERS.key).select(
        ITEMS.key,
        ORDERS.key,
        "customer_key",
        "product_key",
        "date_key",
        "quantity",
        revenue,
    )
    warehouse.replace(SALES_FACTS, facts)


def sales_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the star schema, reload it with updates applied, and return the facts with country and category."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    raw = dataset.feeds()
    updates = {feed: dataset.updates(feed) for feed in FEEDS}
    duplicate_filters = build_duplicate_id_filters(raw)
    load_star_schema(warehouse, clean_feeds(raw, duplicate_filters))
    load_star_schema(
        warehouse,
        build_updated_silver(
            raw, updates, get_updated_records(raw, updates, duplicate_filters)
        ),
    )

    facts = warehouse.read(SALES_FACTS)
    key_columns = facts.drop("quantity", "line_revenue").columns
    for (table, surrogate_key), attribute in zip(
        DIMENSIONS.values(), ("country", "category")
    ):
        facts = lookup_label(facts, warehouse.read(table), surrogate_key, attribute)
    return facts.select(*key_columns, "country", "category", "quantity", "line_revenue")
