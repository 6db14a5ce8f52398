"""Apply updates to the stored gold summaries and report what changed.

One update can affect many rows: a corrected product changes every order that references it, and a
corrected item may move between orders. The feeds are not partitioned by day or customer, so tracing
these effects takes more shuffles than re-aggregating the feeds. Both jobs therefore recompute the
summary in one pass, diff it against the stored version and write only the changes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.changes.upsert import get_updated_records, build_updated_silver
from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, Feed, FeedTables
from tillworks.operators.diff import compare_versions, filter_changed
from tillworks.operators.joins import anti_join_parent
from tillworks.operators.sieve import DuplicateFilterProvider
from tillworks.operators.tables import with_audit_timestamp, count_non_nulls
from tillworks.plans.bronze import read_bronze_tables
from tillworks.plans.gold import (
    CUSTOMER_SALES,
    DAILY_SALES,
    DAILY_SALES_MONTH,
    GOLD_TIMESTAMP_COLUMN,
    GOLD_TABLES,
    summarize,
    with_partition_month,
    write_gold,
)
from tillworks.plans.refresh import refresh
from tillworks.plans.silver import SilverTables, clean_feeds, build_duplicate_id_filters
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.warehouse import (
    Warehouse,
    build_partition_filter,
    get_partition_values,
)

# Feeds whose updates restate the daily summary. Customers and products use the original snapshot.
RESTATED_FEEDS = (ORDERS, ITEMS)


def restate_daily_sales(warehouse: Warehouse, silver: SilverTables) -> DataFrame:
    """Restate the stored daily summary from the given silver tables and return the days that changed.

    Only the affected month partitions are overwritten. Days with no remaining sales are deleted.
    """
    changes = diff_summary(warehouse, DAILY_SALES, silver, "order_date")
    existing = warehouse.read(DAILY_SALES)
    upserts = (
        _prepare_merge_source(changes)
        .filter("NOT is_deleted")
        .select(*existing.columns)
    )
    restated = with_partition_month(
        anti_join_parent(existing, changes, "order_date").unionByName(upserts)
    )
    affected_months = get_partition_values(
        with_partition_month(changes), DAILY_SALES_MONTH
    )
    partition_rows = restated.filter(
        build_partition_filter(DAILY_SALES_MONTH, affected_months)
    )
    warehouse.replace_partitions(
        DAILY_SALES, partition_rows, DAILY_SALES_MONTH, affected_months
    )
    return changes


def daily_sales_restatement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate daily sales for late and corrected orders and items, and return every day with its change type."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    raw = dataset.feeds()
    updates = {feed: dataset.updates(feed) for feed in RESTATED_FEEDS}
    duplicate_filters = build_duplicate_id_filters(raw)
    _create_summary_if_missing(warehouse, DAILY_SALES, raw, duplicate_filters)
    changes = restate_daily_sales(
        warehouse,
        build_updated_silver(
            raw, updates, get_updated_records(raw, updates, duplicate_filters)
        ),
    )
    unchanged = anti_join_parent(
        warehouse.read(DAILY_SALES).drop(GOLD_TIMESTAMP_COLUMN), changes, "order_date"
    )
    return unchanged.withColumn("change_type", lit("unchanged")).unionByName(changes)


def merge_customer_sales(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge inserts, updates and deletes into the customer summary. Rerunning leaves the metrics unchanged."""
    warehouse.merge(CUSTOMER_SALES, _prepare_merge_source(changes), [CUSTOMERS.key])


def customer_sales_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all feed updates into the stored customer summary and return the changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    raw = dataset.feeds()
    updates = {feed: dataset.updates(feed) for feed in FEEDS}
    duplicate_filters = build_duplicate_id_filters(raw)
    _create_summary_if_missing(warehouse, CUSTOMER_SALES, raw, duplicate_filters)
    silver = build_updated_silver(
        raw, updates, get_updated_records(raw, updates, duplicate_filters)
    )
    changes = diff_summary(warehouse, CUSTOMER_SALES, silver, CUSTOMERS.key)
    merge_customer_sales(warehouse, changes)
    return changes


def diff_summary(
    warehouse: Warehouse, table: str, silver: SilverTables, key: str
) -> DataFrame:
    """Recompute a stored summary from `silver` and return the new values and `change_type` of rows that differ."""
    comparison = compare_versions(warehouse.read(table), summarize(table, silver), key)
    return materialize(filter_changed(comparison).select(key, "change_type", "new.*"))


def update_summaries(warehouse: Warehouse, updates: Mapping[Feed, DataFrame]) -> None:
    """Update the daily and customer summaries between refreshes, given all updates since the last refresh."""
    raw = FeedTables(
        lambda feed: read_bronze_tables(warehouse).of(feed).select(*feed.columns)
    )
    current_records = get_updated_records(raw, updates)

    def update_daily_sales() -> None:
        restate_daily_sales(
            warehouse,
            build_updated_silver(
                raw, {feed: updates[feed] for feed in RESTATED_FEEDS}, current_records
            ),
        )

    def update_customer_sales() -> None:
        silver = build_updated_silver(raw, updates, current_records)
        merge_customer_sales(
            warehouse, diff_summary(warehouse, CUSTOMER_SALES, silver, CUSTOMERS.key)
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, [update_daily_sales, update_customer_sales])


def run_maintenance_cycle(
    warehouse: Warehouse, landing_dir: str, updates: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Refresh, update and refresh again. Return the non-null count of each gold column at each `stage`."""

    def profile_gold_tables(stage: int) -> DataFrame:
        non_null_counts = count_non_nulls(
            {table: warehouse.read(table) for table in GOLD_TABLES}
        )
        return materialize(non_null_counts.select(lit(stage).alias("stage"), "*"))

    refresh(warehouse, landing_dir)
    after_refresh = profile_gold_tables(1)
    update_summaries(warehouse, updates)
    after_update = profile_gold_tables(2)
    refresh(warehouse, landing_dir)
    return after_refresh.union(after_update).union(profile_gold_tables(3))


def _create_summary_if_missing(
    warehouse: Warehouse,
    table: str,
    raw: FeedTables,
    duplicate_filters: Mapping[Feed, DuplicateFilterProvider],
) -> None:
    if not warehouse.holds(table):
        write_gold(
            warehouse, table, summarize(table, clean_feeds(raw, duplicate_filters))
        )


def _prepare_merge_source(changes: DataFrame) -> DataFrame:
    return with_audit_timestamp(changes, GOLD_TIMESTAMP_COLUMN).withColumn(
        "is_deleted", col("change_type") == "removed"
    )
