"""Apply change data capture (CDC) updates to a raw feed.

Each update is a full record. For each id, the latest `changed_at` takes precedence (nulls count as earliest),
with ties broken by latest arrival. That update replaces or deletes all raw rows with the same id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct

from tillworks.feeds import ORDERS, Feed, FeedTables
from tillworks.functions.dates import truncate_to_month
from tillworks.operators.dedupe import (
    dedupe_by_key,
    drop_null_keys,
    deduplicate_with_bloom_filter,
    dedupe_order,
)
from tillworks.operators.joins import semi_join_parent, anti_join_parent
from tillworks.operators.sieve import (
    DuplicateFilterProvider,
    merge_duplicates,
    sieve_of,
    split_join_candidates,
)
from tillworks.operators.tables import union_all
from tillworks.plans.rules import clean_value
from tillworks.plans.silver import SilverTables, ComputedSilverTables
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import staged
from tillworks.sources.warehouse import Warehouse

MERGED_ORDERS = "merged_orders"
APPLIED_ORDER_UPDATES = "applied_order_updates"

_VERSION_COLUMNS = ["changed_at", "update_id"]


def update_version() -> Column:
    """Return a sortable version struct that is greater for newer updates."""
    return struct(*_VERSION_COLUMNS)


def get_latest_updates(updates: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest update for each non-null id, including deletes."""
    return dedupe_by_key(
        drop_null_keys(updates, [feed.key]),
        [feed.key],
        [desc_nulls_last(name) for name in _VERSION_COLUMNS],
    )


def apply_updates(raw: DataFrame, updates: DataFrame, feed: Feed) -> DataFrame:
    """Apply updates to produce the feed's next snapshot. Rows without updates are kept, including duplicates."""
    updated_ids = updates.select(feed.key).distinct()
    non_candidates, candidates = split_join_candidates(
        raw.select(*feed.columns), updated_ids, [feed.key]
    )
    unchanged = non_candidates.unionByName(
        anti_join_parent(candidates, updated_ids, feed.key, salted=True)
    )
    return unchanged.unionByName(
        get_latest_updates(updates, feed).filter("NOT is_deleted").select(*feed.columns)
    )


def build_next_snapshot(
    raw: FeedTables, updates: Mapping[Feed, DataFrame]
) -> FeedTables:
    """Return the feeds with the given updates applied. Feeds without updates are unchanged."""

    def build_snapshot(feed: Feed) -> DataFrame:
        return (
            apply_updates(raw.of(feed), updates[feed], feed)
            if feed in updates
            else raw.of(feed)
        )

    return FeedTables(build_snapshot)


def get_current_records(
    raw: DataFrame,
    updates: DataFrame,
    feed: Feed,
    duplicate_filters: DuplicateFilterProvider | None = None,
) -> DataFrame:
    """Return the current record for each id, applying updates and deduplicating with a single ranking.

    Pass the raw feed's `duplicate_filters` to avoid rescanning it for duplicates: only updated ids can gain a version.
    """
    # Raw rows have a null version, so they sort after all updates and fall back to the deduplication order.
    sort_order = [
        *map(desc_nulls_last, _VERSION_COLUMNS),
        *dedupe_order(feed.attributes),
    ]
    versions = drop_null_keys(union_all([raw, updates]), [feed.key])
    candidate_filters = duplicate_filters and (
        lambda: [*duplicate_filters(), sieve_of(updates, [feed.key])]
    )
    deduplicated = merge_duplicates(
        versions,
        [feed.key],
        partial(dedupe_by_key, keys=[feed.key], order_by=sort_order),
        candidate_filters,
    )
    return deduplicated.filter("is_deleted IS NOT TRUE").select(*feed.columns)


def get_updated_records(
    raw: FeedTables,
    updates: Mapping[Feed, DataFrame],
    duplicate_filters: Mapping[Feed, DuplicateFilterProvider] | None = None,
) -> FeedTables:
    """Lazily apply `get_current_records` to each feed that has updates."""
    return FeedTables(
        lambda feed: get_current_records(
            raw.of(feed), updates[feed], feed, (duplicate_filters or {}).get(feed)
        )
    )


def build_updated_silver(
    raw: FeedTables,
    updates: Mapping[Feed, DataFrame],
    current_records: FeedTables | None = None,
) -> SilverTables:
    """Build the silver tables that a refresh from `build_next_snapshot` would produce.

    Calls that apply the same updates to a feed can share the result of `get_updated_records` as `current_records`.
    """
    current_records = current_records or get_updated_records(raw, updates)

    def get_deduplicated_records(feed: Feed) -> DataFrame:
        return (
            current_records.of(feed)
            if feed in updates
            else deduplicate_with_bloom_filter(raw.of(feed), feed.key)
        )

    def get_all_versions(feed: Feed) -> DataFrame:
        return (
            union_all([raw.of(feed), updates[feed]])
            if feed in updates
            else raw.of(feed)
        )

    return ComputedSilverTables(
        FeedTables(get_deduplicated_records), delivered=FeedTables(get_all_versions)
    )


def initialize_merged_orders(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Reset the merged orders table to a full snapshot and clear the log of applied updates.

    The table is partitioned by month: most updates affect recent orders, so older partitions rarely need rewriting.
    """
    snapshot = raw_orders.select(
        *ORDERS.columns, lit(None).cast("bigint").alias("update_id")
    )
    empty_log = snapshot.select(
        ORDERS.key, lit(None).cast("timestamp").alias("changed_at"), "update_id"
    ).limit(0)
    warehouse.replace(APPLIED_ORDER_UPDATES, empty_log)
    warehouse.replace(
        MERGED_ORDERS, _with_order_month(snapshot), partition_by="order_month"
    )


def merge_order_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge one batch of order updates. Batches may arrive out of order or more than once.

    A log records the version of every applied update, including deletes, so a stale update cannot overwrite
    a newer one or restore a deleted order. The log is written last, so a failed merge is safe to retry.
    """
    latest_updates = get_latest_updates(batch, ORDERS)
    applied_versions = (
        semi_join_parent(
            warehouse.read(APPLIED_ORDER_UPDATES),
            batch.select(ORDERS.key).distinct(),
            ORDERS.key,
        )
        .groupBy(ORDERS.key)
        .agg(F.max(update_version()).alias("applied"))
    )
    newer_updates = latest_updates.join(applied_versions, ORDERS.key, "left").filter(
        isnull("applied") | (update_version() > col("applied"))
    )
    with staged(
        warehouse.spark, _with_order_month(newer_updates.drop("applied"))
    ) as changes:
        warehouse.merge(
            MERGED_ORDERS,
            changes,
            [ORDERS.key],
            partition_by="order_month",
            salted=True,
        )
        warehouse.append(
            APPLIED_ORDER_UPDATES, changes.select(ORDERS.key, *_VERSION_COLUMNS)
        )


def read_merged_orders(warehouse: Warehouse) -> DataFrame:
    """Read the merged raw orders, each with the `update_id` that last wrote it, if any."""
    return warehouse.read(MERGED_ORDERS).drop("order_month")


def merge_order_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge a data directory's order updates into the stored raw orders as a single batch."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    if not warehouse.holds(MERGED_ORDERS):
        initialize_merged_orders(warehouse, dataset.feed(ORDERS))
    merge_order_batch(warehouse, dataset.updates(ORDERS))
    return read_merged_orders(warehouse)


def _with_order_month(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.withColumn(
        "order_month", truncate_to_month(clean_value(ORDERS, "order_date"))
    )
