"""Distinct order counts over event-time windows.

Both jobs run in update mode: a window's count is written whenever it increases, so the latest windows
are always available. The watermark is only used to evict state for windows that can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, pmod, window

from tillworks.changes.lateness import is_late
from tillworks.feeds import ORDERS, PRODUCTS
from tillworks.functions.dates import utc_date
from tillworks.operators.dedupe import drop_null_keys, top_n_per_key
from tillworks.operators.joins import semi_join_parent
from tillworks.operators.tables import union_all
from tillworks.plans.rules import clean_value, has_quantity
from tillworks.plans.silver import read_silver
from tillworks.sources.warehouse import build_partition_filter, get_partition_values
from tillworks.streaming.inputs import on_time, with_safe_watermark
from tillworks.streaming.runner import StreamRunner, await_queries

HOURLY_STATUS_COUNTS = "hourly_status_counts"
LATE_ORDER_UPDATES = "late_order_updates"
TRENDING_PRODUCTS = "trending_products"


def count_orders_per_window(
    df: DataFrame, group_col: str, length: str, every: str, num_salts: int = 256
) -> DataFrame:
    """Count distinct orders in on-time rows per `group_col` and window.

    The result holds the exact count as `total_orders`, with the window's `start` and UTC `day`.

    Streaming deduplication has no map-side step before its shuffle, so the first pass is salted with
    `num_salts` values. Only then are rows expanded into sliding windows, whose `length` must be a
    multiple of the slide duration `every`.
    """
    salt = pmod(F.hash("update_id"), lit(num_salts)).alias("lane")
    return (
        with_safe_watermark(df)
        .select(window("changed_at", every), group_col, "order_id", salt)
        .dropDuplicates()
        .select(window("window", length, every), group_col, "order_id")
        .dropDuplicates()
        .groupBy("window", group_col)
        .agg(F.count("*").alias("total_orders"))
        .select(
            "window.start",
            group_col,
            "total_orders",
            utc_date("window.start").alias("day"),
        )
    )


def count_statuses_hourly(runner: StreamRunner, order_updates: DataFrame) -> None:
    """Upsert hourly distinct order counts by status and append late updates to a separate table."""
    warehouse = runner.warehouse
    warehouse.declare(
        HOURLY_STATUS_COUNTS,
        "hour_start timestamp, status string, total_orders bigint, day date",
        "day",
    )

    def upsert_counts(counts: DataFrame, _: int) -> None:
        changes = counts.withColumnRenamed("start", "hour_start").withColumn(
            "is_deleted", lit(False)
        )
        warehouse.merge(
            HOURLY_STATUS_COUNTS, changes, ["day", "hour_start", "status"], "day"
        )

    status_updates = drop_null_keys(
        order_updates.filter("NOT is_deleted"), [ORDERS.key]
    )
    on_time_updates = on_time(status_updates).withColumn(
        "status", clean_value(ORDERS, "status")
    )
    counts = count_orders_per_window(
        on_time_updates, "status", length="1 hour", every="1 hour"
    )
    await_queries(
        runner.for_each_update(counts, HOURLY_STATUS_COUNTS, upsert_counts),
        runner.append_to_table(status_updates.filter(is_late()), LATE_ORDER_UPDATES),
    )


def rank_trending_products(
    runner: StreamRunner, item_updates: DataFrame, count: int = 10
) -> None:
    """Write the top `count` silver-layer products by order count for 24-hour windows sliding every 6 hours.

    Counts never decrease, so a window can be reranked from just its previous top N and the updated counts.
    """
    warehouse = runner.warehouse
    schema = "period_start timestamp, trend_rank int, product_id string, total_orders bigint, day date"
    warehouse.declare(TRENDING_PRODUCTS, schema, "day")

    def update_rankings(counts: DataFrame, _: int) -> None:
        affected_days = get_partition_values(counts, "day")
        previous_rankings = warehouse.read(TRENDING_PRODUCTS).filter(
            build_partition_filter("day", affected_days)
        )
        updated_counts = semi_join_parent(
            counts, read_silver(warehouse, PRODUCTS), PRODUCTS.key
        )
        candidates = (
            union_all(
                [
                    previous_rankings,
                    updated_counts.withColumnRenamed("start", "period_start"),
                ]
            )
            .groupBy("day", "period_start", "product_id")
            .agg(F.max("total_orders").alias("total_orders"))
        )
        sort_order = [desc("total_orders"), asc("product_id")]
        rankings = top_n_per_key(
            candidates, ["period_start"], sort_order, count, "trend_rank"
        )
        warehouse.replace_partitions(
            TRENDING_PRODUCTS,
            rankings.select(*previous_rankings.columns),
            "day",
            affected_days,
        )

    valid_items = on_time(item_updates).filter(~col("is_deleted") & has_quantity())
    counts = count_orders_per_window(
        valid_items, "product_id", length="24 hours", every="6 hours"
    )
    await_queries(runner.for_each_update(counts, TRENDING_PRODUCTS, update_rankings))
