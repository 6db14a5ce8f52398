"""Streaming jobs that track orders from out-of-order change events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillworks.changes.lateness import ALLOWED_DELAY
from tillworks.changes.upsert import update_version
from tillworks.feeds import ORDERS
from tillworks.functions.dates import to_micros, period_number, utc_date
from tillworks.operators.dedupe import drop_null_keys
from tillworks.operators.joins import anti_join_parent
from tillworks.operators.tables import union_all
from tillworks.plans.rules import clean_value, standardize
from tillworks.sources.scratch import staged
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.inputs import on_time, with_safe_watermark
from tillworks.streaming.runner import (
    FINAL_BATCH_ID,
    BatchTable,
    StreamRunner,
    await_queries,
)

ORDER_STATE = "current_orders"
ITEM_PLACEMENTS = "item_placements"
PENDING_ORDERS = "waiting_orders"
ALERT_CLOCK = "unshipped_alert_clock"
UNSHIPPED_ALERTS = "unshipped_alerts"

MATCH_WINDOW = timedelta(hours=1)
SHIPPING_SLA = timedelta(hours=48)
SETTLED_STATUSES = ("shipped", "delivered", "returned", "cancelled")

_MATCH_SCHEMA = (
    "item_update_id bigint, order_update_id bigint, order_id string, customer_id string"
)
_ALERT_SCHEMA = "order_id string, placed_at timestamp, due_at timestamp"


def maintain_order_state(runner: StreamRunner, order_updates: DataFrame) -> None:
    """Upsert one standardized row per order from its latest version, with no lateness cutoff.

    Deleted orders stay in the state store as tombstones, so a stale update cannot restore them.
    """
    warehouse = runner.warehouse
    latest_update = F.max(
        struct(update_version().alias("version"), *ORDERS.attributes, "is_deleted")
    )
    latest_per_order = _aggregate_per_order(
        order_updates, latest_update.alias("winner"), count("*").alias("updates_seen")
    )
    order_states = latest_per_order.select(
        ORDERS.key, "winner.*", "winner.version.changed_at", "updates_seen", "days_seen"
    )
    order_states = _assign_first_seen_partition(
        standardize(order_states.drop("version"), ORDERS)
    )
    warehouse.declare(
        ORDER_STATE,
        order_states.drop("is_deleted").schema.toNullable().toDDL(),
        "first_seen",
    )

    def merge_batch(changes: DataFrame, _: int) -> None:
        warehouse.merge(ORDER_STATE, changes, ["first_seen", ORDERS.key], "first_seen")

    await_queries(runner.for_each_update(order_states, ORDER_STATE, merge_batch))


def match_items_to_placements(
    runner: StreamRunner, order_updates: DataFrame, item_updates: DataFrame
) -> None:
    """Left join each item upsert to its order's placements within one hour and write the result.

    An item is emitted as unmatched once no placement can still arrive on time. The join key includes a
    time bucket and a salt (one of `runner.lanes` values) to mitigate skew, spreading a large order
    across multiple state store keys and tasks.
    """
    bucket_duration = 2 * MATCH_WINDOW
    num_salts = runner.lanes
    items = _select_item_upserts(
        with_safe_watermark(on_time(item_updates))
    ).withColumns(
        {
            "slot": period_number("changed_at", bucket_duration),
            "lane": pmod(F.hash("item_update_id"), lit(num_salts)),
        }
    )
    first_bucket = period_number(
        _add_elapsed_time("changed_at", -MATCH_WINDOW), bucket_duration
    )
    placements = (
        with_safe_watermark(on_time(order_updates))
        .filter(_is_order_placement())
        .selectExpr(
            "update_id AS order_update_id", "order_id", "customer_id", "changed_at"
        )
        .withColumn("slot", explode(array(first_bucket, first_bucket + 1)))
        .withColumn("lane", explode(lit(list(range(num_salts)))))
    )
    tolerance = f"INTERVAL {MATCH_WINDOW.total_seconds():.0f} SECONDS"
    join_condition = expr(
        "item.order_id = placement.order_id AND item.slot = placement.slot AND item.lane = placement.lane "
        f"AND placement.changed_at >= item.changed_at - {tolerance} AND placement.changed_at <= item.changed_at + {tolerance}"
    )
    matches = (
        items.alias("item")
        .join(placements.alias("placement"), join_condition, "left")
        .select("item_update_id", "order_update_id", "item.order_id", "customer_id")
    )
    table = BatchTable(runner.warehouse, ITEM_PLACEMENTS, _MATCH_SCHEMA)
    await_queries(runner.for_each_batch(matches, ITEM_PLACEMENTS, table.write))


def close_item_matching(warehouse: Warehouse, item_updates: DataFrame) -> None:
    """Write all ingested items that are still pending as unmatched, once the feeds have permanently ended."""
    table = BatchTable(warehouse, ITEM_PLACEMENTS, _MATCH_SCHEMA)
    emitted_items = table.before(FINAL_BATCH_ID)
    pending_items = anti_join_parent(
        _select_item_upserts(on_time(item_updates)), emitted_items, "item_update_id"
    )
    table.write(pending_items.to(emitted_items.schema), FINAL_BATCH_ID)


def alert_unshipped_orders(runner: StreamRunner, order_updates: DataFrame) -> None:
    """Write one alert for each order not settled within 48 hours of placement.

    Alerts are never retracted, so each is deferred until a settlement can no longer arrive on time.
    Pending orders are tracked in a separate table, and only those are checked as the watermark advances.
    An order is removed from that table when it is settled, or in the first batch after its alert.
    """
    warehouse = runner.warehouse
    warehouse.declare(PENDING_ORDERS, f"{_ALERT_SCHEMA}, first_seen date", "first_seen")
    clock_table, _ = _get_alert_tables(warehouse)

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        due_at = _add_elapsed_time("placed_at", SHIPPING_SLA)
        needs_no_alert = coalesce(col("settled_at") <= due_at, isnull("placed_at"))
        changes = _assign_first_seen_partition(
            orders.withColumns({"due_at": due_at, "is_deleted": needs_no_alert})
        )
        was_due = _is_due(clock_table.before(batch_id), _completeness_watermark())
        alerted_orders = (
            warehouse.read(PENDING_ORDERS)
            .filter(was_due)
            .withColumn("is_deleted", lit(True))
        )
        deletes = anti_join_parent(alerted_orders, changes, ORDERS.key)
        with staged(warehouse.spark, union_all([changes, deletes])) as staged_changes:
            warehouse.merge(
                PENDING_ORDERS, staged_changes, ["first_seen", ORDERS.key], "first_seen"
            )
        clock_table.write(orders.agg(*_max_timestamp_exprs()), batch_id)
        _emit_alerts(warehouse, _completeness_watermark(), batch_id)

    is_settled = col("is_deleted") | clean_value(ORDERS, "status").isin(
        *SETTLED_STATUSES
    )
    milestones = _aggregate_per_order(
        on_time(order_updates),
        F.min(when(_is_order_placement(), col("changed_at"))).alias("placed_at"),
        F.min(when(is_settled, col("changed_at"))).alias("settled_at"),
        *_max_timestamp_exprs(),
    )
    await_queries(runner.for_each_update(milestones, UNSHIPPED_ALERTS, process_batch))


def close_unshipped_alerts(warehouse: Warehouse) -> None:
    """Flush due alerts that were deferred for delayed settlements, once the feed has permanently ended."""
    _emit_alerts(warehouse, col("changed_at"), FINAL_BATCH_ID)


def _aggregate_per_order(order_updates: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute running aggregates per order and collect its updates' UTC arrival dates in `days_seen`."""
    days_seen = collect_set(utc_date("received_at")).alias("days_seen")
    return (
        drop_null_keys(order_updates, [ORDERS.key])
        .groupBy(ORDERS.key)
        .agg(*agg_exprs, days_seen)
    )


def _assign_first_seen_partition(changes: DataFrame) -> DataFrame:
    """Set `first_seen` to each order's earliest arrival date and emit deletes for its other arrival dates.

    The order cannot exist in any other `first_seen` partition, so a merge needs no scan to locate it.
    """
    exploded = changes.withColumn("first_seen", explode("days_seen"))
    is_stale_partition = col("first_seen") != array_min("days_seen")
    return exploded.withColumn(
        "is_deleted", col("is_deleted") | is_stale_partition
    ).drop("days_seen")


def _get_alert_tables(warehouse: Warehouse) -> tuple[BatchTable, BatchTable]:
    """Return the clock table (maximum timestamps per batch) and the alerts table."""
    clock_table = BatchTable(
        warehouse, ALERT_CLOCK, "changed_at timestamp, received_at timestamp"
    )
    return clock_table, BatchTable(warehouse, UNSHIPPED_ALERTS, _ALERT_SCHEMA)


def _emit_alerts(warehouse: Warehouse, watermark: Column, batch_id: int) -> None:
    """Write alerts for pending orders that became due in this batch.

    Earlier batches handled everything due by the previous watermark, so past alerts need not be read.
    """
    clock_table, alerts_table = _get_alert_tables(warehouse)
    is_newly_due = _is_due(warehouse.read(ALERT_CLOCK), watermark) & ~_is_due(
        clock_table.before(batch_id), _completeness_watermark()
    )
    alerts_table.write(
        warehouse.read(PENDING_ORDERS).filter(is_newly_due).drop("first_seen"), batch_id
    )


def _is_due(batch_timestamps: DataFrame, watermark: Column) -> Column:
    return (
        col("due_at")
        <= batch_timestamps.agg(*_max_timestamp_exprs()).select(watermark).scalar()
    ).eqNullSafe(True)


def _completeness_watermark() -> Column:
    """Return the event time up to which on-time changes are complete, given the maximum timestamps."""
    return least(
        "changed_at",
        _add_elapsed_time("received_at", -ALLOWED_DELAY - timedelta(microseconds=1)),
    )


def _max_timestamp_exprs() -> list[Column]:
    return [
        F.max(col_name).alias(col_name) for col_name in ("changed_at", "received_at")
    ]


def _select_item_upserts(item_updates: DataFrame) -> DataFrame:
    return item_updates.filter("NOT is_deleted").selectExpr(
        "update_id AS item_update_id", "order_id", "changed_at"
    )


def _is_order_placement() -> Column:
    return ~col("is_deleted") & (clean_value(ORDERS, "status") == "pending")


def _add_elapsed_time(timestamp_col: str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. A day interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp_col) + to_micros(duration))
