"""Tests for the tables written by incremental update jobs. All names and contact details are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    hours_after_snapshot,
    make_customer,
    list_data_files,
    make_item,
    local_path,
    make_order,
    make_product,
    rows,
    update,
)
from tillworks.audits.losses import row_loss_ledger
from tillworks.changes.erasure import customer_erasure
from tillworks.changes.history import customer_history, item_price_as_of
from tillworks.changes.repairs import RELEASED_TABLE, catalog_changes, quarantine_replay
from tillworks.changes.star import sales_star_schema
from tillworks.changes.summaries import (
    customer_sales_merge,
    daily_sales_restatement,
    merge_customer_sales,
)
from tillworks.changes.upsert import merge_order_updates
from tillworks.matching.customers import customer_fuzzy_match
from tillworks.plans import gold
from tillworks.plans.silver import QUARANTINE, silver_quarantine

INPUT_TABLES = {
    "raw_customers": [make_customer("C1"), make_customer("C2"), make_customer("C3")],
    "raw_products": [make_product("P1"), make_product("unpriced", price="N/A")],
    "raw_orders": [
        make_order("O1", "C1", "2025-01-05"),
        make_order("O2", "C2", "2025-02-05"),
        make_order("O3", "C3", "2025-03-05"),
    ],
    "raw_order_items": [
        make_item("I1", "O1"),
        make_item("I2", "O2"),
        make_item("I3", "O3"),
        make_item("I4", "O1", "unpriced"),
    ],
}


@pytest.mark.parametrize("arrivals", [(0, 1, 0), (1, 0, 1)])
def test_stale_updates_do_not_overwrite_newer_or_restore_deleted_rows(
    spark, warehouse, shop, arrivals
):
    raw_orders = [
        make_order("O1"),
        make_order("O1"),
        make_order("O2"),
        make_order("kept"),
        make_order("kept"),
        make_order(None),
    ]
    older = [
        update(make_order("O1", status="stale"), 1),
        update(make_order("O2"), None),
        update(make_order(None), 1),
    ]
    newer = [
        update(make_order("O1", status=None), 2),
        update(make_order("O2"), 2, deleted=True),
        update(make_order("new"), None),
    ]
    batch_dirs = [
        shop(raw_orders=raw_orders, order_updates=updates) for updates in (older, newer)
    ]
    for batch_index in arrivals:
        merged = merge_order_updates(spark, batch_dirs[batch_index], warehouse)
    assert_same_rows(
        rows(merged, "order_id", "status"),
        [
            ("O1", None),
            ("new", "pending"),
            ("kept", "pending"),
            ("kept", "pending"),
            (None, "pending"),
        ],
    )


def test_restatement_rewrites_only_changed_month_partitions(spark, warehouse, shop):
    gold.gold_daily_sales(spark, shop(**INPUT_TABLES), warehouse)
    files_before = list_data_files(warehouse, gold.DAILY_SALES)
    dtypes_before = warehouse.read(gold.DAILY_SALES).dtypes
    assert set(
        rows(
            daily_sales_restatement(spark, shop(**INPUT_TABLES), warehouse),
            "change_type",
        )
    ) == {("unchanged",)}

    updated_dir = shop(
        **INPUT_TABLES, order_updates=[update(make_order("O2", "C2", "5.3.2025"))]
    )
    assert_same_rows(
        rows(
            daily_sales_restatement(spark, updated_dir, warehouse),
            "order_date",
            "total_orders",
            "change_type",
        ),
        [
            (date(2025, 1, 5), 1, "unchanged"),
            (date(2025, 2, 5), None, "removed"),
            (date(2025, 3, 5), 2, "changed"),
        ],
    )
    assert {
        path.parent.name
        for path in files_before & list_data_files(warehouse, gold.DAILY_SALES)
    } == {"_month=2025-01-01"}
    assert warehouse.read(gold.DAILY_SALES).count() == 2
    assert (
        warehouse.read(gold.DAILY_SALES).dtypes == dtypes_before
        and len(dtypes_before) == 5
    )


def test_product_correction_updates_past_totals_and_merge_is_idempotent(
    spark, warehouse, shop
):
    data_dir = shop(
        **INPUT_TABLES,
        product_updates=[update(make_product("unpriced"))],
        customer_updates=[update(make_customer("C2"), deleted=True)],
    )
    changes = customer_sales_merge(spark, data_dir, warehouse)
    assert dict(rows(changes, "customer_id", "change_type")) == {
        "C1": "changed",
        "C2": "removed",
    }
    for _ in range(2):
        stored = rows(warehouse.read(gold.CUSTOMER_SALES), "customer_id", "total_spent")
        assert_same_rows(stored, [("C1", 20.0), ("C3", 10.0)])
        merge_customer_sales(warehouse, changes)


def test_late_arriving_customer_releases_quarantined_orders_and_items_once(
    spark, warehouse, shop
):
    data_dir = shop(
        raw_orders=[
            make_order("O1", "late"),
            make_order("O1", "late"),
            make_order("O2", None),
        ],
        raw_order_items=[make_item("I1", "O1", None)],
        customer_updates=[update(make_customer("late"))],
    )
    for rebuild_quarantine in (False, False, True, False):
        if rebuild_quarantine:
            silver_quarantine(spark, data_dir, warehouse)
        actual = rows(
            quarantine_replay(spark, data_dir, warehouse), "record_id", "resolved"
        )
        assert_same_rows(
            actual, [("O1", True), ("O1", True), ("I1", True), ("O2", False)]
        )
        assert_same_rows(
            rows(warehouse.read(RELEASED_TABLE), "record_id"),
            [("O1",), ("O1",), ("I1",)],
        )
        assert rows(warehouse.read(QUARANTINE), "record_id") == [("O2",)]

    other_data_dir = shop(raw_orders=[make_order("O3", "unknown")])
    silver_quarantine(spark, other_data_dir, warehouse)
    assert rows(
        quarantine_replay(spark, other_data_dir, warehouse), "record_id", "resolved"
    ) == [("O3", False)]


def test_dimension_keys_are_stable_and_never_reused(spark, warehouse, shop):
    data_dir = shop(
        **INPUT_TABLES,
        customer_updates=[
            update(make_customer("C3"), deleted=True),
            update(make_customer("C0")),
            update(make_customer("C1", country="uk")),
        ],
        product_updates=[update(make_product("unpriced"))],
        order_updates=[update(make_order("O2", "C0", None))],
    )
    for _ in range(2):
        facts = sales_star_schema(spark, data_dir, warehouse)
        assert_same_rows(
            rows(
                facts,
                "order_item_id",
                "customer_key",
                "product_key",
                "date_key",
                "country",
            ),
            [
                ("I1", 1, 1, 20250105, "UK"),
                ("I4", 1, 2, 20250105, "UK"),
                ("I2", 4, 1, 0, None),
            ],
        )
        keys = rows(warehouse.read("dim_customer"), "customer_id", "customer_key")
        assert_same_rows(keys, [("C1", 1), ("C2", 2), ("C3", 3), ("C0", 4)])
        assert sorted(rows(warehouse.read("dim_date"), "date_key")) == [
            (0,),
            (20250105,),
            (20250205,),
            (20250305,),
        ]


def test_catalog_changes_persists_catalog_and_ignores_formatting_differences(
    spark, warehouse, shop
):
    data_dir = shop(
        **INPUT_TABLES,
        product_updates=[
            update(make_product("P1", price="$10.0")),
            update(make_product("unpriced")),
        ],
    )
    assert rows(catalog_changes(spark, data_dir, warehouse)) == [
        ("unpriced", "added", None, None, 10.0)
    ]
    assert rows(catalog_changes(spark, data_dir, warehouse)) == []


def test_erasure_removes_pii_from_all_warehouse_files(spark, warehouse, shop):
    deleted_customer = make_customer(
        "C1",
        customer_name="Forget Me",
        email="forget@shop.example",
        phone="555-010-0199 forget",
    )
    updates = [
        update(deleted_customer, deleted=True),
        update(make_customer("C2"), 1, deleted=True),
        update(make_customer("C2"), 2),
    ]
    feeds = {
        **INPUT_TABLES,
        "raw_customers": [deleted_customer, deleted_customer, make_customer("C2")],
    }
    for job in (customer_history, customer_fuzzy_match, row_loss_ledger):
        job(spark, shop(**feeds), warehouse)

    def find_tables_containing(text):
        files = local_path(warehouse.location).rglob("*.parquet")
        return {
            file.parent.name
            for file in files
            if text in str(pq.read_table(file).to_pylist()).lower()
        }

    assert find_tables_containing("forget") == {
        "customer_history",
        "account_persons",
        "persons",
        "dropped_customers",
    }
    data_dir = shop(**feeds, customer_updates=updates)
    first_result = rows(customer_erasure(spark, data_dir, warehouse))
    assert find_tables_containing("forget") == set()
    assert len(find_tables_containing("ann example")) == 6
    assert dict(
        rows(warehouse.read(gold.CUSTOMER_SALES), "customer_id", "total_spent")
    ) == {"C1": 10.0, "C2": 10.0}
    assert_same_rows(rows(customer_erasure(spark, data_dir, warehouse)), first_result)


def test_versions_are_ordered_by_event_time_not_arrival_time(spark, shop):
    updates = [
        update(make_customer("C1", city="Lima"), 4),
        update(make_customer("C1"), 3, deleted=True),
        update(make_customer("C1", city="Rome"), 2),
        update(make_customer("C1", city="Lima"), 2, received=9),
        update(make_customer("C1", city=" OSLO"), 1),
    ]
    history = customer_history(
        spark,
        shop(
            raw_customers=[make_customer("C1", city="oslo")], customer_updates=updates
        ),
    )
    assert_same_rows(
        rows(history, "version_no", "city", "valid_from", "valid_to"),
        [
            (1, "Oslo", None, hours_after_snapshot(2)),
            (2, "Lima", hours_after_snapshot(2), hours_after_snapshot(3)),
            (3, "Lima", hours_after_snapshot(4), None),
        ],
    )


def test_as_of_price_has_inclusive_start_and_no_fallback(spark, shop):
    data_dir = shop(
        raw_products=[make_product("P1")],
        product_updates=[
            update(make_product("P1", price="20"), 2),
            update(make_product("P1", price="N/A"), 4),
        ],
        item_updates=[update(make_item("I1"), hour) for hour in (1, 2, 5)],
    )
    prices = dict(
        rows(item_price_as_of(spark, data_dir), "changed_at", "catalog_price")
    )
    assert prices == {
        hours_after_snapshot(1): 10.0,
        hours_after_snapshot(2): 20.0,
        hours_after_snapshot(5): None,
    }
