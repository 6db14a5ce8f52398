"""Tests for audits and analyses on datasets small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    hours_after_snapshot,
    make_customer,
    make_item,
    make_order,
    make_product,
    rows,
    update,
)
from tillworks.audits.deliveries import (
    feed_drift,
    id_sequence_gaps,
    next_delivery_impact,
)
from tillworks.audits.losses import (
    dedupe_casualties,
    quarantine_repair_hints,
    undated_order_recovery,
)
from tillworks.changes.operations import (
    order_backlog,
    price_change_impact,
    stockout_periods,
)
from tillworks.reports.customers import repeat_purchase_curve
from tillworks.reports.products import replenishment_cycles
from tillworks.reports.sales import revenue_bridge

PARENT_TABLES = {
    "raw_customers": [make_customer(f"C{n}") for n in (1, 2, 3, 4)],
    "raw_products": [make_product(f"P{n}") for n in (1, 2, 3)],
}


def make_purchase_tables(*purchases):
    """Build raw tables with one order per (customer, date, product, quantity, unit price) tuple."""
    return {
        **PARENT_TABLES,
        "raw_orders": [
            make_order(f"O{n}", *purchase[:2]) for n, purchase in enumerate(purchases)
        ],
        "raw_order_items": [
            make_item(f"I{n}", f"O{n}", *purchase[2:])
            for n, purchase in enumerate(purchases)
        ],
    }


def test_backlog_includes_stuck_orders_and_days_without_updates(spark, shop):
    updates = [
        update(make_order("O2", status="shipped"), 1),
        update(make_order("O2"), 50, deleted=True),
    ]
    backlog = order_backlog(
        spark, shop(raw_orders=[make_order("stuck")], order_updates=updates)
    )
    assert_same_rows(
        [(day.day, *rest) for day, *rest in rows(backlog)],
        [
            *[(day, "pending", 0, 0, 1) for day in (1, 2, 3)],
            *[
                (1, "shipped", 1, 0, 1),
                (2, "shipped", 0, 0, 1),
                (3, "shipped", 0, 1, 0),
            ],
        ],
    )


@pytest.fixture
def corrected_items(shop):
    """Dataset with a stockout and price increase at hour 100, followed by two item corrections and one new item for P1."""
    return shop(
        raw_products=[make_product("P1", stock_quantity="5")],
        raw_order_items=[make_item("old")],
        product_updates=[
            update(make_product("P1", price="11", stock_quantity="5"), 10),
            update(make_product("P1", price="12", stock_quantity="0"), 100),
            update(make_product("P1", price="13", stock_quantity="9"), 190),
        ],
        item_updates=[
            update(make_item("first", product_id="other"), 0),
            update(make_item("early", quantity=2), 90),
            update(make_item("early", quantity=5), 110),
            update(make_item("old", quantity=7), 120),
            update(make_item("new", quantity=1), 130),
            update(make_item("last", product_id="other"), 200),
        ],
    )


def test_stockout_does_not_count_corrections_as_orders(spark, corrected_items):
    assert rows(stockout_periods(spark, corrected_items)) == [
        ("P1", 1, hours_after_snapshot(100), hours_after_snapshot(190), 1, 1)
    ]


def test_price_change_impact_ignores_corrections_and_incomplete_windows(
    spark, corrected_items
):
    impact = rows(
        price_change_impact(spark, corrected_items),
        "new_price",
        "units_before",
        "units_after",
    )
    assert sorted(impact) == [(11, None, 0), (12, 5, 1), (13, 1, None)]


def test_repair_hints_suggest_unique_matching_id(spark, shop):
    orders = [
        make_order("O1", " c1"),
        make_order("O1", " c1"),
        make_order("O2", " c1"),
        make_order("O3", "C9"),
    ]
    hints = quarantine_repair_hints(spark, shop(**PARENT_TABLES, raw_orders=orders))
    assert rows(hints) == [("invalid_customer_id", " c1", "C1", 3, 2)]


def test_reports_valid_rows_dropped_by_deduplication(spark, shop):
    products = [
        make_product("lost", price="0"),
        make_product("lost", price="5"),
        make_product("bad", price="0"),
        make_product("fine"),
    ]
    assert rows(dedupe_casualties(spark, shop(raw_products=products))) == [
        ("raw_products", "lost", "bad_price", 1)
    ]


def test_undated_order_recovery_parses_dates_leniently(spark, shop):
    tables = make_purchase_tables(
        ("C1", " 2025-03-04", "P1", 2, "3"),
        ("C1", "soon", "P1", 1, "1"),
        ("C1", "2025-03-04"),
    )
    recovered = sorted(rows(undated_order_recovery(spark, shop(**tables))))
    assert recovered == [
        ("O0", " 2025-03-04", date(2025, 3, 4), 6.0),
        ("O1", "soon", None, 1.0),
    ]


def test_feed_drift_uses_two_proportion_z_test(spark, shop):
    def make_customers(null_count):
        return [
            make_customer(f"C{n}", city=None if n < null_count else "Oslo")
            for n in range(100)
        ]

    drift = feed_drift(
        spark,
        shop(
            raw_customers=make_customers(20),
            customer_updates=list(map(update, make_customers(80))),
        ),
    )
    # The pooled rate is 0.5, so the standard error is sqrt(0.25 * 2 / 100).
    z_score = 0.6 / 0.005**0.5
    assert_same_rows(
        rows(drift.filter("drifted")),
        [("raw_customers", "city", "missing", 0.2, 0.8, z_score, True)],
    )


def test_next_delivery_impact_counts_records_by_change_type(spark, shop):
    updates = [
        update(make_customer("C1", city="Oslo")),
        update(make_customer("C2"), deleted=True),
        update(make_customer("C5")),
    ]
    impact = next_delivery_impact(
        spark,
        shop(raw_customers=PARENT_TABLES["raw_customers"], customer_updates=updates),
    )
    expected = [
        ("added", None, 1),
        ("changed", "city", 1),
        ("removed", None, 1),
        ("unchanged", None, 2),
    ]
    assert sorted(rows(impact, "change_type", "changed_columns", "records")) == expected


def test_id_sequence_gaps_count_references_to_missing_ids(spark, shop):
    customers = [make_customer(f"C{n}") for n in (1, 2, 6, 8)]
    orders = [make_order("O1", "C4"), make_order("O2", "C5")]
    gaps = id_sequence_gaps(spark, shop(raw_customers=customers, raw_orders=orders))
    assert sorted(rows(gaps)) == [
        ("raw_customers", "C", 3, 5, 2),
        ("raw_customers", "C", 7, 7, 0),
    ]


def test_revenue_bridge_separates_price_and_volume_effects(spark, shop):
    january = [("C1", "2025-01-09", "P1", 2, "10"), ("C1", "2025-01-09", "P2", 1, "5")]
    february = [("C1", "2025-02-09", "P1", 3, "12"), ("C1", "2025-02-09", "P3", 1, "7")]
    bridge = revenue_bridge(
        spark, shop(**make_purchase_tables(*january, *february))
    ).filter("order_month = '2025-02-01'")
    assert rows(bridge) == [(date(2025, 2, 1), "Toys", 25, 6, 10, 7, -5, 43)]


def test_repeat_purchase_curve_right_censors_recent_buyers(spark, shop):
    purchase_days = {
        "C1": ["12-01", "12-03"],
        "C2": ["12-01", "12-11"],
        "C3": ["12-26"],
        "C4": ["12-01"],
    }
    tables = make_purchase_tables(
        *[
            (customer_id, f"2025-{day}")
            for customer_id in purchase_days
            for day in purchase_days[customer_id]
        ]
    )
    curve = rows(
        repeat_purchase_curve(spark, shop(**tables)),
        "days",
        "waiting",
        "repeat_buyers",
        "repeat_share",
    )
    assert_same_rows(curve, [(2, 4, 1, 1 / 4), (10, 2, 1, 1 - 3 / 4 * 1 / 2)])


def test_replenishment_quartiles(spark, shop):
    purchase_days = {
        "C1": ["01-01", "01-03", "01-13", "01-31"],
        "C2": ["01-01", "01-05"],
        "C3": ["01-09"],
    }
    tables = make_purchase_tables(
        *[
            (customer_id, f"2025-{day}")
            for customer_id in purchase_days
            for day in purchase_days[customer_id]
        ]
    )
    # The intervals between purchases are 2, 4, 10 and 18 days.
    assert rows(replenishment_cycles(spark, shop(**tables))) == [("P1", 4, 2, 4, 10)]
