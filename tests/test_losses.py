"""Compare the rows stored by the row loss ledger with hand-computed results."""

from collections import Counter

from tests.support import make_customer, make_item, make_order, make_product, rows
from tillworks.audits.losses import dropped_table_name, row_loss_ledger
from tillworks.feeds import ITEMS


def test_all_dropped_rows_are_stored_with_raw_values(spark, shop, warehouse):
    items = [
        *[make_item("I1")] * 2500,
        *[make_item("I1", quantity=2)] * 2,
        *[make_item("I2", unit_price=" N/A")] * 2,
        make_item("I3", product_id="P9"),
        make_item("I4"),
        *[make_item(None)] * 2,
    ]
    data_dir = shop(
        raw_customers=[make_customer("C1")],
        raw_products=[make_product("P1")],
        raw_orders=[make_order("O1")],
        raw_order_items=items,
    )
    ledger_df = row_loss_ledger(spark, data_dir, warehouse).filter(
        "table_name = 'raw_order_items'"
    )
    expected_counts = {
        "kept": 2,
        "duplicate": 2502,
        "null_key": 2,
        "bad_unit_price": 1,
        "invalid_product_id": 1,
    }
    assert dict(rows(ledger_df, "outcome", "row_count")) == expected_counts

    dropped_df = warehouse.read(dropped_table_name(ITEMS))
    assert dropped_df.columns == [*ITEMS.columns, "outcome"]
    assert Counter(
        rows(dropped_df, "order_item_id", "quantity", "unit_price", "outcome")
    ) == {
        ("I1", 1, "10", "duplicate"): 2499,
        ("I1", 2, "10", "duplicate"): 2,
        ("I2", 1, " N/A", "duplicate"): 1,
        ("I2", 1, " N/A", "bad_unit_price"): 1,
        ("I3", 1, "10", "invalid_product_id"): 1,
        (None, 1, "10", "null_key"): 2,
    }
