"""End-to-end tests of the refresh job, from CSV files to gold tables, on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    hours_after_snapshot,
    make_customer,
    list_data_files,
    make_item,
    write_landing_files,
    make_order,
    make_product,
    rows,
    update,
    values,
)
from tillworks.changes.summaries import run_maintenance_cycle
from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from tillworks.plans import gold
from tillworks.plans.branches import build_branch_report
from tillworks.plans.bronze import ingest
from tillworks.plans.extract import environment_extract
from tillworks.plans.lines import ORDER_LINES, write_sales_lines
from tillworks.plans.refresh import (
    TABLES,
    build_attempts_report,
    refresh,
    refresh_and_compare,
    build_refresh_report,
)
from tillworks.plans.silver import load_silver
from tillworks.sources.csv_files import read_lines
from tillworks.sources.dataset import Dataset
from tillworks.sources.warehouse import Warehouse

FEEDS = {
    "raw_customers": [
        make_customer("C1"),
        make_customer("C1"),
        make_customer("C2", age=150),
        make_customer("idle"),
        make_customer(None),
    ],
    "raw_products": [
        make_product("P1"),
        make_product("P2", price="$99"),
        make_product("unpriced", price="N/A"),
        make_product("unsold"),
    ],
    "raw_orders": [
        make_order("O1"),
        make_order("cancelled", "C1", "3/1/2025", status="Cancelled"),
        make_order("later", "C1", "2.3.2025"),
        make_order("undated", "C2", "2025/13/45"),
        make_order("emptied", "C1", "2020-01-01"),
        make_order("stranger", "C9"),
        make_order("nameless", None),
    ],
    "raw_order_items": [
        make_item("I1", quantity=2),
        make_item("I1", quantity=2),
        make_item("I2", unit_price="0.335"),
        make_item("I3", "cancelled", unit_price="0.335"),
        make_item("free", "later", "P2", unit_price="0"),
        make_item("I4", "undated", "P2", 3, "50"),
        make_item("dollars", "emptied", unit_price="$5"),
        make_item("bad_survivor", quantity=0),
        make_item("bad_survivor", quantity=4),
        make_item("cascade", "O1", "unpriced"),
        make_item("cascade", "O1", "unpriced"),
        make_item("both", "stranger", "P9"),
        make_item("silent", None, None),
    ],
}
MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)


def content(warehouse, table):
    df = warehouse.read(table)
    return rows(df, *[name for name in df.columns if not name.endswith("_timestamp")])


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_landing_files(tmp_path_factory.mktemp("landing"), FEEDS)


@pytest.fixture(scope="module")
def refreshed(spark, landing):
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, landing, run_time=hours_after_snapshot(0))
    return warehouse


def test_refresh_report_has_row_counts_for_all_tables(refreshed):
    assert {
        table: counts for table, *counts in rows(build_refresh_report(refreshed))
    } == {
        "bronze_customers": [5, None],
        "bronze_products": [4, None],
        "bronze_orders": [7, None],
        "bronze_order_items": [13, None],
        "silver_customers": [3, 5],
        "silver_products": [3, 4],
        "silver_orders": [5, 7],
        "silver_order_items": [5, 13],
        "silver_quarantine": [6, None],
        "gold_daily_sales": [2, None],
        "gold_product_sales": [2, None],
        "gold_customer_sales": [2, None],
    }


def test_last_column_of_every_table_is_run_timestamp(refreshed):
    for table in TABLES:
        layer = (
            "quarantine"
            if table == "silver_quarantine"
            else table.split("_")[0].replace("bronze", "ingestion")
        )
        assert refreshed.read(table).columns[-1] == f"{layer}_timestamp"
        assert set(values(refreshed.read(table), f"{layer}_timestamp")) == {
            hours_after_snapshot(0)
        }


def test_silver_keeps_free_items_and_deduplicates_before_validating(refreshed):
    assert values(refreshed.read("silver_order_items"), "order_item_id") == [
        "I1",
        "I2",
        "I3",
        "I4",
        "free",
    ]


def test_quarantine_has_one_entry_per_raw_row_and_invalid_foreign_key(refreshed):
    assert_same_rows(
        content(refreshed, "silver_quarantine"),
        [
            ("stranger", "C9", "invalid_customer_id", "bronze_orders"),
            ("nameless", None, "invalid_customer_id", "bronze_orders"),
            ("cascade", "unpriced", "invalid_product_id", "bronze_order_items"),
            ("cascade", "unpriced", "invalid_product_id", "bronze_order_items"),
            ("both", "stranger", "invalid_order_id", "bronze_order_items"),
            ("both", "P9", "invalid_product_id", "bronze_order_items"),
        ],
    )


def test_daily_sales_includes_cancelled_excludes_undated_and_rounds_only_totals(
    refreshed,
):
    assert rows(gold.read_gold(refreshed, gold.DAILY_SALES)) == [
        (MARCH_1, 2, 4, 20.67),
        (MARCH_2, 1, 1, 0.0),
    ]


def test_product_sales_sorts_by_revenue_and_counts_distinct_orders(refreshed):
    assert rows(gold.read_gold(refreshed, gold.PRODUCT_SALES)) == [
        ("P2", "Kite", "Toys", 2, 4, 150.0),
        ("P1", "Kite", "Toys", 2, 4, 20.67),
    ]


def test_customer_sales_counts_only_orders_with_valid_items(refreshed):
    assert rows(
        gold.read_gold(refreshed, gold.CUSTOMER_SALES).drop(
            "customer_name", "email", "city", "country"
        )
    ) == [
        ("C2", 1, 3, 150.0, None, None),
        ("C1", 3, 5, 20.67, MARCH_1, MARCH_2),
    ]


def test_load_silver_reads_stored_tables_from_warehouse(spark, refreshed):
    files = load_silver(spark, refreshed.location).order_items.inputFiles()
    assert files and all("/silver_order_items/" in file for file in files)


def test_interrupted_run_resumes_without_rewriting_bronze(
    warehouse, landing, refreshed, monkeypatch
):
    def replace_and_fail_after_orders(table, *args):
        Warehouse.replace(warehouse, table, *args)
        if table == ORDERS.silver_table:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace", replace_and_fail_after_orders)
        refresh(warehouse, landing, "nightly")
    assert not any(map(warehouse.holds, ["silver_order_items", *gold.GOLD_TABLES]))
    bronze_files = list_data_files(warehouse, ORDERS.bronze_table)

    refresh(warehouse, landing, "nightly")
    assert list_data_files(warehouse, ORDERS.bronze_table) == bronze_files
    attempts = dict(
        rows(build_attempts_report(warehouse, "nightly"), "table_name", "attempt")
    )
    assert attempts == {
        table: 1 if table.startswith("bronze") else 2 for table in TABLES
    }
    for table in TABLES:
        assert_same_rows(content(warehouse, table), content(refreshed, table))


def test_refresh_overwrites_all_tables_in_target_warehouse_only(
    warehouse, refreshed, tmp_path
):
    other_files = [list_data_files(refreshed, table) for table in TABLES]
    refresh(
        warehouse,
        write_landing_files(
            tmp_path, {**FEEDS, "raw_customers": [make_customer("C9")]}
        ),
    )
    report = refresh_and_compare(warehouse, write_landing_files(tmp_path, FEEDS))
    assert ("silver_orders", 1, 5) in rows(report)
    for table in TABLES:
        assert_same_rows(content(warehouse, table), content(refreshed, table))
    assert [list_data_files(refreshed, table) for table in TABLES] == other_files


def test_refresh_supports_custom_file_names_and_extra_columns(warehouse, tmp_path):
    (tmp_path / "accounts.txt").write_text(
        f"{','.join(CUSTOMERS.columns)},tier\nC1,,,,,,,,gold\n"
    )
    refresh(
        warehouse,
        write_landing_files(tmp_path, {}),
        file_names={CUSTOMERS: "accounts.txt"},
    )
    assert rows(warehouse.read("silver_customers"), "customer_id", "tier") == [
        ("C1", "gold")
    ]


def test_gold_includes_decimal_and_padded_quantities_from_feed_and_branch_files(
    spark, warehouse, tmp_path
):
    landing = write_landing_files(tmp_path / "landing", FEEDS)
    (tmp_path / "landing/order_items.csv").write_text(
        "order_item_id,order_id,product_id,quantity,unit_price\n"
        "A,O1,P1,2.0,1\nB,O1,P1, 3,1\nC,O1,P1,1,1\nD,O1,P1,2.5,1\n"
    )
    header = "quantity,order_item_id,order_id,product_id,unit_price\n"
    files = {
        "a": "2,A,O1,P1,1\n1e1,E,O1,P1,0.5\ntwo,F,O1,P1,1\n,G,O1,P1,1\n",
        "b": "10,E,O1,P1,0.5\n",
        "c": "",
    }
    (tmp_path / "branches").mkdir()
    for name, body in files.items():
        (tmp_path / "branches" / name).write_text(header + body)
    lines = read_lines(spark, str(tmp_path / "branches"))

    assert ingest(warehouse, ITEMS, landing, branch_lines=lines) == (9, {"quantity": 2})
    refresh(warehouse, landing, branch_lines=lines)

    assert rows(gold.read_gold(warehouse, gold.DAILY_SALES)) == [
        (date(2025, 3, 1), 1, 16, 11.0)
    ]
    report = {
        name[-1]: tuple(counts)
        for name, *counts in rows(build_branch_report(warehouse, lines))
    }
    assert report == {
        "a": (4, 1, 1, 10, 5.0),
        "b": (1, 0, 0, 0, 0.0),
        "c": (0, 0, 0, 0, 0.0),
    }


def test_gold_schema_is_stable_across_updates_and_refreshes(
    spark, warehouse, landing, shop
):
    dataset = Dataset(
        spark, shop(order_updates=[update(make_order("later"), deleted=True)])
    )
    updates = {
        feed: dataset.updates(feed) for feed in (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)
    }
    schema_rows = sorted(rows(run_maintenance_cycle(warehouse, landing, updates)))
    initial, updated, final = (
        [row[1:] for row in schema_rows if row[0] == stage] for stage in (1, 2, 3)
    )
    assert initial == final and [row[:-1] for row in initial] == [
        row[:-1] for row in updated
    ]
    assert [row[1:] for row in updated if row[0] == gold.DAILY_SALES] == [
        (1, "order_date", "date", 1),
        (2, "total_orders", "bigint", 1),
        (3, "total_items_sold", "bigint", 1),
        (4, "total_revenue", "double", 1),
        (5, "gold_timestamp", "timestamp", 1),
    ]


def test_setup_creates_landing_directory(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no customers feed"):
        refresh(warehouse, f"{tmp_path}/new")
    assert (tmp_path / "new").is_dir()
    with pytest.raises(ValueError, match="no such task"):
        refresh(warehouse, f"{tmp_path}/new", only=["platinum"])


def test_write_sales_lines_overwrites_only_requested_month_partition(
    spark, warehouse, shop
):
    write_sales_lines(warehouse, load_silver(spark, shop(**FEEDS)))
    write_sales_lines(
        warehouse,
        load_silver(spark, shop(**{**FEEDS, "raw_order_items": [make_item("new")]})),
        [MARCH_1],
    )
    lines = rows(warehouse.read(ORDER_LINES), "order_item_id", "order_month")
    assert_same_rows(lines, [("new", MARCH_1), ("I4", None)])


def test_extract_masks_pii_and_preserves_customer_totals(spark, warehouse, data_dirs):
    environment_extract(spark, data_dirs["sample"], warehouse)
    assert set(
        rows(warehouse.read("silver_customers"), "customer_name", "email", "phone")
    ) == {(None, None, None)}
    extracted, full = (
        set(
            rows(
                gold.summarize(gold.CUSTOMER_SALES, load_silver(spark, data_dir)).drop(
                    "customer_name", "email"
                )
            )
        )
        for data_dir in (warehouse.location, data_dirs["sample"])
    )
    assert extracted and extracted < full
