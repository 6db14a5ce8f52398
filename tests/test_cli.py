"""Tests for the CLI, run in the shared test Spark session."""

from uuid import uuid4

import pytest

from tests.support import (
    hours_after_snapshot,
    make_customer,
    make_item,
    write_landing_files,
    make_order,
    make_product,
    rows,
    update,
    write_table,
)
from tillworks.cli import main
from tillworks.jobs import JOBS, STREAMS

pytestmark = pytest.mark.usefixtures("spark")

FEEDS = {
    "raw_customers": [make_customer("C1")],
    "raw_products": [make_product("P1", stock_quantity="6")],
    "raw_orders": [make_order("O1")],
    "raw_order_items": [make_item("I1", quantity=2)],
}


@pytest.fixture
def environment(tmp_path):
    return ["--namespace", f"shop_{uuid4().hex}", "--location", f"{tmp_path}/tables"]


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert set(descriptions) == {*JOBS, *STREAMS}
    assert all(description.endswith(".") for description in descriptions.values())


def test_refresh_report_and_compare_end_to_end(spark, environment, tmp_path, capsys):
    main(
        [
            "refresh",
            "--landing",
            write_landing_files(tmp_path / "landing", FEEDS),
            *environment,
        ]
    )
    assert "gold_customer_sales" in capsys.readouterr().out

    main(
        [
            "run",
            "stock_cover",
            "--data",
            environment[-1],
            "--date",
            "2025-03-10",
            "--output",
            f"{tmp_path}/cover",
        ]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/cover"), "product_id", "days_of_cover"
    ) == [("P1", 84.0)]

    truncated_dir = write_landing_files(
        tmp_path / "next", {**FEEDS, "raw_products": []}
    )
    main(["compare", environment[-1], truncated_dir, "--output", f"{tmp_path}/changes"])
    assert dict(
        rows(spark.read.parquet(f"{tmp_path}/changes"), "table_name", "change_type")
    ) == {
        "silver_customers": "unchanged",
        "silver_orders": "unchanged",
        "silver_products": "removed",
        "silver_order_items": "removed",
    }


def test_run_without_namespace_does_not_leak_schemas(spark, shop, capsys):
    schemas_before = rows(spark.sql("SHOW SCHEMAS"))
    main(["run", "silver_customers", "--data", shop(**FEEDS)])
    assert "Ann Example" in capsys.readouterr().out
    assert rows(spark.sql("SHOW SCHEMAS")) == schemas_before


def test_stream_flushes_pending_rows_at_end_of_input(spark, environment, tmp_path):
    updates_by_table = {
        "order_updates": [update(make_order("O1"))],
        "item_updates": [update(make_item("I1")), update(make_item("I2", "O2"))],
    }
    for table, records in updates_by_table.items():
        (tmp_path / table).mkdir()
        write_table(
            tmp_path / table / f"{hours_after_snapshot(0):%F}.parquet", table, records
        )
    source_dirs = [f"{tmp_path}/{table}" for table in updates_by_table]
    main(
        [
            "stream",
            "match_items_to_placements",
            *source_dirs,
            "--end-of-input",
            *environment,
        ]
    )
    placements_df = spark.read.parquet(f"{environment[-1]}/item_placements")
    assert dict(rows(placements_df, "order_id", "customer_id")) == {
        "O1": "C1",
        "O2": None,
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run order_totals --data x --date 2025-01-01", "takes no date"),
        ("run order_totals --data x --namespace shop", "stores no tables"),
        ("run order_totals --data /no/such/folder", "holds no"),
        ("refresh --landing x --namespace shop --feed invoices=a.csv", "the feeds are"),
        (
            "stream match_items_to_placements x --namespace shop",
            "order_updates, item_updates",
        ),
        ("stream ingest_items x --namespace shop --end-of-input", "holds nothing back"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert message in capsys.readouterr().err
