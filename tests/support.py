"""Helpers for building test datasets and comparing results. All names and contact details are synthetic."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.feeds import FEEDS
from tillworks.sources.dataset import ITEM_LINES, ITEM_LINES_SCHEMA

SCHEMAS = {
    **{feed.raw_table: feed.schema for feed in FEEDS},
    **{feed.updates_table: feed.updates_schema for feed in FEEDS},
    ITEM_LINES: ITEM_LINES_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Simulate a large cluster: no automatic broadcast joins, and multiple partitions in every shuffle.
# The time zone and overwrite mode are non-default values that must not affect results.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

_update_ids = count(1)


def make_customer(customer_id, **values):
    return {
        "customer_id": customer_id,
        "customer_name": "Ann Example",
        "signup_date": "2023-01-01",
        **values,
    }


def make_product(product_id, **values):
    return {
        "product_id": product_id,
        "product_name": "Kite",
        "category": "Toys",
        "price": "10",
        **values,
    }


def make_order(order_id, customer_id="C1", order_date="2025-03-01", **values):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
        "status": "pending",
        **values,
    }


def make_item(
    order_item_id, order_id="O1", product_id="P1", quantity=1, unit_price="10"
):
    return {
        "order_item_id": order_item_id,
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": unit_price,
    }


def hours_after_snapshot(hours):
    """Return the timestamp the given number of hours after the full feed snapshot."""
    return (
        None
        if hours is None
        else datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
    )


def update(record, changed=0, received=None, deleted=False):
    """Build a CDC record changed and received at the given hour offsets. Each call increments update_id."""
    received_hour = (changed or 0) if received is None else received
    timestamps = {
        "changed_at": hours_after_snapshot(changed),
        "received_at": hours_after_snapshot(received_hour),
    }
    return {
        "update_id": next(_update_ids),
        **record,
        "is_deleted": deleted,
        **timestamps,
    }


def write_table(path, table, records):
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_dataset(data_dir, tables):
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_feed_file(path, feed, records):
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, feed.columns)
        writer.writeheader()
        writer.writerows(records)


def write_landing_files(landing_dir, tables):
    """Write each raw table as the feed's CSV file."""
    landing_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        write_feed_file(
            landing_dir / f"{feed.name}.csv", feed, tables.get(feed.raw_table, [])
        )
    return str(landing_dir)


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def list_data_files(warehouse, table):
    return set(local_path(warehouse.path(table)).rglob("*.parquet"))


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def values(df, column):
    return sorted(value for (value,) in rows(df, column))


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB against the tables in data_dir."""
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} should be {_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


@contextmanager
def started_together(request, test, run_case):
    """Run all selected cases of a parametrized test concurrently and yield a result lookup by parameters.

    A job on a small table uses at most one core, so many can run in parallel.
    """
    selected_cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(8)
    futures = {
        frozenset(case.values()): pool.submit(run_case, **case)
        for case in selected_cases
    }
    try:
        yield lambda *parameters: futures[frozenset(parameters)].result()
    finally:
        pool.shutdown(cancel_futures=True)


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
