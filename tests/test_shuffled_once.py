"""Tests that wide values retained by cleaning are shuffled no more often than a job requires.

The long random strings are synthetic. They do not compress, so shuffle bytes show how often they were shuffled.
"""

from random import Random

import pytest

from tests.bulky_shop import run_with_shuffle_metrics
from tests.messy_shop import generate_dirty_tables
from tests.support import (
    assert_same_table,
    make_customer,
    make_item,
    make_order,
    make_product,
    rows,
    run_sql,
)
from tillworks.definitions import load_sql_definition
from tillworks.feeds import FEEDS
from tillworks.jobs import JOBS
from tillworks.operators import sieve
from tillworks.operators.sieve import ParentReference
from tillworks.sources.csv_lines import parse_columns_by_name
from tillworks.sources.dataset import ITEM_LINES_SCHEMA
from tillworks.sources.scratch import materialize

ROWS = 100
WIDTH = 40_000


def make_wide_texts():
    rng = Random(1)
    return [rng.randbytes(WIDTH // 2).hex() for _ in range(ROWS)]


@pytest.fixture
def wide_items(shop):
    """Write the dirty dataset plus one valid order whose items have long ids and are never updated."""
    tables = generate_dirty_tables(seed=1)
    tables["raw_customers"].append(make_customer("wide"))
    tables["raw_products"].append(make_product("wide"))
    tables["raw_orders"].append(make_order("wide", "wide"))
    tables["raw_order_items"] += [
        make_item(text, "wide", "wide") for text in make_wide_texts()
    ]
    return shop(**tables)


def run_and_count_shuffles(spark, action):
    """Run an action and return its result and the number of times it shuffled the wide strings."""
    results, shuffle_bytes = run_with_shuffle_metrics(spark, {"only": action})
    return results["only"].result(), round(shuffle_bytes / (ROWS * WIDTH))


def count_job_shuffles(spark, job, data_dir):
    result, shuffle_count = run_and_count_shuffles(
        spark, lambda: JOBS[job](spark, data_dir).toArrow()
    )
    assert_same_table(result, run_sql(load_sql_definition(job), data_dir))
    return shuffle_count


def test_dry_run_does_not_shuffle_records_unaffected_by_updates(cluster, wide_items):
    assert count_job_shuffles(cluster, "next_delivery_impact", wide_items) == 0


def test_star_schema_shuffles_facts_only_once_per_load(cluster, wide_items):
    assert count_job_shuffles(cluster, "sales_star_schema", wide_items) == 2


def test_header_join_does_not_shuffle_branch_lines(cluster):
    csv_lines = ["order_item_id,quantity", *[f"{text},2" for text in make_wide_texts()]]
    numbered_lines = [
        ("a.csv", line_no, text) for line_no, text in enumerate(csv_lines, 1)
    ]
    lines = materialize(
        cluster.createDataFrame(numbered_lines, ITEM_LINES_SCHEMA).coalesce(1)
    )
    parsed, shuffle_count = run_and_count_shuffles(
        cluster,
        lambda: rows(parse_columns_by_name(lines, ["quantity", "order_item_id"])),
    )
    assert sorted(parsed) == sorted(("a.csv", "2", text) for text in make_wide_texts())
    assert shuffle_count == 0


def test_orphan_detection_shuffles_child_and_parent_keys_once_each(cluster):
    parent_keys = [(text,) for text in make_wide_texts()] + [(None,)]
    parents, children = (
        materialize(cluster.createDataFrame(ids, "key string"))
        for ids in (parent_keys, [*parent_keys, ("lost",)])
    )
    orphan_keys, shuffle_count = run_and_count_shuffles(
        cluster, ParentReference(children, parents, "key").broken
    )
    assert rows(orphan_keys.orderBy("key")) == [(None,), ("lost",)]
    assert shuffle_count == 2


def test_sales_lines_are_shuffled_only_for_order_join(cluster, wide_items):
    assert count_job_shuffles(cluster, "order_lines", wide_items) == 1


def test_merge_scans_each_feed_for_duplicate_ids_once(cluster, wide_items, monkeypatch):
    scanned_keys, build_filter = [], sieve._sieve

    def build_filter_spy(fingerprints, keys):
        if any("/raw_" in path for path in fingerprints.inputFiles()):
            scanned_keys.extend(keys)
        return build_filter(fingerprints, keys)

    monkeypatch.setattr(sieve, "_MIN_SIFTED_BYTES", 0)
    monkeypatch.setattr(sieve, "_sieve", build_filter_spy)
    assert count_job_shuffles(cluster, "customer_sales_merge", wide_items) == 0
    assert sorted(scanned_keys) == sorted(feed.key for feed in FEEDS)
