"""Tests for CSV reading, table storage and scratch space. The malformed text is synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, isnull, raise_error

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_item,
    local_path,
    rows,
    values,
    write_feed_file,
)
from tillworks.feeds import ITEMS, PRODUCTS
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import read_csv, read_feed_files, read_lines, write_csv
from tillworks.sources.csv_lines import csv_scan_item_files
from tillworks.sources.dataset import Dataset
from tillworks.sources.filesystem import OwnedFolder
from tillworks.sources.scratch import (
    frees_its_passes,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    staged,
)
from tillworks.sources.warehouse import Warehouse, throwaway_warehouse

ITEM_HEADER = ",".join(ITEMS.columns)


def test_csv_round_trip_handles_arbitrary_text(spark, shop, tmp_path):
    rng = Random(7)
    records = [
        [
            "".join(rng.choices("a ,\"\\\t\r\n#'é😀\x85 ", k=rng.randrange(5)))
            for _ in PRODUCTS.columns
        ]
        for _ in range(3000)
    ]
    records += [
        [None] * 5,
        PRODUCTS.columns,
        ["x" * 100_000, "null", "NULL", "\\N", '""'],
    ]
    raw = Dataset(
        spark,
        shop(raw_products=[dict(zip(PRODUCTS.columns, record)) for record in records]),
    ).feed(PRODUCTS)
    write_csv(raw, f"{tmp_path}/products")
    expected = [
        tuple(
            text.replace("\r", " ").replace("\n", " ") if text else None
            for text in record
        )
        for record in records
    ]
    assert_same_rows(rows(Dataset(spark, tmp_path).feed(PRODUCTS)), expected)


def test_read_tolerates_ragged_rows_and_invalid_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{ITEM_HEADER}\nI1,O1\nI2, O1 ,P1,two,5\nI3,O1,P1,1,5,surplus\n"
    )
    assert rows(read_feed_files(spark, str(tmp_path), ITEMS)) == [
        ("I1", "O1", None, None, None),
        ("I2", " O1 ", "P1", None, "5"),
        ("I3", "O1", "P1", 1, "5"),
    ]


def test_single_dirty_value_changes_inferred_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c\n1,1,1\n2,2.0,N/A\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_feed_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Unit_Price,gift note,quantity,product_id,order_id,order_item_id\n5,hi,2,P,O,I\n"
    )
    feed = read_feed_files(spark, str(tmp_path), ITEMS)
    assert feed.columns == [*ITEMS.columns, "gift note"]
    assert rows(feed) == [("I", "O", "P", 2, "5", "hi")]


def test_missing_column_or_feed_raises(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text("order_item_id,order_id,product_id\n")
    with pytest.raises(ValueError, match="quantity, unit_price"):
        Dataset(spark, tmp_path).feed(ITEMS)
    with pytest.raises(FileNotFoundError, match="no products feed"):
        Dataset(spark, tmp_path).feed(PRODUCTS)


def test_header_drift_fails_strict_reader_but_not_name_based_reader(spark, tmp_path):
    items_dir = tmp_path / "order_items"
    items_dir.mkdir()
    write_feed_file(items_dir / "a.csv", ITEMS, [make_item("I1")])
    (items_dir / "b.csv").write_text(
        "order_id,order_item_id,product_id,quantity,unit_price\nO1,I2,P1,1,10\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Dataset(spark, tmp_path).feed(ITEMS).collect()
    assert values(csv_scan_item_files(spark, tmp_path), "order_item_id") == ["I1", "I2"]


def test_line_numbers_are_consecutive_across_file_splits(cluster, tmp_path):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "a.csv").write_text("".join(f"{number}\n" for number in range(1, 1001)))
    lines = read_lines(cluster, str(tmp_path))
    assert_same_rows(
        rows(lines, "line_no", "line_text"),
        [(number, str(number)) for number in range(1, 1001)],
    )


def test_replace_overwrites_table_and_returns_row_count(spark, warehouse):
    assert [warehouse.replace("numbers", spark.range(size)) for size in (5, 0, 3)] == [
        5,
        0,
        3,
    ]
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]


@pytest.mark.parametrize("partition_by", [None, "part", "_part"])
def test_replace_leaves_table_unchanged_on_write_failure(
    spark, warehouse, partition_by
):
    def make_numbers(count):
        df = spark.range(count).filter("assert_true(id < 4, 'made-up failure') IS NULL")
        return df.withColumn(partition_by or "part", col("id") % 2)

    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("numbers", make_numbers(5), partition_by)
    assert not warehouse.holds("numbers")

    warehouse.replace("numbers", make_numbers(3), partition_by)
    old_files = list_data_files(warehouse, "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("numbers", make_numbers(5), partition_by)
    assert values(spark.table(warehouse.name("numbers")), "id") == [0, 1, 2]

    warehouse.replace("numbers", make_numbers(2), partition_by)
    assert values(spark.table(warehouse.name("numbers")), "id") == [0, 1]
    assert not any(path.exists() for path in old_files)


@pytest.mark.parametrize("count", [0, 3])
def test_hidden_partition_column_stays_hidden_in_new_namespace(spark, warehouse, count):
    warehouse.replace(
        "numbers", spark.range(count).selectExpr("id", "id AS _part"), "_part"
    )
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    for df in (warehouse.read("numbers"), reopened.read("numbers")):
        assert df.columns == ["id"] and df.count() == count


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    warehouse.replace("things", spark.sql("SELECT 'a' AS id, 1 AS size"))
    assert rows(warehouse.read("things")) == [("a", 1)]


def test_replace_removes_stale_partitions_regardless_of_session_config(cluster):
    warehouse = Warehouse.scratch(cluster)
    for size in (4, 2):
        warehouse.replace(
            "numbers", cluster.range(size).selectExpr("id", "id AS part"), "part"
        )
    assert values(cluster.read.parquet(warehouse.path("numbers")), "id") == [0, 1]


def test_tables_are_readable_without_original_catalog_entry(spark, warehouse):
    warehouse.replace(
        "numbers",
        spark.range(3).selectExpr("id", "date_from_unix_date(int(id)) AS day"),
        "day",
    )
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert_same_rows(rows(reopened.read("numbers")), rows(warehouse.read("numbers")))
    with pytest.raises(FileNotFoundError):
        reopened.read("letters")


def test_warehouse_rejects_invalid_namespace_and_conflicting_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="not a valid namespace"):
        Warehouse(spark, "shop; DROP SCHEMA shop")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.namespace, str(tmp_path))


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    target = spark.sql(
        "SELECT * FROM VALUES ('stays', 1), ('moves', 2), ('goes', NULL), ('near', 3) AS t(key, part)"
    )
    warehouse.replace("things", target, "part")
    old_files = list_data_files(warehouse, "things")
    changes = spark.sql(
        "SELECT * FROM VALUES ('moves', 3, false), ('goes', NULL, true), (NULL, 4, false) AS t(key, part, is_deleted)"
    )
    for _ in range(2):
        warehouse.merge("things", changes, ["key"], "part")
        assert_same_rows(
            rows(warehouse.read("things")),
            [("stays", 1), ("moves", 3), ("near", 3), (None, 4)],
        )
    assert {
        path.parent.name for path in old_files & list_data_files(warehouse, "things")
    } == {"part=1"}


def test_temporary_warehouse_is_removed_on_exit(spark):
    with throwaway_warehouse(spark) as warehouse:
        warehouse.replace("numbers", spark.range(1))
    assert not spark.catalog.databaseExists(warehouse.namespace)
    assert not local_path(warehouse.location).exists()


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_tables_created_inside_it_by_any_thread(spark):
    outside = materialize(spark.range(1))
    with scratch_scope(spark):
        [inside] = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        files = [local_path(df.inputFiles()[0]) for df in (outside, inside)]
    assert [file.exists() for file in files] == [True, False]
    assert materialize(spark.range(2)).count() == 2


def test_iterative_operator_deletes_intermediates_but_keeps_input_and_result(spark):
    intermediate_files = []

    @frees_its_passes
    def double_rows(df, times):
        for _ in range(times):
            df = materialize(df.union(df))
            intermediate_files.append(local_path(df.inputFiles()[0]))
        return df

    input_df = materialize(spark.range(3))
    assert (double_rows(input_df, times=2).count(), input_df.count()) == (12, 3)
    assert [file.exists() for file in intermediate_files] == [False, False]


def test_checkpoint_directory_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_staged_copy_is_removed_only_on_success(spark):
    with staged(spark, spark.range(1)) as staged_df:
        success_file = local_path(staged_df.inputFiles()[0])
    with pytest.raises(ZeroDivisionError), staged(spark, spark.range(1)) as staged_df:
        failure_file = local_path(staged_df.inputFiles()[0])
        raise ZeroDivisionError
    assert failure_file.exists() and not success_file.exists()


def test_failed_self_overwrite_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            "numbers",
            warehouse.read("numbers").filter(isnull(raise_error("made-up failure"))),
        )
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
