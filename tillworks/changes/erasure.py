"""Erasure of deleted accounts' personally identifiable information (PII) from the warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillworks.audits.losses import dropped_table_name
from tillworks.changes.history import CUSTOMER_HISTORY
from tillworks.changes.upsert import get_latest_updates
from tillworks.feeds import CUSTOMERS, PII_COLUMNS
from tillworks.matching.customers import ACCOUNT_PERSONS, write_golden_records
from tillworks.operators.joins import flag_parent
from tillworks.operators.tables import with_audit_timestamp, union_labelled
from tillworks.plans.bronze import INGESTION_TIMESTAMP_COLUMN
from tillworks.plans.gold import CUSTOMER_SALES, summarize, write_gold
from tillworks.plans.silver import clean_customers, clean_feeds, write_silver
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

CUSTOMER_TABLES = (CUSTOMERS.bronze_table, CUSTOMERS.silver_table, CUSTOMER_SALES)
# Tables written by other jobs that contain PII keyed by customer id.
AUXILIARY_TABLES = (CUSTOMER_HISTORY, ACCOUNT_PERSONS, dropped_table_name(CUSTOMERS))


def find_deleted_accounts(customer_updates: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest update is a delete."""
    return materialize(
        get_latest_updates(customer_updates, CUSTOMERS)
        .filter("is_deleted")
        .select(CUSTOMERS.key)
    )


def erase_accounts(warehouse: Warehouse, account_ids: DataFrame) -> None:
    """Set name, email and phone to null on every stored row of the given accounts, preserving rows and sales figures.

    Each table containing PII is rewritten and its old files are deleted, so the PII does not remain in storage.
    Landed CSV files are not managed by the warehouse, so the next delivery must also omit the PII.
    """

    def erase_pii(table: str) -> None:
        flagged = flag_parent(
            warehouse.read(table), account_ids, CUSTOMERS.key, "erased", salted=True
        )
        redactions = {
            name: when(~col("erased"), col(name))
            for name in PII_COLUMNS
            if name in flagged.columns
        }
        warehouse.replace(table, flagged.withColumns(redactions).drop("erased"))

    existing_tables = [
        table
        for table in (*CUSTOMER_TABLES, *AUXILIARY_TABLES)
        if warehouse.holds(table)
    ]
    run_concurrently(
        warehouse.spark, [partial(erase_pii, table) for table in existing_tables]
    )
    if ACCOUNT_PERSONS in existing_tables:
        write_golden_records(warehouse)


def create_missing_tables(warehouse: Warehouse, dataset: Dataset) -> None:
    """Create any missing bronze, silver or gold customer tables from the feeds."""

    def create_bronze() -> None:
        warehouse.replace(
            CUSTOMERS.bronze_table,
            with_audit_timestamp(dataset.feed(CUSTOMERS), INGESTION_TIMESTAMP_COLUMN),
        )

    def create_silver() -> None:
        write_silver(warehouse, CUSTOMERS, clean_customers(dataset.feed(CUSTOMERS)))

    def create_gold() -> None:
        write_gold(
            warehouse,
            CUSTOMER_SALES,
            summarize(CUSTOMER_SALES, clean_feeds(dataset.feeds())),
        )

    writers = zip(CUSTOMER_TABLES, (create_bronze, create_silver, create_gold))
    run_concurrently(
        warehouse.spark,
        [writer for table, writer in writers if not warehouse.holds(table)],
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase deleted accounts' PII from all warehouse tables and return the PII remaining in bronze, silver and gold."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    create_missing_tables(warehouse, dataset)
    deleted_ids = find_deleted_accounts(dataset.updates(CUSTOMERS))
    erase_accounts(warehouse, deleted_ids)
    customer_rows = union_labelled(
        {table: warehouse.read(table) for table in CUSTOMER_TABLES}, "table_name"
    )
    remaining_pii = customer_rows.select("table_name", CUSTOMERS.key, *PII_COLUMNS)
    return flag_parent(remaining_pii, deleted_ids, CUSTOMERS.key, "erased", salted=True)
