"""Apply late-arriving and corrected parent records to the product catalog and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from tillworks.changes.upsert import apply_updates, build_updated_silver
from tillworks.feeds import PRODUCTS, FeedTables
from tillworks.operators.diff import compare_versions, filter_changed
from tillworks.operators.joins import lookup
from tillworks.operators.tables import with_audit_timestamp, union_all, union_labelled
from tillworks.plans.silver import (
    FOREIGN_KEYS,
    QUARANTINE,
    QUARANTINE_COLUMNS,
    QUARANTINE_TIMESTAMP_COLUMN,
    clean_products,
    read_silver,
    write_silver_tables,
    write_silver,
)
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize, staged
from tillworks.sources.warehouse import Warehouse

# Every record ever released from quarantine, written once, for reloading.
RELEASED_TABLE = "silver_quarantine_released"
# Records removed from the quarantine since a refresh last rebuilt it.
RESOLVED_TABLE = "silver_quarantine_resolved"


def replace_catalog(warehouse: Warehouse, raw_products: DataFrame) -> DataFrame:
    """Overwrite the silver product catalog and return the diff against the previous version."""
    catalog = materialize(clean_products(raw_products))
    differences = filter_changed(
        compare_versions(read_silver(warehouse, PRODUCTS), catalog, PRODUCTS.key)
    )
    changes = materialize(
        differences.selectExpr(
            PRODUCTS.key,
            "change_type",
            "changed_columns",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )
    write_silver(warehouse, PRODUCTS, catalog)
    return changes


def catalog_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply product updates to the silver catalog and return the added, removed and changed products."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    raw = dataset.feed(PRODUCTS)
    if not warehouse.holds(PRODUCTS.silver_table):
        write_silver(warehouse, PRODUCTS, clean_products(raw))
    return replace_catalog(
        warehouse, apply_updates(raw, dataset.updates(PRODUCTS), PRODUCTS)
    )


def replay_quarantine(warehouse: Warehouse, parents: FeedTables) -> None:
    """Move quarantined records whose parent now exists to the released table.

    Records are appended before they are removed from quarantine, skipping copies that were already released.
    This keeps the replay idempotent after a partial failure or a refresh that quarantines the records again.
    """
    parent_ids_by_reason = {
        fk.reason: parents.of(fk.parent).selectExpr(
            f"{fk.parent.key} AS related_id", "true AS resolved"
        )
        for fk in FOREIGN_KEYS
    }
    quarantined = warehouse.read(QUARANTINE)
    parent_ids = union_labelled(parent_ids_by_reason, "rejection_reason")
    joined = lookup(
        quarantined, parent_ids, ["rejection_reason", "related_id"], "left", salted=True
    )
    with staged(warehouse.spark, joined) as revalidated:
        resolved = revalidated.filter("resolved").drop("resolved")
        unreleased = resolved.select(*QUARANTINE_COLUMNS)
        if warehouse.holds(RELEASED_TABLE):
            unreleased = unreleased.exceptAll(
                warehouse.read(RELEASED_TABLE).select(*QUARANTINE_COLUMNS)
            )
        warehouse.append(
            RELEASED_TABLE,
            with_audit_timestamp(unreleased, QUARANTINE_TIMESTAMP_COLUMN),
        )
        if warehouse.holds(RESOLVED_TABLE):
            # All records from the same quarantine build share one timestamp.
            prior_resolved, build_timestamp = (
                warehouse.read(RESOLVED_TABLE),
                revalidated.select(QUARANTINE_TIMESTAMP_COLUMN).limit(1).scalar(),
            )
            prior_resolved = prior_resolved.filter(
                coalesce(col(QUARANTINE_TIMESTAMP_COLUMN) == build_timestamp, lit(True))
            )
            resolved = prior_resolved.union(resolved.exceptAll(prior_resolved))
        warehouse.replace(RESOLVED_TABLE, resolved)
        warehouse.replace(
            QUARANTINE, revalidated.filter(isnull("resolved")).drop("resolved")
        )


def get_replay_status(warehouse: Warehouse) -> DataFrame:
    """Return the records from the latest quarantine build, each with a `resolved` flag."""
    return union_all(
        warehouse.read(table).select(
            *QUARANTINE_COLUMNS, lit(table == RESOLVED_TABLE).alias("resolved")
        )
        for table in (RESOLVED_TABLE, QUARANTINE)
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Revalidate quarantined records against the updated parent tables and report which are released."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    raw = dataset.feeds()
    if not warehouse.holds(QUARANTINE):
        write_silver_tables(warehouse, raw, [QUARANTINE])
    updates = {fk.parent: dataset.updates(fk.parent) for fk in FOREIGN_KEYS}
    replay_quarantine(warehouse, build_updated_silver(raw, updates))
    return get_replay_status(warehouse)
