"""Silver layer: deduplicated, standardized tables with referential integrity, and a quarantine for orphans.

Deduplication runs before validation, so a record is rejected if its retained row is invalid, even
if one of its duplicates was valid. Rejection cascades from customers to orders, and from orders and
products to items.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PRODUCTS, Feed, FeedTables
from tillworks.operators.dedupe import drop_null_keys, deduplicate_with_bloom_filter
from tillworks.operators.joins import (
    fits_broadcast,
    lookup,
    semi_join_parent,
    anti_join_parent,
)
from tillworks.operators.sieve import (
    ParentReference,
    DuplicateFilterProvider,
    BloomFilter,
    build_duplicate_key_filter,
    split_by_bloom_filters,
    filter_valid_references,
    should_use_bloom_filter,
)
from tillworks.operators.tables import with_audit_timestamp, count_table_rows, union_all
from tillworks.plans import rules
from tillworks.plans.bronze import read_bronze_tables
from tillworks.session import once, run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.warehouse import Warehouse

QUARANTINE = "silver_quarantine"
QUARANTINE_COLUMNS = ["record_id", "related_id", "rejection_reason", "source_table"]
SILVER_TABLES = (*[feed.silver_table for feed in FEEDS], QUARANTINE)
SILVER_TIMESTAMP_COLUMN = "silver_timestamp"
QUARANTINE_TIMESTAMP_COLUMN = "quarantine_timestamp"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `child` to `parent`. The child column has the same name as the parent's primary key."""

    child: Feed
    parent: Feed
    quarantines_null: bool

    @property
    def reason(self) -> str:
        return f"invalid_{self.parent.key}"


ORDER_CUSTOMER = ForeignKey(ORDERS, CUSTOMERS, quarantines_null=True)
ITEM_ORDER = ForeignKey(ITEMS, ORDERS, quarantines_null=False)
ITEM_PRODUCT = ForeignKey(ITEMS, PRODUCTS, quarantines_null=False)
FOREIGN_KEYS = (ORDER_CUSTOMER, ITEM_ORDER, ITEM_PRODUCT)

# Creates a `ParentReference`. Steps that share a cached factory compute a foreign key's unmatched ids only once.
ReferenceFactory = Callable[[DataFrame, DataFrame, str], ParentReference]


def deduplicate_and_standardize(
    raw: DataFrame, feed: Feed, duplicate_filters: DuplicateFilterProvider | None = None
) -> DataFrame:
    """Return one standardized row per id, before validation."""
    return rules.standardize(
        deduplicate_with_bloom_filter(raw, feed.key, duplicate_filters), feed
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return every customer with a non-null id. Invalid attributes become null and never cause rejection."""
    return deduplicate_and_standardize(raw, CUSTOMERS)


def clean_products(
    raw: DataFrame, duplicate_filters: DuplicateFilterProvider | None = None
) -> DataFrame:
    """Return the products that have a category and a positive price."""
    return deduplicate_and_standardize(raw, PRODUCTS, duplicate_filters).filter(
        rules.is_complete(PRODUCTS)
    )


def clean_orders(
    raw: DataFrame,
    customers: DataFrame,
    reference_factory: ReferenceFactory = ParentReference,
) -> DataFrame:
    """Return the orders of known customers. Orders with an unparseable date are kept with a null date."""
    return filter_valid_references(
        deduplicate_and_standardize(raw, ORDERS),
        reference_factory(raw, customers, CUSTOMERS.key),
    )


def clean_order_items(
    raw: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    reference_factory: ReferenceFactory = ParentReference,
) -> DataFrame:
    """Return the items that have a valid quantity and unit price and reference a clean product and order."""
    complete_items = deduplicate_and_standardize(raw, ITEMS).filter(
        rules.is_complete(ITEMS)
    )
    return filter_valid_references(
        complete_items,
        reference_factory(raw, products, PRODUCTS.key),
        reference_factory(raw, orders, ORDERS.key),
    )


def clean_table(
    raw: FeedTables,
    feed: Feed,
    parents: FeedTables,
    reference_factory: ReferenceFactory = ParentReference,
) -> DataFrame:
    """Clean one feed, validating its foreign keys against the clean `parents`."""
    if feed == ORDERS:
        return clean_orders(raw.orders, parents.customers, reference_factory)
    if feed == ITEMS:
        return clean_order_items(
            raw.order_items, parents.orders, parents.products, reference_factory
        )
    return (
        clean_customers(raw.customers)
        if feed == CUSTOMERS
        else clean_products(raw.products)
    )


def build_duplicate_id_filters(raw: FeedTables) -> dict[Feed, DuplicateFilterProvider]:
    """Return a provider of duplicate-id Bloom filters per feed. Each is built once, on first use."""

    def build_filters(feed: Feed) -> list[BloomFilter]:
        return [
            build_duplicate_key_filter(
                drop_null_keys(raw.of(feed), [feed.key]), [feed.key]
            )
        ]

    return {feed: once(partial(build_filters, feed)) for feed in FEEDS}


def get_clean_ids(
    raw: FeedTables,
    duplicate_filters: Mapping[Feed, DuplicateFilterProvider] | None = None,
) -> FeedTables:
    """Return the ids of the clean tables, reading only the columns that affect whether a record is kept."""
    duplicate_filters = duplicate_filters or build_duplicate_id_filters(raw)

    def compute_ids(feed: Feed) -> DataFrame:
        if feed == CUSTOMERS:
            return drop_null_keys(raw.customers, [feed.key]).select(feed.key).distinct()
        if feed == ORDERS:
            # customer_id is the first deduplication tie-breaker, so no other column affects which customer is kept.
            order_keys = deduplicate_with_bloom_filter(
                raw.orders.select(feed.key, CUSTOMERS.key),
                feed.key,
                duplicate_filters[feed],
            )
            return filter_valid_references(
                order_keys,
                ParentReference(raw.orders, clean_ids.customers, CUSTOMERS.key),
            ).select(feed.key)
        if feed == PRODUCTS:
            return clean_products(raw.products, duplicate_filters[feed]).select(
                feed.key
            )
        return clean_table(raw, feed, clean_ids).select(feed.key)

    clean_ids = FeedTables(compute_ids)
    return clean_ids


class SilverTables(FeedTables):
    """The four clean tables."""

    def for_join(self, feed: Feed, *parents: Feed) -> DataFrame:
        """Return a clean table for a job that inner-joins it to the clean `parents`.

        The join itself enforces those foreign keys, so the result may still contain rows that violate only them.
        """
        return self.of(feed)

    def links(self, feed: Feed) -> DataFrame:
        """Return cheap-to-scan rows covering every foreign key value in the table, including its `for_join` rows."""
        return self.of(feed)


class ComputedSilverTables(SilverTables):
    """Clean tables computed on the fly from deduplicated raw rows. No parent is joined twice.

    `delivered` holds the `records` before deduplication, where foreign keys are cheaper to scan.
    """

    def __init__(
        self,
        records: FeedTables,
        parent_ids: FeedTables | None = None,
        delivered: FeedTables | None = None,
    ):
        super().__init__(self.for_join)
        self._records = records
        self._parent_ids = parent_ids or self
        self._delivered = delivered or records
        self._refer = cache(ParentReference)

    def for_join(self, feed: Feed, *parents: Feed) -> DataFrame:
        df = rules.standardize(self._records.of(feed), feed).filter(
            rules.is_complete(feed)
        )
        return filter_valid_references(df, *self._references(feed, parents))

    def links(self, feed: Feed) -> DataFrame:
        return self._delivered.of(feed)

    def held_back(self, feed: Feed, *bloom_filters: BloomFilter) -> DataFrame:
        """Return the clean rows whose ids or foreign keys match the Bloom filters. Only matching rows are cleaned."""
        df = rules.standardize(
            split_by_bloom_filters(self._records.of(feed), *bloom_filters).suspects,
            feed,
        ).filter(rules.is_complete(feed))
        for reference in self._references(feed):
            df = semi_join_parent(df, reference.parents, reference.key)
        return df

    def _references(
        self, feed: Feed, skipped_parents: Collection[Feed] = ()
    ) -> list[ParentReference]:
        return [
            self._refer(
                self._delivered.of(feed), self._parent_ids.of(fk.parent), fk.parent.key
            )
            for fk in FOREIGN_KEYS
            if fk.child == feed and fk.parent not in skipped_parents
        ]


def clean_feeds(
    raw: FeedTables,
    duplicate_filters: Mapping[Feed, DuplicateFilterProvider] | None = None,
) -> SilverTables:
    """Return clean tables that are computed from the raw feeds on each read."""
    duplicate_filters = duplicate_filters or build_duplicate_id_filters(raw)
    records = FeedTables(
        lambda feed: deduplicate_with_bloom_filter(
            raw.of(feed), feed.key, duplicate_filters[feed]
        )
    )
    return ComputedSilverTables(records, get_clean_ids(raw, duplicate_filters), raw)


def load_silver(
    spark: SparkSession,
    data_dir: str,
    duplicate_filters: Mapping[Feed, DuplicateFilterProvider] | None = None,
) -> SilverTables:
    """Load the silver tables stored in `data_dir`, or compute them from its raw feeds if any is missing."""
    dataset = Dataset(spark, data_dir)
    if all(dataset.holds(feed.silver_table) for feed in FEEDS):
        return SilverTables(
            lambda feed: dataset.table(feed.silver_table).select(*feed.columns)
        )
    return clean_feeds(dataset.feeds(), duplicate_filters)


def find_orphans(raw: DataFrame, parents: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the raw rows, including duplicates, whose foreign key matches no clean parent."""
    child_df = raw if fk.quarantines_null else drop_null_keys(raw, [fk.parent.key])
    return anti_join_parent(child_df, parents, fk.parent.key, salted=True)


def to_quarantine_records(rejected_df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Project rejected rows to the quarantine schema, identifying each record and its invalid foreign key."""
    return rejected_df.select(
        col(fk.child.key).cast("string").alias("record_id"),
        col(fk.parent.key).cast("string").alias("related_id"),
        lit(fk.reason).alias("rejection_reason"),
        lit(fk.child.bronze_table).alias("source_table"),
    )


def build_quarantine(
    raw: FeedTables,
    parents: FeedTables | None = None,
    reference_factory: ReferenceFactory = ParentReference,
) -> DataFrame:
    """Build one entry per raw row and foreign key violation. Rows rejected for other reasons are not recorded.

    Unmatched ids are first found among the distinct foreign key values. If they fit in a broadcast, the raw
    rows are joined without a shuffle. Otherwise a Bloom filter prunes large tables before the shuffle.
    """
    parents = parents or get_clean_ids(raw)

    def build_entries(fk: ForeignKey) -> DataFrame:
        child_df, key = raw.of(fk.child), fk.parent.key
        reference = reference_factory(child_df, parents.of(fk.parent), key)
        salted = not fits_broadcast(reference.broken())
        if salted and should_use_bloom_filter(child_df):
            child_df = split_by_bloom_filters(child_df, reference.sieve()).suspects
        return to_quarantine_records(
            lookup(
                child_df,
                reference.broken(),
                key,
                "left_semi",
                fk.quarantines_null,
                salted,
            ),
            fk,
        )

    return union_all(
        run_concurrently(
            raw.orders.sparkSession, [partial(build_entries, fk) for fk in FOREIGN_KEYS]
        )
    )


def read_silver(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a silver table without its audit timestamps."""
    return warehouse.read(feed.silver_table).select(*feed.columns)


def read_silver_tables(warehouse: Warehouse) -> SilverTables:
    return SilverTables(partial(read_silver, warehouse))


def write_silver(
    warehouse: Warehouse, feed: Feed, df: DataFrame, run_time: datetime | None = None
) -> int:
    return warehouse.replace(
        feed.silver_table, with_audit_timestamp(df, SILVER_TIMESTAMP_COLUMN, run_time)
    )


def write_silver_tables(
    warehouse: Warehouse,
    raw: FeedTables,
    tables: Collection[str] = SILVER_TABLES,
    run_time: datetime | None = None,
) -> None:
    """Overwrite the given silver tables, parents first.

    Children are validated against the newly written parents. A parent not in `tables` is cleaned on
    the fly, and its stored table is neither read nor modified.
    """
    stored_tables = read_silver_tables(warehouse)
    computed_ids = get_clean_ids(raw)
    parents = FeedTables(
        lambda feed: (
            stored_tables if feed.silver_table in tables else computed_ids
        ).of(feed)
    )
    reference_factory = cache(ParentReference)

    def write_table(feed: Feed) -> None:
        write_silver(
            warehouse,
            feed,
            clean_table(raw, feed, parents, reference_factory),
            run_time,
        )

    def write_quarantine() -> None:
        warehouse.replace(
            QUARANTINE,
            with_audit_timestamp(
                build_quarantine(raw, parents, reference_factory),
                QUARANTINE_TIMESTAMP_COLUMN,
                run_time,
            ),
        )

    def build_tasks(*feeds: Feed) -> dict[str, Callable[[], None]]:
        return {feed.silver_table: partial(write_table, feed) for feed in feeds}

    for step in (
        build_tasks(CUSTOMERS, PRODUCTS),
        build_tasks(ORDERS),
        {**build_tasks(ITEMS), QUARANTINE: write_quarantine},
    ):
        run_concurrently(
            warehouse.spark, [task for table, task in step.items() if table in tables]
        )


def run_silver(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Rebuild an environment's five silver tables from its stored bronze tables."""
    write_silver_tables(warehouse, read_bronze_tables(warehouse), run_time=run_time)


def build_silver_report(warehouse: Warehouse, raw: FeedTables) -> DataFrame:
    """Report the row count, source row count and quarantine entry count for each silver table."""
    quarantine_df = warehouse.read(QUARANTINE)
    tables_by_metric = {
        "row_count": {table: warehouse.read(table) for table in SILVER_TABLES},
        "source_row_count": {feed.silver_table: raw.of(feed) for feed in FEEDS},
        "quarantine_entries": {
            feed.silver_table: quarantine_df.filter(
                col("source_table") == feed.bronze_table
            )
            for feed in FEEDS
        },
    }
    counts = union_all(
        count_table_rows(tables).withColumnRenamed("row_count", name)
        for name, tables in tables_by_metric.items()
    )
    return counts.groupBy("table_name").agg(
        *[F.max(name).alias(name) for name in tables_by_metric]
    )


def _write_and_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, feed: Feed
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    write_silver_tables(
        warehouse, Dataset(spark, data_dir).feeds(), [feed.silver_table]
    )
    return read_silver(warehouse, feed)


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return deduplicated customers with standardized names, locations, dates and ages."""
    return _write_and_read(spark, data_dir, warehouse, CUSTOMERS)


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return deduplicated products, excluding those without a valid price or a category."""
    return _write_and_read(spark, data_dir, warehouse, PRODUCTS)


def silver_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the orders of known customers, with standardized dates, statuses and labels."""
    return _write_and_read(spark, data_dir, warehouse, ORDERS)


def silver_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the items that have a valid order, product, quantity and unit price."""
    return _write_and_read(spark, data_dir, warehouse, ITEMS)


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return quarantine entries for raw orders and items that reference a missing or rejected parent."""
    warehouse = warehouse or Warehouse.scratch(spark)
    write_silver_tables(warehouse, Dataset(spark, data_dir).feeds(), [QUARANTINE])
    return warehouse.read(QUARANTINE).select(*QUARANTINE_COLUMNS)


def silver_transform(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all five silver tables and report their row counts alongside those of the source feeds."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = Dataset(spark, data_dir).feeds()
    write_silver_tables(warehouse, raw)
    return build_silver_report(warehouse, raw)
