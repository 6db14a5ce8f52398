"""Audits of the rows dropped during cleaning, their rejection reasons and the revenue impact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PRODUCTS, Feed, FeedTables
from tillworks.functions import money
from tillworks.functions.dates import parse_date
from tillworks.functions.text import first_matching_label
from tillworks.operators.dedupe import (
    count_duplicates,
    drop_null_keys,
    deduplicate_by_key,
)
from tillworks.operators.joins import lookup, semi_join_parent, anti_join_parent
from tillworks.operators.sieve import split_duplicate_candidates
from tillworks.operators.tables import repeat_rows, union_all, union_labelled
from tillworks.plans import rules
from tillworks.plans.faults import get_fault_conditions, with_parent_flags
from tillworks.plans.gold import distinct_orders, revenue, join_order_totals, units_sold
from tillworks.plans.lines import build_sales_lines
from tillworks.plans.silver import (
    FOREIGN_KEYS,
    ITEM_ORDER,
    ITEM_PRODUCT,
    clean_feeds,
    get_clean_ids,
    clean_orders,
    build_quarantine,
    deduplicate_and_standardize,
)
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

ENTITIES = {CUSTOMERS: "customer", ORDERS: "order", PRODUCTS: "product"}

# Slash-separated dates are parsed as day-first only if month-first parsing fails.
LENIENT_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yy",
    "d.M.yyyy",
    "d-MMM-yyyy",
)


def dropped_table_name(feed: Feed) -> str:
    return f"dropped_{feed.name}"


def find_duplicate_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct rows of each duplicated id, with their occurrence count in `copies`."""
    duplicate_keys = (
        drop_null_keys(raw, [feed.key]).groupBy(feed.key).count().filter("count > 1")
    )
    return materialize(
        semi_join_parent(count_duplicates(raw, feed.key), duplicate_keys, feed.key)
    )


def find_dropped_rows(raw: DataFrame, feed: Feed, parents: FeedTables) -> DataFrame:
    """Return every raw row excluded from the silver table, with the first matching reason as `outcome`.

    Exact duplicates are collapsed into one row with a count, and only the dropped copies are expanded again.
    """
    unique_rows, candidates = split_duplicate_candidates(
        drop_null_keys(raw, [feed.key]), [feed.key]
    )
    duplicates = find_duplicate_records(candidates, feed)
    signed_counts = duplicates.unionByName(
        deduplicate_by_key(duplicates, feed.key).withColumn("copies", lit(-1))
    )
    extra_copies = signed_counts.groupBy(*raw.columns).agg(
        F.sum("copies").alias("copies")
    )
    dropped_by_reason = {
        "null_key": raw.filter(isnull(feed.key)),
        "duplicate": repeat_rows(extra_copies, "copies"),
    }

    deduped = (
        deduplicate_by_key(candidates, feed.key)
        .unionByName(unique_rows)
        .withColumn("as_delivered", struct(*raw.columns))
    )
    flagged = with_parent_flags(rules.standardize(deduped, feed), feed, parents, raw)
    rejected = flagged.select(
        "as_delivered.*",
        first_matching_label(get_fault_conditions(feed)).alias("outcome"),
    ).dropna(subset="outcome")
    return rejected.unionByName(union_labelled(dropped_by_reason, "outcome"))


def audit_row_outcomes(warehouse: Warehouse, raw: FeedTables) -> DataFrame:
    """Write each feed's dropped rows to the warehouse and return row counts by outcome."""
    parents = get_clean_ids(raw)

    def audit_feed(feed: Feed) -> DataFrame:
        num_dropped = warehouse.replace(
            dropped_table_name(feed), find_dropped_rows(raw.of(feed), feed, parents)
        )
        kept_counts = raw.of(feed).agg(
            lit("kept").alias("outcome"), (count("*") - num_dropped).alias("row_count")
        )
        drop_counts = (
            warehouse.read(dropped_table_name(feed))
            .groupBy("outcome")
            .agg(count("*").alias("row_count"))
        )
        return drop_counts.unionByName(kept_counts.filter(col("row_count") > 0))

    outcome_counts = run_concurrently(
        warehouse.spark, [partial(audit_feed, feed) for feed in FEEDS]
    )
    return union_labelled(
        {feed.raw_table: counts for feed, counts in zip(FEEDS, outcome_counts)},
        "table_name",
    )


def row_loss_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile every raw row as kept or dropped for one reason, including drops the quarantine does not record."""
    return audit_row_outcomes(
        warehouse or Warehouse.scratch(spark), Dataset(spark, data_dir).feeds()
    )


def find_deduplication_losses(
    raw: DataFrame, feed: Feed, parents: FeedTables
) -> DataFrame:
    """Find ids where the row kept by deduplication fails validation but a discarded row would pass."""
    duplicates = find_duplicate_records(
        split_duplicate_candidates(
            drop_null_keys(raw, [feed.key]), [feed.key]
        ).suspects,
        feed,
    )
    labelled = union_labelled(
        {"survivor": deduplicate_by_key(duplicates, feed.key), "any": duplicates},
        "role",
    )
    fault = first_matching_label(get_fault_conditions(feed))
    role = col("role")
    return (
        with_parent_flags(rules.standardize(labelled, feed), feed, parents)
        .groupBy(col(feed.key).alias("record_id"))
        .agg(
            F.max(when(role == "survivor", fault)).alias("survivor_fault"),
            F.sum(when((role == "any") & fault.isNull(), col("copies"))).alias(
                "valid_rows"
            ),
        )
        .dropna()
    )


def dedupe_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records lost only because deduplication kept an invalid row and discarded a valid one."""
    raw = Dataset(spark, data_dir).feeds()
    parents = get_clean_ids(raw)
    losses = {
        feed.raw_table: find_deduplication_losses(raw.of(feed), feed, parents)
        for feed in (PRODUCTS, ORDERS, ITEMS)
    }
    return union_labelled(losses, "table_name")


def parse_date_leniently(raw_date: Column) -> Column:
    """Parse a date using `LENIENT_DATE_FORMATS`, ignoring whitespace and any time component."""
    return parse_date(
        regexp_replace(raw_date, r"[ T]\d\d?:\d\d.*|[\s\xa0]", ""), LENIENT_DATE_FORMATS
    )


def find_undated_sales(raw: FeedTables) -> DataFrame:
    """Return the raw date, leniently parsed date and revenue of each order with sales but no valid date."""
    orders = clean_orders(
        raw.orders.withColumn("written_date", col("order_date")),
        get_clean_ids(raw).customers,
    )
    return join_order_totals(
        orders.filter(~rules.has_order_date()), clean_feeds(raw).for_join(ITEMS, ORDERS)
    ).select(
        "order_id",
        "written_date",
        parse_date_leniently(col("written_date")).alias("proposed_date"),
        money.round_amount("amount").alias("revenue"),
    )


def undated_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders excluded from the daily summary for lacking a valid date, each with a proposed date."""
    return find_undated_sales(Dataset(spark, data_dir).feeds())


def find_rejected_products(raw_products: DataFrame) -> DataFrame:
    """Return the catalog products rejected during cleaning, with their first `fault`."""
    rejected = deduplicate_and_standardize(raw_products, PRODUCTS).filter(
        ~rules.is_complete(PRODUCTS)
    )
    return rejected.select(
        "product_id",
        first_matching_label(get_fault_conditions(PRODUCTS)).alias("fault"),
    )


def summarize_broken_references(raw: FeedTables) -> DataFrame:
    """Count quarantine entries and distinct records by rejection reason and missing parent id."""
    return (
        build_quarantine(raw)
        .groupBy("rejection_reason", "related_id")
        .agg(count("*").alias("entries"), count_distinct("record_id").alias("records"))
    )


def classify_broken_references(raw: FeedTables) -> DataFrame:
    """Classify each broken foreign key as a null reference, an unknown parent or a parent rejected by cleaning."""
    # An order that is in the feed but not in silver can only have been rejected for a missing customer.
    delivered_orders = raw.orders.select(
        "order_id", lit("order_lacks_customer")
    ).distinct()
    rejected_products = find_rejected_products(raw.products).select(
        "product_id", concat(lit("product_"), "fault")
    )
    cascades = union_labelled(
        {
            ITEM_ORDER.reason: delivered_orders.toDF("related_id", "cascade"),
            ITEM_PRODUCT.reason: rejected_products.toDF("related_id", "cascade"),
        },
        "rejection_reason",
    )
    cause = coalesce(
        "cascade",
        first_matching_label(
            {"null_reference": isnull("related_id")}, "unknown_parent"
        ),
    )
    broken_refs = summarize_broken_references(raw).join(
        cascades, ["rejection_reason", "related_id"], "left"
    )
    return broken_refs.select(
        "rejection_reason",
        "related_id",
        cause.alias("root_cause"),
        "entries",
        "records",
    )


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the root cause of each quarantined foreign key, such as an undelivered or rejected parent."""
    return classify_broken_references(Dataset(spark, data_dir).feeds())


def find_mistyped_references(raw: FeedTables) -> DataFrame:
    """Find broken foreign keys that match exactly one valid id when case and whitespace are ignored."""

    def normalize_id(column: str) -> Column:
        return upper(regexp_replace(column, r"(?U)\s", "")).alias("folded_id")

    parents = get_clean_ids(raw)
    parent_ids = {fk.reason: parents.of(fk.parent).toDF("id") for fk in FOREIGN_KEYS}
    unambiguous_ids = (
        union_labelled(parent_ids, "rejection_reason")
        .groupBy("rejection_reason", normalize_id("id"))
        .agg(F.min("id").alias("suggested_id"), count("*").alias("ids"))
        .filter(col("ids") == 1)
    )
    broken_refs = summarize_broken_references(raw).select(
        "*", normalize_id("related_id")
    )
    suggestions = lookup(
        broken_refs, unambiguous_ids, ["rejection_reason", "folded_id"]
    )
    return suggestions.select(
        "rejection_reason", "related_id", "suggested_id", "entries", "records"
    )


def quarantine_repair_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for quarantined foreign keys that differ from a valid id only in case or whitespace."""
    return find_mistyped_references(Dataset(spark, data_dir).feeds())


def compute_blocked_revenue(raw: FeedTables) -> DataFrame:
    """Aggregate items rejected only because of their product. Fixing the product would add exactly these sales."""
    parents = get_clean_ids(raw)
    complete_items = deduplicate_and_standardize(raw.order_items, ITEMS).filter(
        rules.is_complete(ITEMS)
    )
    unmatched_items = anti_join_parent(
        drop_null_keys(complete_items, ["product_id"]), parents.products, "product_id"
    )
    blocked_items = semi_join_parent(unmatched_items, parents.orders, "order_id")
    totals = blocked_items.groupBy("product_id").agg(
        count("*").alias("blocked_items"),
        distinct_orders().alias("blocked_orders"),
        units_sold().alias("blocked_units"),
        revenue().alias("blocked_revenue"),
    )
    cause = coalesce("fault", lit("unknown_product")).alias("cause")
    return totals.join(
        find_rejected_products(raw.products), "product_id", "left"
    ).select("product_id", cause, *totals.columns[1:])


def blocked_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales excluded from the summaries per missing or invalid product, to help prioritize fixes."""
    return compute_blocked_revenue(Dataset(spark, data_dir).feeds())


def find_unsold_records(raw: FeedTables) -> DataFrame:
    """Find silver records with no sales. Unioning and counting id occurrences avoids two joins per entity."""
    silver = clean_feeds(raw)

    def build_entity_key(feed: Feed) -> Column:
        return struct(
            lit(ENTITIES[feed]).alias("entity"), col(feed.key).alias("record_id")
        )

    def extract_entity_keys(df: DataFrame, flag_column: str, *feeds: Feed) -> DataFrame:
        return df.select(
            inline(array(*map(build_entity_key, feeds))), lit(True).alias(flag_column)
        )

    occurrences = union_all(
        [
            *[extract_entity_keys(silver.of(feed), "clean", feed) for feed in ENTITIES],
            *[
                extract_entity_keys(raw.of(fk.child), "named", fk.parent)
                for fk in FOREIGN_KEYS
            ],
            extract_entity_keys(build_sales_lines(silver), "sold", *ENTITIES),
        ]
    )
    is_unsold = (count("clean") > 0) & (count("sold") == 0)
    counts = occurrences.groupBy("entity", "record_id").agg(
        count("named").alias("raw_references"), is_unsold.alias("idle")
    )
    return counts.filter("idle").drop("idle")


def records_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver customers, orders and products absent from every summary, with their raw reference counts."""
    return find_unsold_records(Dataset(spark, data_dir).feeds())
