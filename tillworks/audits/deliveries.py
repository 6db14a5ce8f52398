"""Pre-load checks on incoming data. A full refresh overwrites every table, even if the delivery is bad."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.changes.upsert import get_updated_records, build_updated_silver
from tillworks.feeds import FEEDS, Feed, FeedTables
from tillworks.operators.diff import compare_versions
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_preceding
from tillworks.operators.sieve import (
    sieve_of,
    split_by_bloom_filters,
    split_join_candidates,
    should_use_bloom_filter,
)
from tillworks.operators.tables import union_all, union_labelled
from tillworks.plans.rules import RULES, clean_value
from tillworks.plans.silver import (
    FOREIGN_KEYS,
    ComputedSilverTables,
    load_silver,
    build_duplicate_id_filters,
)
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize

_NUMBERED_ID_PATTERN = r"\A([A-Z]*+)(\d{1,18})\z"


def count_defects(df: DataFrame, feed: Feed) -> DataFrame:
    """Count each column's 'missing' (null) and 'unusable' (nulled by cleaning) values in a single scan."""
    counts = {(name, "missing"): count_if(isnull(name)) for name in feed.columns}
    counts |= {
        (name, "unusable"): F.count(name) - F.count(clean_value(feed, name))
        for name in RULES[feed]
    }
    metrics = [
        struct(
            lit(name).alias("column_name"),
            lit(defect).alias("defect"),
            count.alias("defects"),
        )
        for (name, defect), count in counts.items()
    ]
    return df.agg(array(*metrics).alias("cells"), F.count("*").alias("rows")).select(
        inline("cells"), "rows"
    )


def detect_defect_drift(
    baseline: FeedTables, recent: FeedTables, max_z_score: float = 4.0
) -> DataFrame:
    """Compare defect rates between the baseline and recent feeds using a two-proportion z-test."""

    def compute_defect_rates(tables: FeedTables, side: str) -> DataFrame:
        counts = union_labelled(
            {feed.raw_table: count_defects(tables.of(feed), feed) for feed in FEEDS},
            "table_name",
        )
        return counts.withColumn(f"{side}_rate", try_divide("defects", "rows")).alias(
            side
        )

    join_keys = ["table_name", "column_name", "defect"]
    pooled_rate = expr(
        "try_divide(baseline.defects + recent.defects, baseline.rows + recent.rows)"
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, baseline.rows) + try_divide(1, recent.rows)")
    )
    z_score = try_divide(col("recent_rate") - col("baseline_rate"), sqrt(variance))
    return (
        compute_defect_rates(baseline, "baseline")
        .join(compute_defect_rates(recent, "recent"), join_keys)
        .select(*join_keys, "baseline_rate", "recent_rate", z_score.alias("z_score"))
        .withColumn("drifted", zeroifnull(F.abs("z_score")) > max_z_score)
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in each column's missing and unusable rates between the full feed and its updates."""
    dataset = Dataset(spark, data_dir)
    return detect_defect_drift(
        dataset.feeds(),
        FeedTables(lambda feed: dataset.updates(feed).filter("NOT is_deleted")),
    )


def find_missing_id_ranges(raw: FeedTables) -> DataFrame:
    """Find gaps in the sequence of delivered ids for each prefix, such as 'O' in 'O1042'.

    `raw_references` counts the rows in other feeds that reference an id in the gap. Any such row shows that
    the record was lost in transit rather than never issued.

    Ids are aggregated into 64-bit bitmaps, so no step has to hold one row per id. Only the contiguous
    ranges of delivered ids and the referenced but missing ids are sorted.
    """

    def parse_ids(df: DataFrame, feed: Feed, delivered: bool) -> DataFrame:
        prefix, digits = (
            regexp_extract(feed.key, _NUMBERED_ID_PATTERN, group) for group in (1, 2)
        )
        return df.select(
            lit(feed.raw_table).alias("table_name"),
            prefix.alias("prefix"),
            nullif(digits, lit("")).cast("bigint").alias("number"),
            lit(delivered).alias("delivered"),
        )

    delivered_ids = [parse_ids(raw.of(feed), feed, True) for feed in FEEDS]
    referenced_ids = [
        parse_ids(raw.of(fk.child), fk.parent, False) for fk in FOREIGN_KEYS
    ]
    sequence_keys = ["table_name", "prefix"]
    bit = expr("shiftleft(1L, int(number % 64))")
    id_keys = [*sequence_keys, "number"]
    bitmaps = materialize(
        union_all(delivered_ids + referenced_ids)
        .groupBy(*sequence_keys, expr("number - number % 64 AS base"))
        .agg(
            bit_or(when(col("delivered"), bit).otherwise(0)).alias("own"),
            bit_or(bit).alias("mentioned"),
        )
    )
    id_ranges = bitmaps.select(
        *sequence_keys,
        _decode_bitmap("own & ~shiftleft(own, 1)").alias("number"),
        _decode_bitmap("own & ~shiftrightunsigned(own, 1)").alias("run_end"),
    ).selectExpr(
        *sequence_keys,
        "inline(arrays_zip(number, run_end))",
        "true AS delivered",
        "0L AS mentions",
    )
    missing = materialize(
        bitmaps.select(
            *sequence_keys, explode(_decode_bitmap("mentioned & ~own")).alias("number")
        )
    )
    candidates = split_join_candidates(
        union_all(referenced_ids), missing, id_keys
    ).suspects
    ref_counts = candidates.groupBy(*id_keys, "delivered").agg(
        F.count("*").alias("mentions")
    )
    combined = materialize(
        union_all(
            [
                id_ranges,
                lookup(ref_counts, missing, id_keys, "left_semi", nulls_match=True),
            ]
        )
    )
    return (
        with_preceding(
            combined,
            sequence_keys,
            ["number"],
            maxima={"last_delivered": col("run_end")},
        )
        .filter("number > last_delivered + int(delivered)")
        .groupBy(*sequence_keys, (col("last_delivered") + 1).alias("first_missing"))
        .agg(
            (F.max(when(col("delivered"), col("number"))) - 1).alias("last_missing"),
            F.sum("mentions").alias("raw_references"),
        )
        .filter(isnotnull("last_missing"))
    )


def _decode_bitmap(bitmap_expr: str) -> Column:
    """Decode a bitmap's set bits into an ascending array of numbers. The lowest bit represents `base`."""
    return expr(
        f"filter(sequence(base, base + 63), number -> getbit({bitmap_expr}, int(number - base)) = 1)"
    )


def id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the feeds' sequential ids to detect rows missing from a delivery."""
    return find_missing_id_ranges(Dataset(spark, data_dir).feeds())


def compare_clean_tables(
    old: FeedTables, new: FeedTables, updates: Mapping[Feed, DataFrame] | None = None
) -> DataFrame:
    """Count added, removed, unchanged and changed records per silver table, grouped by changed columns.

    If both versions are `ComputedSilverTables` and differ only by `updates`, a record can change only if it was
    updated or its parent was added or removed. All other records are counted as unchanged during the scan.
    """
    change_columns = ["change_type", "changed_columns"]
    diffs = {}
    change_counts = {}
    for feed in FEEDS:
        if updates is None:
            records = compare_versions(old.of(feed), new.of(feed), feed.key)
        else:
            changed_ids = {feed.key: updates[feed]}
            for parent in (fk.parent for fk in FOREIGN_KEYS if fk.child == feed):
                changed_ids[parent.key] = diffs[parent].filter(
                    "change_type IN ('added', 'removed')"
                )
            tasks = [
                partial(old.of, feed),
                *[partial(sieve_of, ids, [key]) for key, ids in changed_ids.items()],
            ]
            old_df, *filters = run_concurrently(updates[feed].sparkSession, tasks)
            unchanged = split_by_bloom_filters(old_df, *filters).clear.select(
                lit("unchanged").alias("change_type")
            )
            old_candidates = old.held_back(feed, *filters)
            new_candidates = new.held_back(feed, *filters)
            diff = compare_versions(old_candidates, new_candidates, feed.key).select(
                feed.key, *change_columns
            )
            diffs[feed] = (
                materialize(diff)
                if any(fk.parent == feed for fk in FOREIGN_KEYS)
                else diff
            )
            records = union_all([diffs[feed], unchanged])
        change_counts[feed.silver_table] = records.groupBy(*change_columns).agg(
            F.count("*").alias("records")
        )
    return union_labelled(change_counts, "table_name")


def next_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the updates and report their impact on the silver tables, including cascading changes."""
    dataset = Dataset(spark, data_dir)
    raw = dataset.feeds()
    updates = {feed: dataset.updates(feed) for feed in FEEDS}
    duplicate_filters = build_duplicate_id_filters(raw)
    old = load_silver(spark, data_dir, duplicate_filters)
    new = build_updated_silver(
        raw, updates, get_updated_records(raw, updates, duplicate_filters)
    )
    # Persisted silver tables may be older than the feeds, so any of their records can differ.
    incremental = isinstance(old, ComputedSilverTables) and any(
        should_use_bloom_filter(raw.of(feed)) for feed in FEEDS
    )
    return compare_clean_tables(old, new, updates if incremental else None)
