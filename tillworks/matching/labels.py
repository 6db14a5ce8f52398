"""Propose aliases for the cleaning rules by finding cleaned labels that look like variants of another label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tillworks.audits.raw_feeds import profile_label_mappings
from tillworks.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillworks.functions.match_keys import label_key, strip_notes
from tillworks.operators.dedupe import dedupe_by_key
from tillworks.operators.edit_distance import find_similar_texts
from tillworks.operators.joins import lookup
from tillworks.operators.tables import union_labelled
from tillworks.plans import rules
from tillworks.plans.silver import clean_customers, deduplicate_and_standardize
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize

STANDARD_LABELS = {
    "country": list(rules.COUNTRY_ALIASES),
    "category": sorted(set(rules.CATEGORY_KEYWORDS.values())),
    "status": list(rules.KNOWN_STATUSES),
    "payment_method": list(rules.PAYMENT_ALIASES),
    "shipping_city": list(rules.SHIPPING_CITY_ALIASES),
}
CITY_COLUMNS = ("city", "shipping_city")
# Match keys of labels that represent a missing value.
PLACEHOLDER_KEYS = ("", "na", "none", "null", "unknown")

LETTERS_PER_TYPO = 4
MIN_SUPPORT = 3
# A typo must be at least this many times rarer than the intended label. Similar valid labels seldom differ this much.
TYPO_FREQUENCY_RATIO = 10


def profile_labels(mappings: DataFrame) -> DataFrame:
    """Return the match `key` and `standing` per column and cleaned label. The highest `standing` is preferred."""
    is_standard = coalesce(
        *[
            when(col("column_name") == name, col("label").isin(values))
            for name, values in STANDARD_LABELS.items()
        ],
        lit(False),
    )
    return (
        mappings.groupBy("column_name", col("clean_value").alias("label"))
        .agg(F.sum("row_count").alias("rows"))
        .filter(isnotnull("label"))
        .select(
            "column_name",
            "label",
            label_key(col("label")).alias("key"),
            struct(is_standard.alias("standard"), "rows", "label").alias("standing"),
        )
    )


def propose_by_spelling(labels: DataFrame) -> dict[str, DataFrame]:
    """Propose aliases based on equal match keys, pasted notes and typos.

    Typo matching requires the same first letter and skips cities, whose real names are often similar.
    A standard label truncated by one letter is proposed regardless of its frequency.
    """
    preferred_labels = labels.groupBy("column_name", "key").agg(
        F.max("standing").alias("target")
    )

    def match_to_preferred(keyed_labels: DataFrame) -> DataFrame:
        return lookup(keyed_labels, preferred_labels, ["column_name", "key"]).filter(
            "target > standing"
        )

    similar_keys = find_similar_texts(
        labels.filter(~col("column_name").isin(*CITY_COLUMNS)), ["column_name"], "key"
    )
    neighbours = similar_keys.selectExpr(
        "column_name",
        "distance",
        "stack(2, text_a, text_b, text_b, text_a) AS (key, other)",
    )
    is_rare = f"{TYPO_FREQUENCY_RATIO} * standing.rows <= target.rows"
    is_typo = f"{LETTERS_PER_TYPO} * distance <= least(length(own), length(key)) AND left(own, 1) = left(key, 1)"
    is_truncated = "target.standard AND distance = 1 AND startswith(key, own)"
    typo_candidates = lookup(
        labels, neighbours, ["column_name", "key"]
    ).withColumnsRenamed({"key": "own", "other": "key"})
    without_notes = labels.withColumn("own", col("key")).withColumn(
        "key", label_key(strip_notes(col("label")))
    )
    return {
        "same_letters": match_to_preferred(labels),
        "similar_spelling": match_to_preferred(typo_candidates).filter(
            f"{is_rare} AND {is_typo} OR {is_truncated}"
        ),
        "pasted_note": match_to_preferred(without_notes.filter("key != own")).filter(
            is_rare
        ),
    }


def propose_by_location(
    labels: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Propose an alias when at least two thirds of a city's customers share another city in the other city column."""
    addresses = lookup(
        orders, customers.select("customer_id", "city"), "customer_id"
    ).selectExpr(
        "customer_id",
        "stack(2, 'city', city, shipping_city, 'shipping_city', shipping_city, city) AS (column_name, label, other)",
    )
    group_cols = ["column_name", "label"]
    customer_counts = materialize(
        addresses.dropna()
        .groupingSets([[*group_cols, "other"], group_cols], *group_cols, "other")
        .agg(count_distinct("customer_id").alias("customers"))
    )
    totals = customer_counts.groupBy(*group_cols).agg(
        F.max("customers").alias("everyone"),
        expr("sum(if(other = label, customers, 0)) AS loyal"),
    )
    candidates = lookup(customer_counts, totals, group_cols).filter(
        f"other != label AND customers >= {MIN_SUPPORT} AND 3 * customers >= 2 * everyone AND 3 * loyal <= everyone"
    )
    targets = labels.selectExpr("column_name", "label AS other", "standing AS target")
    return lookup(
        labels.join(candidates, group_cols), targets, ["column_name", "other"]
    )


def propose_aliases(
    labels: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return at most one alias proposal per non-standard label. Placeholders are mapped to null."""
    is_placeholder = col("key").isin(*PLACEHOLDER_KEYS)
    non_placeholders = labels.filter(~is_placeholder)
    proposals = union_labelled(
        {
            **propose_by_spelling(non_placeholders),
            "same_customers": propose_by_location(non_placeholders, customers, orders),
            "placeholder": labels.filter(is_placeholder),
        },
        "evidence",
    )
    best_proposals = dedupe_by_key(
        proposals.filter("NOT standing.standard"),
        ["column_name", "label"],
        [desc("target"), asc("evidence")],
    )
    return best_proposals.selectExpr(
        "column_name",
        "label",
        "target.label AS proposed_label",
        "evidence",
        "standing.rows AS label_rows",
        "target.rows AS proposed_label_rows",
    )


def label_alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country, city, category, status and payment method aliases that are missing from the static lists."""
    read_feed = Dataset(spark, data_dir).feed
    labels = materialize(
        profile_labels(
            profile_label_mappings(
                {feed: read_feed(feed) for feed in (CUSTOMERS, PRODUCTS, ORDERS)}
            )
        )
    )
    return propose_aliases(
        labels,
        clean_customers(read_feed(CUSTOMERS)),
        deduplicate_and_standardize(read_feed(ORDERS), ORDERS),
    )
