"""Named rejection conditions, for jobs that report why a record failed validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tillworks.feeds import ITEMS, ORDERS, PRODUCTS, Feed, FeedTables
from tillworks.operators.joins import (
    POSITION,
    flag_parent,
    find_hot_keys,
    semi_join_parent,
    with_scan_position,
)
from tillworks.operators.sieve import (
    ParentReference,
    flag_valid_references,
    should_use_bloom_filter,
)
from tillworks.plans import rules
from tillworks.plans.silver import (
    FOREIGN_KEYS,
    ITEM_ORDER,
    ITEM_PRODUCT,
    ORDER_CUSTOMER,
    ForeignKey,
)


def with_parent_flags(
    df: DataFrame, feed: Feed, parents: FeedTables, raw: DataFrame | None = None
) -> DataFrame:
    """Add a flag per foreign key indicating whether a clean parent exists, for use by `get_fault_conditions`.

    If the `raw` source of `df` is given and is large, only rows with possibly invalid foreign keys are shuffled.
    """
    if raw is not None and should_use_bloom_filter(raw):
        return flag_valid_references(df, _references(raw, feed, parents))
    for fk in FOREIGN_KEYS:
        if fk.child == feed:
            df = flag_parent(
                df, parents.of(fk.parent), fk.parent.key, _flag_column_name(fk)
            )
    return df


def flag_batch_parents(
    batch_df: DataFrame, feed: Feed, parents: FeedTables
) -> DataFrame:
    """Like `with_parent_flags`, for a raw batch that is small relative to its parents and may be mostly duplicates.

    Each parent table is filtered to the batch's distinct keys before the join.
    For a large batch, only rows with possibly invalid foreign keys are shuffled.
    """
    df = with_scan_position(batch_df)
    if should_use_bloom_filter(batch_df):
        return flag_valid_references(
            df, _references(batch_df, feed, parents), salted=True
        ).drop(POSITION)
    for fk in FOREIGN_KEYS:
        if fk.child == feed:
            key = fk.parent.key
            referenced_parents = semi_join_parent(
                parents.of(fk.parent), batch_df.select(key).distinct(), key
            )
            df = flag_parent(
                df,
                referenced_parents,
                key,
                _flag_column_name(fk),
                find_hot_keys(batch_df, [key]),
            )
    return df.drop(POSITION)


def get_fault_conditions(feed: Feed) -> dict[str, Column]:
    """Return the rejection conditions for standardized rows with parent flags, by reason, most basic first."""
    conditions = {"null_key": isnull(feed.key)}
    if feed == PRODUCTS:
        conditions |= {
            "bad_price": ~rules.has_price(),
            "no_category": ~rules.has_category(),
        }
    elif feed == ORDERS:
        conditions |= {ORDER_CUSTOMER.reason: ~col(_flag_column_name(ORDER_CUSTOMER))}
    elif feed == ITEMS:
        conditions |= {
            "null_reference": isnull("order_id") | isnull("product_id"),
            ITEM_ORDER.reason: isnotnull("order_id")
            & ~col(_flag_column_name(ITEM_ORDER)),
            ITEM_PRODUCT.reason: isnotnull("product_id")
            & ~col(_flag_column_name(ITEM_PRODUCT)),
            "bad_quantity": ~rules.has_quantity(),
            "bad_unit_price": ~rules.has_unit_price(),
        }
    return conditions


def _references(
    raw: DataFrame, feed: Feed, parents: FeedTables
) -> dict[str, ParentReference]:
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == feed]
    return {
        _flag_column_name(fk): ParentReference(
            raw, parents.of(fk.parent), fk.parent.key
        )
        for fk in foreign_keys
    }


def _flag_column_name(fk: ForeignKey) -> str:
    return f"known_{fk.parent.key}"
