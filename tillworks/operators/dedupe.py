"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, xxhash64

from tillworks.operators.sieve import DuplicateFilterProvider, merge_duplicates


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the keys is null."""
    return rows.filter(reduce(and_, [col(key).isNotNull() for key in keys]))


def window_by_key(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys`.

    Spark sorts on an eight-byte prefix of the first column and compares whole rows only on a tie.
    IDs share a common prefix, so a leading hash makes the window's sorts much cheaper.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(window_by_key(keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def dedupe_order(columns: Sequence[str]) -> list[Column]:
    """Return the tie-breaking order for rows with the same key: each column ascending, nulls last."""
    return [asc_nulls_last(f"`{name}`") for name in columns]


def dedupe_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key. By default, order by all non-key columns so the result is deterministic."""
    order_by = order_by or dedupe_order(
        [name for name in rows.columns if name not in keys] or keys
    )
    return top_n_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key, selected before any of its values are validated."""
    return dedupe_by_key(drop_null_keys(rows, [key]), [key])


def deduplicate_with_bloom_filter(
    rows: DataFrame, key: str, filter_provider: DuplicateFilterProvider | None = None
) -> DataFrame:
    """Apply `deduplicate_by_key` to a stored table, shuffling only rows whose key may be duplicated."""
    return merge_duplicates(
        drop_null_keys(rows, [key]),
        [key],
        lambda candidates: deduplicate_by_key(candidates, key),
        filter_provider,
    )


def count_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Count the `copies` of each distinct row with a non-null key. Duplicates are combined before the shuffle."""
    return (
        drop_null_keys(rows, [key])
        .groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
    )
