"""Joins that avoid shuffling the child table even when the parent table is too large to broadcast directly.

Each broadcasts a bounded number of bytes. Whatever does not fit falls back to a regular join, with the same result.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    octet_length,
    shiftright,
    sort_array,
    struct,
    transform,
)

from tillworks.operators.joins import fits_broadcast, lookup, anti_join_parent
from tillworks.operators.sieve import should_use_bloom_filter
from tillworks.sources.scratch import materialize

_MAX_POPULAR_BYTES = 16 * 2**20
_MAX_CODED_BYTES = 48 * 2**20
_BYTES_PER_VALUE = 12
_BLOCK_BITS = 12


def lookup_with_hot_key_broadcast(
    df: DataFrame, parents: DataFrame, key: str, source_df: DataFrame
) -> DataFrame:
    """Run an inner `lookup` that broadcasts the most referenced parents and shuffles only the remaining rows.

    Key frequencies are counted in `source_df`. `df` must be derived from it, and may be scanned twice.
    """
    if fits_broadcast(parents) or not should_use_bloom_filter(source_df):
        return lookup(df, parents, key)
    key_popularity = source_df.groupBy(key).agg(
        floor(4 * log2(count("*"))).alias("_popularity")
    )
    ranked = materialize(
        lookup(key_popularity, parents.withColumn("_found", lit(True)), key, "left")
    )
    matched = ranked.filter("_found")

    # Popularity is logarithmic, so there are at most 256 levels.
    row_bytes = sum(_estimate_value_bytes(col(name)) for name in parents.columns)
    levels = sorted(
        ranked.groupBy("_popularity").agg(F.sum(row_bytes)).collect(), reverse=True
    )
    num_broadcast_levels = sum(
        total <= _MAX_POPULAR_BYTES for total in accumulate(size for _, size in levels)
    )
    if num_broadcast_levels == len(levels):
        return lookup(df, broadcast(matched.select(*parents.columns)), key)

    is_hot = col("_popularity") > levels[num_broadcast_levels]["_popularity"]
    broadcast_joined = lookup(
        df, broadcast(matched.filter(is_hot).select(*parents.columns)), key
    )
    remaining = anti_join_parent(df, broadcast(ranked.filter(is_hot)), key)
    return broadcast_joined.unionByName(
        lookup(remaining, matched.filter(~is_hot).select(*parents.columns), key)
    )


def lookup_label(
    df: DataFrame, parents: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Run an inner `lookup` of the string column `label_col` from materialized parents with a unique integer `key`.

    Each block of consecutive keys is dictionary-encoded as its few distinct labels and a two-byte code per key:
    the 1-based index of its label, 0 for null, or -1 if the parent does not exist.
    """
    parents = parents.select(key, label_col)
    if not should_use_bloom_filter(df):
        return lookup(df, parents, key)
    block_id = shiftright(key, _BLOCK_BITS)
    offset = col(key).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    blocks = (
        parents.filter(isnotnull(key))
        .groupBy(block_id.alias("_block"))
        .agg(
            sort_array(
                collect_list(
                    struct(offset.alias("place"), col(label_col).alias("label"))
                )
            ).alias("entries"),
            collect_set(label_col).alias("_labels"),
        )
    )

    def encode_with_padding(entry: Column, index: Column) -> Column:
        gap = entry["place"] - coalesce(get("entries", index - 1)["place"], lit(-1)) - 1
        entry_code = coalesce(array_position("_labels", entry["label"]), lit(0)).cast(
            "smallint"
        )
        return concat(array_repeat(lit(-1).cast("smallint"), gap), array(entry_code))

    encoded = blocks.select(
        "_block",
        "_labels",
        flatten(transform("entries", encode_with_padding)).alias("_codes"),
    )
    block_bytes = aggregate(
        "_labels",
        2 * F.size("_codes").cast("bigint"),
        lambda acc, label: acc + _estimate_value_bytes(label),
    )
    observation = Observation()
    encoded = materialize(
        encoded.observe(
            observation, coalesce(F.sum(block_bytes), lit(0)).alias("bytes")
        )
    )
    if observation.get.get("bytes", 0) > _MAX_CODED_BYTES:
        return lookup(df, parents, key)
    code = get("_codes", offset)
    joined = lookup(df.withColumn("_block", block_id), broadcast(encoded), "_block")
    return joined.filter(code >= 0).select(
        *df.columns, get("_labels", code - 1).alias(label_col)
    )


def _estimate_value_bytes(value: Column) -> Column:
    """Estimate the size in bytes of a value in a broadcast row."""
    return coalesce(octet_length(value.cast("string")), lit(0)) + _BYTES_PER_VALUE
