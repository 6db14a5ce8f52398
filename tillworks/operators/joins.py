"""Many-to-one joins that handle skewed join keys.

Spark broadcasts the parent table if it is small enough. Otherwise adaptive query execution (AQE) splits
skewed partitions, but only when both sides come directly from a shuffle and no downstream step depends on
the join's partitioning. Grouping the parents by the key just before the join, or grouping by it afterwards,
would silently leave a hot key in one task. These joins therefore match on both the key and its hash, which
forces dedicated shuffles and provides a cheap leading sort column. Only a second join on the same keys
immediately after the first would reuse those shuffles; in that case, combine the parent tables instead.

Spark measures partitions in compressed bytes, so it misses skew when a hot key's rows are exact duplicates.
Joins of full raw tables are therefore `salted`, at the cost of one extra scan of the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

_SALT = "_salt"
POSITION = "_position_in_scan"
_NUM_SALTS = 1024
_SAMPLE_FRACTION = 0.01
# A key is hot if it accounts for at least 1 / _MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
_MAX_HOT_KEYS = 200


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    salted: bool | list[int] = False,
) -> DataFrame:
    """Join `rows` to `parents` on keys with matching names and types. The columns of `rows` come first, in order.

    `salted` also accepts a precomputed `find_hot_keys` result, for when hot keys are cheaper to detect upstream.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if hot_hashes := find_hot_keys(rows, keys) if salted is True else salted:
        salted_sides = _with_salt(rows, parents, xxhash64(*keys).isin(hot_hashes))
        return lookup(*salted_sides, [*keys, _SALT], how, nulls_match).drop(_SALT)
    child_types = dict(rows.dtypes)
    parent_types = dict(parents.dtypes)
    for key in keys:
        if child_types[key] != parent_types[key]:
            raise TypeError(
                f"{key} is {child_types[key]} in the rows but {parent_types[key]} in the parents"
            )
    parent_aliases = {key: f"_parent_{key}" for key in keys}
    condition = xxhash64(*keys) == xxhash64(*parent_aliases.values())
    for key, parent_key in parent_aliases.items():
        child_col = col(key)
        parent_col = col(parent_key)
        condition &= (
            child_col.eqNullSafe(parent_col) if nulls_match else child_col == parent_col
        )
    return rows.join(parents.withColumnsRenamed(parent_aliases), condition, how).drop(
        *parent_aliases.values()
    )


def semi_join_parent(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` exactly matches a parent. Null keys never match."""
    return lookup(rows, parents.select(key), key, "left_semi")


def anti_join_parent(
    rows: DataFrame, parents: DataFrame, key: str, salted: bool = False
) -> DataFrame:
    """Return rows whose `key` is null or has no matching parent."""
    return lookup(rows, parents.select(key), key, "left_anti", salted=salted)


def flag_parent(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    flag_col: str,
    salted: bool | list[int] = False,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row has a matching parent. Parent keys must be unique."""
    flagged = lookup(
        rows, parents.select(key, lit(True).alias(flag_col)), key, "left", salted=salted
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a materialized table, this is the total file size."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold, so joins to it need no salting."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def with_scan_position(rows: DataFrame) -> DataFrame:
    """Record each row's scan `POSITION` before the first shuffle, for use across multiple salted joins."""
    return rows.withColumn(POSITION, monotonically_increasing_id())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys found in a sample. Sampling affects only partitioning, never the join result."""
    sample = (
        rows.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=1)
        .select(xxhash64(*keys).alias("key"))
    )
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    total = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count > 1 and count * _MAX_HOT_KEYS >= total
    ]


def _with_salt(
    rows: DataFrame, parents: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of hot keys, and replicate only their parent rows across all salt values.

    The salt is derived from the row's scan position, which is stable across task retries. This also
    distributes adjacent duplicates within a file evenly.
    """
    position = (
        col(POSITION) if POSITION in rows.columns else monotonically_increasing_id()
    )
    child_salt = when(is_hot, pmod(position, lit(_NUM_SALTS)).cast("int")).otherwise(0)
    parent_salts = explode(sequence(lit(0), when(is_hot, _NUM_SALTS - 1).otherwise(0)))
    return rows.withColumn(_SALT, child_salt), parents.withColumn(_SALT, parent_salts)
