"""Bloom filter prefiltering, to avoid a full shuffle when an operation affects only a few rows.

Duplicate IDs and orphaned foreign keys are rare. They are detected from the key columns alone and added
to a Bloom filter. A row that does not match the filter is definitely unaffected and stays in the task that
read it. Matching rows may be false positives, so they go through the exact ranking or join.

The filter grows with the key count, up to a limit. Too many keys raise the false positive rate but never change results.
The input is scanned several times, so it must be deterministic and should be cheap to read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillworks.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    flag_parent,
    find_hot_keys,
    semi_join_parent,
    anti_join_parent,
)
from tillworks.session import once
from tillworks.sources.scratch import materialize

# A filter has between 2 ** 19 and 2 ** 21 64-bit words (4 to 16 MB).
_MIN_WORD_BITS = 19
_WORD_BITS = 21
# Each broadcast row has several words of overhead, so pack 2 ** 4 words per row.
_BLOCK_BITS = 4
_BITS_PER_KEY = 3
_FINGERPRINT_BITS = 40
_MIN_SIFTED_BYTES = 128 * 1024


class BloomFilter(NamedTuple):
    """A Bloom filter over the `keys` columns, materialized as a table of its non-empty word blocks."""

    keys: Sequence[str]
    blocks: DataFrame
    word_bits: int


# Returns Bloom filters that together match every duplicate key in a table. Steps sharing a provider search only once.
DuplicateFilterProvider = Callable[[], Sequence[BloomFilter]]


class BloomSplit(NamedTuple):
    """Rows split into non-matches (`clear`) and possible matches (`suspects`). Equal filter keys stay together."""

    clear: DataFrame
    suspects: DataFrame


class ParentReference:
    """A foreign key relationship from `rows` to `parents` on the column `key`.

    `broken()` returns the distinct orphaned key values, including null, and `sieve()` returns their Bloom filter.
    Both are computed lazily and cached. Distinct values cannot be skewed, so the join to the parents
    reuses the shuffle that deduplicates them.
    """

    def __init__(self, rows: DataFrame, parents: DataFrame, key: str):
        self.rows = rows
        self.parents = parents
        self.key = key
        self.broken = once(
            lambda: materialize(
                rows.select(key).distinct().join(parents.select(key), key, "left_anti")
            )
        )
        self.sieve = once(lambda: sieve_of(self.broken(), [key]))


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether a full shuffle would cost more than the jobs that build a Bloom filter."""
    return estimate_size_bytes(rows) > _MIN_SIFTED_BYTES and not fits_broadcast(rows)


def sieve_of(rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
    """Build a Bloom filter containing the keys of `rows`. Null is treated as a regular value."""
    return _sieve(rows.select(_fingerprint(keys).alias("fingerprint")), keys)


def build_duplicate_key_filter(rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
    """Build a Bloom filter containing the duplicate keys. Only fingerprints are shuffled."""
    return _sieve(
        rows.groupBy(_fingerprint(keys).alias("fingerprint"))
        .count()
        .filter("count > 1"),
        keys,
    )


def split_by_bloom_filters(rows: DataFrame, *bloom_filters: BloomFilter) -> BloomSplit:
    """Split rows into those that match no filter and those that match at least one, without a shuffle."""
    flagged = rows.withColumn("_held", lit(False))
    for keys, blocks, word_bits in bloom_filters:
        block_index, word_index, mask = _bit_location(_fingerprint(keys), word_bits)
        is_candidate = col("_held") | get("_words", word_index).bitwiseAND(
            mask
        ).eqNullSafe(mask)
        joined = flagged.join(broadcast(blocks), block_index == col("_block"), "left")
        flagged = joined.withColumn("_held", is_candidate).drop("_block", "_words")
    # spark_partition_id() blocks predicate pushdown, so expensive downstream filters run only on the candidates.
    candidates = flagged.filter("_held AND spark_partition_id() >= 0")
    return BloomSplit(
        flagged.filter("NOT _held").drop("_held"), candidates.drop("_held")
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], repeats: DuplicateFilterProvider | None = None
) -> BloomSplit:
    """Split rows into those with a definitely unique key and those that may be duplicates."""
    if not should_use_bloom_filter(rows):
        return BloomSplit(rows.limit(0), rows)
    return split_by_bloom_filters(
        rows, *(repeats() if repeats else [build_duplicate_key_filter(rows, keys)])
    )


def merge_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    repeats: DuplicateFilterProvider | None = None,
) -> DataFrame:
    """Return the equivalent of `merge_fn(rows)`, which must operate per key and leave unique-key rows unchanged."""
    unique_rows, candidates = split_duplicate_candidates(rows, keys, repeats)
    return merge_fn(candidates).unionByName(unique_rows)


def split_join_candidates(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split rows before a join into those with no match in `build_side` and those that may have one."""
    if fits_broadcast(build_side) or not should_use_bloom_filter(rows):
        return BloomSplit(rows.limit(0), rows)
    return split_by_bloom_filters(rows, sieve_of(build_side, keys))


def filter_valid_references(rows: DataFrame, *references: ParentReference) -> DataFrame:
    """Keep rows whose foreign keys all match a parent. `rows` must be derived from the references' own rows."""
    if not any(should_use_bloom_filter(reference.rows) for reference in references):
        for reference in references:
            rows = semi_join_parent(rows, reference.parents, reference.key)
        return rows
    valid_rows, candidates = split_by_bloom_filters(
        rows, *[reference.sieve() for reference in references]
    )
    for reference in references:
        candidates = anti_join_parent(
            candidates.filter(isnotnull(reference.key)),
            reference.broken(),
            reference.key,
        )
    return valid_rows.unionByName(candidates)


def flag_valid_references(
    rows: DataFrame, references: Mapping[str, ParentReference], salted: bool = False
) -> DataFrame:
    """Like `filter_valid_references`, but keep every row and add a named boolean column for each reference."""
    valid_rows, candidates = split_by_bloom_filters(
        rows, *[reference.sieve() for reference in references.values()]
    )
    for flag_col, reference in references.items():
        hot_hashes = salted and find_hot_keys(reference.rows, [reference.key])
        is_orphan = col(flag_col) | isnull(reference.key)
        candidates = flag_parent(
            candidates, reference.broken(), reference.key, flag_col, hot_hashes
        ).withColumn(flag_col, ~is_orphan)
    return valid_rows.select(
        "*", *[lit(True).alias(flag_col) for flag_col in references]
    ).unionByName(candidates)


def _fingerprint(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS)


def _bit_location(fingerprint: Column, word_bits: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block and bit mask, for a filter of 2 ** `word_bits` words."""
    mask = lit(0)
    for hash_index in range(_BITS_PER_KEY):
        bit_position = (
            shiftright(fingerprint, word_bits + 6 * hash_index)
            .bitwiseAND(63)
            .cast("int")
        )
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_position)
        )
    word_index = fingerprint.bitwiseAND(2**word_bits - 1).cast("int")
    return (
        shiftright(word_index, _BLOCK_BITS),
        word_index.bitwiseAND(2**_BLOCK_BITS - 1),
        mask,
    )


def _sieve(fingerprints: DataFrame, keys: Sequence[str]) -> BloomFilter:
    expected_keys = estimate_size_bytes(fingerprints.select("fingerprint")) // 8
    word_bits = min(max(expected_keys.bit_length(), _MIN_WORD_BITS), _WORD_BITS)
    bit_locations = fingerprints.select(
        *_bit_location(col("fingerprint"), word_bits)
    ).toDF("_block", "word", "bits")
    words = array(
        *[
            expr(f"bit_or(if(word = {word_index}, bits, 0))")
            for word_index in range(2**_BLOCK_BITS)
        ]
    )
    return BloomFilter(
        keys,
        materialize(bit_locations.groupBy("_block").agg(words.alias("_words"))),
        word_bits,
    )
