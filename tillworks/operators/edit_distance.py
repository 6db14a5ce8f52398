"""Exact similarity self-join for strings within edit distance two, without an all-pairs comparison.

The shorter string of a pair is split into equal segments. Two edits affect at most two segments, so
the substrings before, between and after them appear unchanged in the longer string, shifted by at most
two characters. Each string is hashed once per edit pattern (the two segments and their shifts), and only
strings in the same hash bucket are compared. If a bucket is oversized, for example because of a long
common prefix, its pattern is refined by halving the segment length until the bucket splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillworks.operators.joins import lookup, semi_join_parent, anti_join_parent
from tillworks.operators.tables import union_all
from tillworks.sources.scratch import materialize, materialize_with_count

MAX_EDITS = 2

_INITIAL_SEGMENTS = 4
_EDIT_PATTERN_COLUMNS = ["first", "second", "shift", "surplus"]


def find_similar_texts(
    rows: DataFrame, group_by: Sequence[str], text_col: str, max_bucket_size: int = 16
) -> DataFrame:
    """Return each pair of distinct strings within two edits once per group, as `text_a` < `text_b` and `distance`.

    Hash buckets with more than `max_bucket_size` strings are refined. This affects performance, never the result.
    """
    distinct_texts = (
        rows.select(*group_by, col(text_col).alias("_text")).dropna().distinct()
    )
    texts = materialize(distinct_texts.withColumn("_id", monotonically_increasing_id()))

    def select_side(side: str) -> DataFrame:
        return texts.select(
            col("_id").alias(side), struct(*group_by, "_text").alias(f"_{side}")
        )

    pairs = lookup(
        lookup(
            _find_candidate_pairs(texts, group_by, max_bucket_size),
            select_side("a"),
            "a",
        ),
        select_side("b"),
        "b",
    )
    for name in group_by:
        pairs = pairs.filter(col(f"_a.{name}") == col(f"_b.{name}"))
    return pairs.select(
        *[f"_a.{name}" for name in group_by],
        least("_a._text", "_b._text").alias("text_a"),
        greatest("_a._text", "_b._text").alias("text_b"),
        levenshtein("_a._text", "_b._text", MAX_EDITS).alias("distance"),
    ).filter(col("distance") > 0)


def _find_candidate_pairs(
    texts: DataFrame, group_by: Sequence[str], max_bucket_size: int
) -> DataFrame:
    """Return the distinct ID pairs (`a`, `b`) that share a hash bucket after oversized buckets are refined."""
    matches = []
    patterns = texts.select("*", _initial_edit_patterns())
    num_segments = _INITIAL_SEGMENTS
    while True:
        hashed = materialize(_hash_unedited_segments(patterns, group_by, num_segments))
        shorter_side = hashed.filter("shift = 0 AND surplus = 0")
        # Once segments are single characters, strings that share a hash are similar and need no further refinement.
        bucket_sizes = (
            shorter_side.filter(col("length") > num_segments).groupBy("hash").count()
        )
        oversized, oversized_count = materialize_with_count(
            bucket_sizes.filter(col("count") > max_bucket_size)
        )
        candidates = anti_join_parent(shorter_side, oversized, "hash").select(
            "hash", col("_id").alias("_partner")
        )
        matches.append(lookup(hashed, candidates, "hash").filter("_id != _partner"))
        if not oversized_count:
            break
        patterns = lookup(
            _refine_edit_patterns(semi_join_parent(hashed, oversized, "hash")),
            texts,
            "_id",
        )
        num_segments = 2 * num_segments
    id_columns = ("_id", "_partner")
    return (
        union_all(matches)
        .select(least(*id_columns).alias("a"), greatest(*id_columns).alias("b"))
        .distinct()
    )


def _initial_edit_patterns() -> Column:
    """Generate edit patterns: the two edited segments, and the length change after the first edit and after both."""
    patterns = [
        f"({first}, {second}, {first_shift}, {first_shift + second_shift})"
        for first, second in combinations_with_replacement(range(_INITIAL_SEGMENTS), 2)
        for first_shift, second_shift in product((-1, 0, 1), repeat=2)
        if first_shift + second_shift >= 0
    ]
    return inline(expr(f"array({', '.join(patterns)})")).alias(*_EDIT_PATTERN_COLUMNS)


def _refine_edit_patterns(patterns: DataFrame) -> DataFrame:
    """Halve the edited segments and emit a pattern for each combination of halves that could contain the edits."""
    for segment in ("first", "second"):
        patterns = patterns.withColumn(
            segment, explode(expr(f"array(2 * {segment}, 2 * {segment} + 1)"))
        )
    return patterns.filter("first <= second").select("_id", *_EDIT_PATTERN_COLUMNS)


def _hash_unedited_segments(
    patterns: DataFrame, group_by: Sequence[str], num_segments: int
) -> DataFrame:
    def offset_sql(segment: str) -> str:
        return f"int(bigint({segment}) * length DIV {num_segments})"

    prefix = f"substring(_text, 1, {offset_sql('first')})"
    middle = f"substring(_text, {offset_sql('first + 1')} + shift + 1, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"substring(_text, {offset_sql('second + 1')} + surplus + 1)"
    unedited_hash = xxhash64(
        *group_by, "length", "first", "second", *map(expr, (prefix, middle, suffix))
    )
    return (
        patterns.withColumn("length", length("_text") - col("surplus"))
        .filter("length >= 0")
        .select("_id", *_EDIT_PATTERN_COLUMNS, "length", unedited_hash.alias("hash"))
    )
