"""Generate all pairs of members within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, expr, greatest, least

from tillworks.operators.joins import lookup
from tillworks.operators.sieve import should_use_bloom_filter
from tillworks.sources.scratch import materialize


def combinations(
    rows: DataFrame, group_by: Sequence[str], member: Column, chunk_size: int = 64
) -> DataFrame:
    """Return each pair of a group's distinct members once, as `low` < `high`. Scans `rows` twice.

    Large groups are hashed into chunks, and each pair of chunks forms a separate tile. Tiles are
    distributed across all tasks, and each holds at most about two chunks.
    """
    large_groups = (
        rows.groupBy(*group_by)
        .agg(ceil(count("*") / chunk_size).alias("chunks"))
        .filter("chunks > 1")
    )
    # Materializing gives Spark the size statistics it needs to broadcast the large groups instead of shuffling rows.
    large_groups = (
        materialize(large_groups) if should_use_bloom_filter(rows) else large_groups
    )
    chunked = (
        lookup(
            rows.select(*group_by, member.alias("member")),
            large_groups,
            group_by,
            "left",
        )
        .fillna({"chunks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(member), chunks) AS own",
            "explode(sequence(0, chunks - 1)) AS other",
        )
    )
    tiles = chunked.groupBy(
        *group_by, least("own", "other").alias("x"), greatest("own", "other").alias("y")
    ).agg(
        expr("collect_list(member) FILTER (WHERE own <= other) AS xs"),
        expr("collect_list(member) FILTER (WHERE own > other) AS ys"),
    )
    return (
        tiles.selectExpr(
            *group_by,
            "x = y AS diagonal",
            "if(x = y, xs, ys) AS ys",
            "explode(xs) AS a",
        )
        .selectExpr(*group_by, "diagonal", "a", "explode(ys) AS b")
        .filter("NOT diagonal OR a < b")
        .selectExpr(*group_by, "least(a, b) AS low", "greatest(a, b) AS high")
    )
