"""Running totals, ranks, lag values and exact quantiles for groups of any size.

A window function sorts an entire group in one task. Here, rows are first range-partitioned into even
slices. The window runs on each slice independently, and groups that span slices carry their totals forward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillworks.operators.dedupe import window_by_key
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_preceding(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named running aggregates over the preceding rows of each group, excluding the current row.

    On a group's first row, sums are 0 and maxima are null. Summing ones gives a rank, and the maximum
    of a struct that starts with the ordering columns gives the previous row. Null keys form their own
    group. Rows that tie on `order_by` cannot be split across slices, so it should end with a unique ID.
    """
    sums, maxima = sums or {}, maxima or {}
    value_exprs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in value_exprs}
    partition_keys = [*group_by, _SLICE]

    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )

    preceding_slices = (
        Window.partitionBy(*group_by).orderBy(_SLICE).rowsBetween(*_PRECEDING_FRAME)
    )
    carryover = (
        _get_boundary_groups(sliced, group_by)
        .groupBy(*partition_keys)
        .agg(*[agg_funcs[name](expr).alias(name) for name, expr in value_exprs.items()])
        .select(
            *partition_keys,
            count("*").over(preceding_slices).alias("_earlier_slices"),
            struct(
                *[
                    agg_funcs[name](name).over(preceding_slices).alias(name)
                    for name in value_exprs
                ]
            ).alias("_carried"),
        )
        .filter(col("_earlier_slices") > 0)
        .drop("_earlier_slices")
    )

    preceding_rows = (
        window_by_key(partition_keys).orderBy(*order_by).rowsBetween(*_PRECEDING_FRAME)
    )

    def build_running_aggregate(name: str) -> Column:
        local = agg_funcs[name](value_exprs[name]).over(preceding_rows)
        carry = col(f"_carried.{name}")
        return (
            coalesce(local, lit(0)) + coalesce(carry, lit(0))
            if name in sums
            else greatest(local, carry)
        )

    # Safe to broadcast: only one group can cross each boundary, so `carryover` has fewer rows than there are slices.
    joined = lookup(
        sliced, broadcast(carryover), partition_keys, "left", nulls_match=True
    )
    # Each slice is one file and gets one task. Hash partitioning would co-locate several slices of a large group.
    repartitioned = joined.repartitionById(max(len(sliced.inputFiles()), 1), _SLICE)
    return repartitioned.select(
        *rows.columns,
        *[build_running_aggregate(name).alias(name) for name in value_exprs],
    )


def exact_quantiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `row_count` n and, for each quantile q, the value at sorted position ceil(q * n)."""
    value_counts = rows.groupBy(*group_by, value_col).agg(count("*").alias("_equal"))
    ranked = with_preceding(
        value_counts, group_by, [value_col], sums={"_below": col("_equal")}
    )
    group_sizes = ranked.groupBy(*group_by).agg(F.sum("_equal").alias("row_count"))

    def build_quantile(fraction: Fraction) -> Column:
        reaches_quantile = (
            col("_below") + col("_equal")
        ) * fraction.denominator >= col("row_count") * fraction.numerator
        return F.min(when(reaches_quantile, col(value_col)))

    return (
        lookup(ranked, group_sizes, group_by, nulls_match=True)
        .groupBy(*group_by, "row_count")
        .agg(
            *[
                build_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ]
        )
    )


def _get_boundary_groups(sliced: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return all rows of each slice's last group. Only these groups can continue into the next slice."""
    if not group_by:
        return sliced
    last_groups = (
        sliced.groupBy(_SLICE)
        .agg(F.max(struct(*group_by)).alias("last"))
        .select("last.*")
    )
    return lookup(
        sliced, broadcast(last_groups), group_by, "left_semi", nulls_match=True
    )
