"""Table-level helpers for unions, row replication, audit timestamps, counts and sorting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

COPIES_PER_BATCH = 1024


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, prepending a `label_col` column that identifies each row's source table."""
    return union_all(
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row `count_col` times and drop that column. Counts that are null or below one produce no rows.

    Copies are generated in batches distributed across all tasks, so a row's count can be arbitrarily large.
    """
    data_columns = [f"`{name}`" for name in rows.columns if name != count_col]
    to_repeat = rows.select(
        struct(*data_columns).alias("row"), col(count_col).alias("copies")
    ).filter("copies > 0")
    batches = to_repeat.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(COPIES_PER_BATCH)))
    )
    # Batches are tiny until exploded, so set an explicit partition count to stop AQE from coalescing them.
    repartitioned = batches.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "first"
    )
    batch_end = least("copies", col("first") + COPIES_PER_BATCH - 1)
    return repartitioned.select("row", explode(sequence("first", batch_end))).select(
        "row.*"
    )


def with_audit_timestamp(
    rows: DataFrame, column: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the same processing timestamp to every row: `run_time` if given, otherwise the query time."""
    return rows.withColumn(
        column, current_timestamp() if run_time is None else lit(run_time)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    counts = {
        name: table.agg(count("*").alias("row_count")) for name, table in tables.items()
    }
    return union_labelled(counts, "table_name")


def count_non_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count for every column of each table, including empty tables."""

    def profile_columns(table: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(ordinal).alias("column_no"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count(f"`{name}`").alias("filled_rows"),
            )
            for ordinal, (name, data_type) in enumerate(table.dtypes, 1)
        ]
        return table.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    return union_labelled(
        {name: profile_columns(table) for name, table in tables.items()}, "table_name"
    )


def sort_by_date(
    rows: DataFrame, day: str = "order_date", key: str | None = None
) -> DataFrame:
    """Sort by date ascending. Pass an ID column as `key` to distribute high-volume dates across tasks."""
    return rows.orderBy(day, key) if key else rows.orderBy(day)


def sort_by_value(rows: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by `measure` descending. Ties are broken by `key`, which also distributes equal values across tasks."""
    return rows.orderBy(desc(measure), key)
