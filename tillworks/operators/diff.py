"""Compare two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tillworks.functions.text import all_matching_labels, first_matching_label


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per key in either version, with the non-key columns in the structs `old` and `new`.

    `change_type` is 'added', 'removed', 'changed' or 'unchanged', and `changed_columns` lists the
    columns that differ in a changed row. Comparisons are null-safe.
    """
    value_columns = [name for name in new.columns if name != key]
    joined = old.select(key, struct(*value_columns).alias("old")).join(
        new.select(key, struct(*value_columns).alias("new")), key, "full"
    )
    changed_columns = all_matching_labels(
        {
            name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
            for name in value_columns
        }
    )
    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "changed": changed_columns.isNotNull(),
        },
        "unchanged",
    )
    return joined.withColumns(
        {
            "change_type": change_type,
            "changed_columns": when(change_type == "changed", changed_columns),
        }
    )


def filter_changed(diff: DataFrame) -> DataFrame:
    """Return the added, removed and changed rows from a `compare_versions` result."""
    return diff.filter(col("change_type") != "unchanged")
