"""Trace branch item files through to the summaries and reconcile each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tillworks.feeds import ITEMS
from tillworks.plans.gold import revenue, units_sold
from tillworks.sources.csv_files import is_unparseable
from tillworks.sources.csv_lines import parse_columns_by_name
from tillworks.sources.warehouse import Warehouse


def build_branch_report(warehouse: Warehouse, branch_lines: DataFrame) -> DataFrame:
    """Report data line counts, unparseable quantities and sales per file for a refresh that loaded `branch_lines`."""
    files = branch_lines.select("file_name").distinct()
    line_counts = (
        parse_columns_by_name(branch_lines, ["quantity"])
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            count_if(is_unparseable("quantity")).alias("unreadable_quantities"),
        )
    )
    sales_totals = (
        warehouse.read(ITEMS.silver_table)
        .filter("from_branch")
        .groupBy("file_name")
        .agg(
            count("*").alias("sold_items"),
            units_sold().alias("units"),
            revenue().alias("revenue"),
        )
    )
    return (
        files.join(line_counts, "file_name", "left")
        .join(sales_totals, "file_name", "left")
        .fillna(0)
    )
