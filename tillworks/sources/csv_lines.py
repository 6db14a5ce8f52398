"""Parse CSV files with schema drift and inconsistent field counts from a DataFrame of raw lines.

Spark's CSV reader applies one schema to all files, by position. This module instead joins each line to
its own file's header. No step needs a whole file in one task, so a huge file parallelizes as well as
many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    nullifzero,
    transform,
    trim,
    try_element_at,
)

from tillworks.feeds import ITEMS
from tillworks.functions.csv_fields import split_fields
from tillworks.operators.broadcasts import lookup_with_hot_key_broadcast
from tillworks.operators.dedupe import dedupe_by_key
from tillworks.sources.dataset import Dataset


def is_blank() -> Column:
    return coalesce(trim("line_text"), lit("")) == ""


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line with its number, text, fields and lowercased column names."""
    header_lines = dedupe_by_key(
        lines.filter(~is_blank()), ["file_name"], [col("line_no")]
    )
    return header_lines.select(
        "file_name",
        col("line_no").alias("header_no"),
        col("line_text").alias("header_text"),
        split_fields(col("line_text")).alias("header"),
    ).withColumn("names", transform("header", lower))


def extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each header, with their `fields` and the columns of `headers`.

    Headers of the longest files are broadcast to avoid shuffling those files' lines.
    """
    lines_with_headers = lookup_with_hot_key_broadcast(
        lines.filter(~is_blank()), headers, "file_name", lines
    )
    data_lines = lines_with_headers.filter(col("line_no") > col("header_no"))
    return data_lines.withColumn("fields", split_fields(col("line_text")))


def parse_columns_by_name(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into the named string columns. Missing or empty fields become null."""
    positions = array(
        *[nullifzero(array_position("names", name)).cast("int") for name in columns]
    )
    data_lines = extract_data_lines(
        lines,
        extract_file_headers(lines).select(
            "file_name", "header_no", positions.alias("positions")
        ),
    )
    fields = [
        try_element_at("fields", col("positions")[index])
        for index in range(len(columns))
    ]
    return data_lines.select(
        "file_name",
        *[nullif(field, lit("")).alias(name) for name, field in zip(columns, fields)],
    )


def csv_scan_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branches' item files into one DataFrame, parsing each file with its own header."""
    return parse_columns_by_name(Dataset(spark, data_dir).item_lines(), ITEMS.columns)
