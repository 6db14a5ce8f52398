"""Pre-load checks on landed CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    nullif,
    posexplode,
    size,
    when,
    zeroifnull,
)

from tillworks.feeds import ITEMS
from tillworks.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from tillworks.functions.text import first_matching_label
from tillworks.sources.csv_lines import (
    extract_data_lines,
    extract_file_headers,
    is_blank,
)
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

LINE_QUARANTINE = "csv_line_quarantine"

# Ordered from narrowest to widest: each type can hold the values of those before it.
COLUMN_TYPES = ["int", "bigint", "double", "string"]


def narrowest_type_index(value: Column) -> Column:
    """Return the index in `COLUMN_TYPES` of the narrowest type that can hold the untrimmed value."""
    integer_value = when(
        is_full_match(value, INTEGER_PATTERN), value.try_cast("bigint")
    )
    return coalesce(
        (~integer_value.between(-(2**31), 2**31 - 1)).cast("int"),
        when(is_full_match(value, DECIMAL_PATTERN), COLUMN_TYPES.index("double")),
        lit(COLUMN_TYPES.index("string")),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Count the non-empty values and infer the narrowest compatible type for each column of each file."""
    headers = materialize(extract_file_headers(lines))
    column_stats = (
        extract_data_lines(lines, headers.select("file_name", "header_no"))
        .select("file_name", posexplode("fields").alias("position", "value"))
        .filter(col("value") != "")
        .groupBy("file_name", "position")
        .agg(
            count("*").alias("values"),
            F.max(narrowest_type_index(col("value"))).alias("widest"),
        )
    )
    header_fields = headers.select(
        "file_name", posexplode("header").alias("position", "name")
    )
    return header_fields.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        nullif("name", lit("")).alias("column_name"),
        zeroifnull("values").alias("value_count"),
        coalesce(get(lit(COLUMN_TYPES), "widest"), lit("string")).alias(
            "inferred_type"
        ),
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each item file's column types to show where one malformed value would change the inferred schema."""
    return infer_types(Dataset(spark, data_dir).item_lines())


def find_malformed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines a permissive parser would pad, truncate or mistake for a record, with their `fault`."""
    header_info = headers.select(
        "file_name", "header_no", "header_text", size("header").alias("width")
    )
    fault = first_matching_label(
        {
            "short_line": size("fields") < col("width"),
            "long_line": size("fields") > col("width"),
            "repeated_header": col("line_text") == col("header_text"),
        }
    )
    flagged = extract_data_lines(lines, header_info).select(
        "file_name", "line_no", "line_text", fault.alias("fault")
    )
    return flagged.filter(isnotnull("fault"))


def audit_files(
    warehouse: Warehouse, lines: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Quarantine malformed lines and check each file for malformed lines and header mismatches."""
    headers = materialize(extract_file_headers(lines))
    warehouse.replace(LINE_QUARANTINE, find_malformed_lines(lines, headers))

    faults = {
        f"{fault}s": col("fault") == fault
        for fault in ("short_line", "long_line", "repeated_header")
    }
    fault_counts = (
        warehouse.read(LINE_QUARANTINE)
        .groupBy("file_name")
        .agg(*[count_if(condition).alias(name) for name, condition in faults.items()])
    )
    header_checks = headers.select(
        "file_name",
        size(array_except(lit(list(expected_columns)), "names")).alias(
            "missing_columns"
        ),
        size(F.filter("names", lambda name: ~name.isin(*expected_columns))).alias(
            "extra_columns"
        ),
    )
    line_counts = lines.groupBy("file_name").agg(
        greatest(count_if(~is_blank()) - 1, lit(0)).alias("data_lines"),
        count_if(is_blank()).alias("blank_lines"),
    )
    return (
        line_counts.join(header_checks, "file_name", "left")
        .join(fault_counts, "file_name", "left")
        .fillna(
            {
                "missing_columns": len(expected_columns),
                "extra_columns": 0,
                **dict.fromkeys(faults, 0),
            }
        )
        .select(
            "file_name",
            "missing_columns",
            "extra_columns",
            "data_lines",
            "blank_lines",
            *faults,
        )
        .withColumn("accepted", greatest("missing_columns", *faults) == 0)
    )


def csv_file_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report whether each item file passes validation, with counts of missing columns and malformed lines."""
    return audit_files(
        warehouse or Warehouse.scratch(spark),
        Dataset(spark, data_dir).item_lines(),
        ITEMS.columns,
    )
