"""Data profiling for the raw feeds. Profiles cover all rows, including duplicate and rejected ones.

Rows are grouped by value first, so each rule is evaluated once per distinct value rather than once per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    day,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    month,
    trim,
    when,
)

from tillworks.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PRODUCTS, Feed
from tillworks.functions.dates import matches_date_format, parse_date
from tillworks.functions.numbers import read_decimal, read_integer
from tillworks.functions.text import all_matching_labels, first_matching_label
from tillworks.operators.dedupe import count_duplicates
from tillworks.operators.joins import lookup
from tillworks.operators.tables import union_all, union_labelled
from tillworks.plans import rules
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize

CATEGORICAL_COLUMNS = {
    CUSTOMERS: ("country", "city"),
    PRODUCTS: ("category",),
    ORDERS: ("status", "payment_method", "shipping_city"),
}
NUMBER_PARSERS = {
    CUSTOMERS: {"age": read_integer},
    PRODUCTS: {"price": rules.catalog_price, "stock_quantity": read_integer},
    ITEMS: {"quantity": read_integer, "unit_price": read_decimal},
}
# Formats in which the day and month can be confused.
AMBIGUOUS_DATE_FORMATS = ("M/d/yyyy", "d.M.yyyy")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `column_name` and `raw_value` (cast to string, nulls included) in a single scan."""
    string_df = df.select(*[col(name).cast("string") for name in columns])
    unpivoted = string_df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank, padded and distinct value counts and its maximum value length."""
    value = col("raw_value")
    trimmed = trim("raw_value")
    conditions = {
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != value),
    }
    # Add a zero-count row per column so that an empty table's columns still appear in the report.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("row_count")
    )
    return (
        union_all([value_counts(df, df.columns), placeholders])
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.sum(when(cond, col("row_count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ],
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and length for every column of the four feeds."""
    raw = Dataset(spark, data_dir).feeds()
    return union_labelled(
        {feed.raw_table: profile_columns(raw.of(feed)) for feed in FEEDS}, "table_name"
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each duplicated key."""
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in df.columns
        if name != key
    }
    return (
        count_duplicates(df, key)
        .groupBy(col(key).alias("record_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            all_matching_labels(conflict_conditions).alias("differing_columns"),
        )
        .filter(col("row_count") > 1)
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys per feed, distinguishing exact duplicates from conflicts that deduplication resolves."""
    raw = Dataset(spark, data_dir).feeds()
    return union_labelled(
        {
            feed.raw_table: profile_duplicate_keys(raw.of(feed), feed.key)
            for feed in FEEDS
        },
        "table_name",
    )


def profile_label_mappings(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the `clean_value` and `row_count` for each non-null raw value of each categorical column."""
    mappings = []
    for feed, columns in CATEGORICAL_COLUMNS.items():
        feed_rules = rules.RULES[feed]
        clean_exprs = [
            when(col("column_name") == name, feed_rules[name](col("raw_value")))
            for name in columns
        ]
        raw_counts = value_counts(raw[feed], columns).filter(isnotnull("raw_value"))
        mappings.append(raw_counts.withColumn("clean_value", coalesce(*clean_exprs)))
    return union_all(mappings).select(
        "column_name", "raw_value", "clean_value", "row_count"
    )


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the standardized form of each raw categorical value and how many spellings map to that form."""
    dataset = Dataset(spark, data_dir)
    mappings = materialize(
        profile_label_mappings(
            {feed: dataset.feed(feed) for feed in CATEGORICAL_COLUMNS}
        )
    )
    keys = ["column_name", "clean_value"]
    return lookup(
        mappings,
        mappings.groupBy(*keys).agg(count("*").alias("spellings")),
        keys,
        nulls_match=True,
    )


def profile_date_formats(
    df: DataFrame, column: str, formats: Sequence[str]
) -> DataFrame:
    """Return the row count, date range and number of day/month-ambiguous rows for each format in a date column."""
    raw_value, date = col("raw_value"), col("day")
    matched_format = first_matching_label(
        {
            "missing": raw_value.isNull(),
            "unparsed": date.isNull(),
            **{fmt: matches_date_format(raw_value, fmt) for fmt in formats},
        }
    )
    is_ambiguous = (
        col("layout").isin(*AMBIGUOUS_DATE_FORMATS)
        & (day(date) <= 12)
        & (day(date) != month(date))
    )
    return (
        value_counts(df, [column])
        .withColumn("day", parse_date(raw_value, formats))
        .withColumn("layout", matched_format)
        .groupBy("column_name", "layout")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(date).alias("min_date"),
            F.max(date).alias("max_date"),
            F.sum(when(is_ambiguous, col("row_count")).otherwise(0)).alias(
                "ambiguous_rows"
            ),
        )
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of raw sign-up and order dates, with counts of missing, unparseable and ambiguous dates."""
    dataset = Dataset(spark, data_dir)
    signups = profile_date_formats(
        dataset.feed(CUSTOMERS), "signup_date", rules.SIGNUP_DATE_FORMATS
    )
    return signups.unionByName(
        profile_date_formats(
            dataset.feed(ORDERS), "order_date", rules.ORDER_DATE_FORMATS
        )
    )


def profile_number_parsing(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count and value range per numeric column and parse outcome, before range validation."""
    parsed_dfs = []
    for feed, parsers in NUMBER_PARSERS.items():
        exprs = [
            when(col("column_name") == name, parser(col("raw_value")))
            for name, parser in parsers.items()
        ]
        parsed_dfs.append(
            value_counts(raw[feed], list(parsers)).withColumn(
                "number", coalesce(*exprs).cast("double")
            )
        )
    number = col("number")
    outcome = first_matching_label(
        {
            "missing": isnull("raw_value"),
            "unparsed": number.isNull(),
            "negative": number < 0,
            "zero": number == 0,
            "too_large": (col("column_name") == "age") & (number > rules.MAX_AGE),
        },
        "positive",
    )
    return (
        union_all(parsed_dfs)
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable, negative, zero and out-of-range values in the feeds' numeric columns."""
    dataset = Dataset(spark, data_dir)
    return profile_number_parsing({feed: dataset.feed(feed) for feed in NUMBER_PARSERS})
