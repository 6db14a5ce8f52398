"""Read and write UTF-8 CSV files with a header and one record per line, which keeps them splittable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
)

from tillworks.feeds import Feed
from tillworks.functions.numbers import read_whole_number
from tillworks.operators.running import with_preceding
from tillworks.sources.filesystem import Folder

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail if a header does not match the schema, rather than loading values into the wrong columns.
VALIDATED_CSV_OPTIONS = {**CSV_OPTIONS, "enforceSchema": "false", "mode": "PERMISSIVE"}
# Gzip files are not splittable, so limit the records per file.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "125000"}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files. If no schema is given, it is inferred at the cost of a second pass.

    Empty fields and unparseable values become null. Short rows are padded with nulls and extra
    fields are dropped. A column with no values is inferred as string.
    """
    return spark.read.options(**VALIDATED_CSV_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )


def resolve_feed_path(spark: SparkSession, landing_dir: str, feed: Feed) -> str:
    """Return a feed's landing path: the file `<feed>.csv` if it exists, otherwise the directory `<feed>`."""
    landing_folder = Folder(spark, landing_dir)
    for name in (f"{feed.name}.csv", feed.name):
        if landing_folder.holds(name):
            return f"{landing_dir}/{name}"
    raise FileNotFoundError(f"{landing_dir} holds no {feed.name} feed")


def read_feed_header(spark: SparkSession, path: str, feed: Feed) -> list[str]:
    """Return a feed's lowercased column names, raising `ValueError` if a declared column is missing."""
    header = [
        name.lower() for name in spark.read.options(**CSV_OPTIONS).csv(path).columns
    ]
    missing_cols = [name for name in feed.columns if name not in header]
    if missing_cols:
        raise ValueError(
            f"the {feed.name} feed at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return header


def build_string_schema(header: list[str]) -> str:
    return ", ".join(f"`{name}` string" for name in header)


def read_feed_text(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed as strings, selecting its declared columns by name, followed by any extra columns."""
    header = read_feed_header(spark, path, feed)
    extra_cols = [f"`{name}`" for name in header if name not in feed.columns]
    return read_csv(spark, path, build_string_schema(header)).select(
        *feed.columns, *extra_cols
    )


def cast_feed_types(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's integer columns, accepting values that are exported as '2.0' or with padding."""
    return raw_df.withColumns(
        {name: read_whole_number(col(name)) for name in feed.integer_columns}
    )


def is_unparseable(column: str) -> Column:
    """Check whether `cast_feed_types` would turn a non-null value into null."""
    return isnotnull(column) & isnull(read_whole_number(col(column)))


def read_feed_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed with its declared types. Extra columns are appended as strings."""
    return cast_feed_types(read_feed_text(spark, path, feed), feed)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of all files under `path` as file_name, line_no (1-based) and line_text."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place_in_split"),
        col("value").alias("line_text"),
    )
    numbered_lines = with_preceding(
        lines, ["file_name"], ["split", "place_in_split"], sums={"above": lit(1)}
    )
    return numbered_lines.select(
        "file_name", (col("above") + 1).alias("line_no"), "line_text"
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", compressed: bool = False
) -> None:
    """Write a DataFrame in the feed CSV format. Nulls become empty fields and line breaks become spaces."""
    single_line_cols = {
        name: _replace_line_breaks(col(f"`{name}`"))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    options = CSV_OPTIONS | _COMPRESSED_WRITE_OPTIONS if compressed else CSV_OPTIONS
    df.withColumns(single_line_cols).write.options(**options).csv(
        path, mode=mode, emptyValue=""
    )


def _replace_line_breaks(text: Column) -> Column:
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
