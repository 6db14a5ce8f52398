"""Read input tables from a data directory.

Three layouts are supported:

- an export, with one Parquet file or directory per table: `raw_orders`, `order_updates` and so on;
- an environment's warehouse location, whose bronze tables serve as the raw feeds;
- a landing directory of CSV feeds, which allows auditing them before ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.feeds import ITEMS, Feed, FeedTables
from tillworks.sources.csv_files import resolve_feed_path, read_feed_files, read_lines
from tillworks.sources.filesystem import Folder

ITEM_LINES = "item_csv_lines"
ITEM_LINES_SCHEMA = "file_name string, line_no int, line_text string"


class Dataset:
    """Reader for the tables in a data directory. Explicit Parquet schemas avoid a schema inference job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._entries = {
            name.removesuffix(".parquet"): name
            for name in Folder(spark, self._data_dir).names()
        }

    def holds(self, table: str) -> bool:
        return table in self._entries

    def table(self, table: str, schema: str | None = None) -> DataFrame:
        if not self.holds(table):
            raise FileNotFoundError(f"{self._data_dir} holds no table {table}")
        return self._spark.read.load(
            f"{self._data_dir}/{self._entries[table]}", "parquet", schema
        )

    def feed(self, feed: Feed) -> DataFrame:
        """Read a raw feed without cleaning it."""
        for table in (feed.bronze_table, feed.raw_table):
            if self.holds(table):
                return self.table(table, feed.schema)
        return read_feed_files(self._spark, self._landed(feed), feed).select(
            *feed.columns
        )

    def feeds(self) -> FeedTables:
        return FeedTables(self.feed)

    def updates(self, feed: Feed) -> DataFrame:
        """Read the incremental updates received after a feed's full load."""
        return self.table(feed.updates_table, feed.updates_schema)

    def item_lines(self) -> DataFrame:
        """Read the raw lines of the branches' order item files."""
        if self.holds(ITEM_LINES):
            return self.table(ITEM_LINES, ITEM_LINES_SCHEMA)
        return read_lines(self._spark, self._landed(ITEMS))

    def _landed(self, feed: Feed) -> str:
        return resolve_feed_path(self._spark, self._data_dir, feed)
