"""Bronze layer: stores each feed as delivered, so that cleaning can always be rerun."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from tillworks.feeds import Feed, FeedTables
from tillworks.operators.tables import with_audit_timestamp, union_all
from tillworks.sources.csv_files import (
    resolve_feed_path,
    is_unparseable,
    read_feed_text,
    cast_feed_types,
)
from tillworks.sources.csv_lines import parse_columns_by_name
from tillworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INGESTION_TIMESTAMP_COLUMN = "ingestion_timestamp"


class IngestResult(NamedTuple):
    """Number of rows written and, per integer column, of non-empty values that failed to parse and became null."""

    rows: int
    unreadable: dict[str, int]


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    run_time: datetime | None = None,
    file_name: str | None = None,
    branch_lines: DataFrame | None = None,
) -> IngestResult:
    """Overwrite a feed's bronze table with its CSV files from the landing directory.

    `file_name` overrides the feed's default path with a file, directory or glob in the landing directory.
    `branch_lines` holds the lines of additional files, each with its own header. If given, the table gains
    `from_branch` and `file_name`, which also act as deduplication tie-breakers: main feed first, then by file.
    """
    path = (
        f"{landing_dir}/{file_name}"
        if file_name
        else resolve_feed_path(warehouse.spark, landing_dir, feed)
    )
    raw_df = read_feed_text(warehouse.spark, path, feed)
    if branch_lines is not None:
        branch_df = parse_columns_by_name(branch_lines, feed.columns).withColumn(
            "from_branch", lit(True)
        )
        raw_df = union_all([raw_df.withColumn("from_branch", lit(False)), branch_df])

    observation = Observation()
    metrics = [
        count_if(is_unparseable(name)).alias(name) for name in feed.integer_columns
    ]
    typed_df = cast_feed_types(
        raw_df.observe(observation, *metrics) if metrics else raw_df, feed
    )
    rows_written = warehouse.replace(
        feed.bronze_table,
        with_audit_timestamp(typed_df, INGESTION_TIMESTAMP_COLUMN, run_time),
    )
    unparseable_counts = {
        name: observation.get.get(name, 0) for name in feed.integer_columns
    }
    for name, count in unparseable_counts.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d unreadable values of %s",
            feed.name,
            count,
            name,
        )
    return IngestResult(rows_written, unparseable_counts)


def read_bronze_tables(warehouse: Warehouse) -> FeedTables:
    return FeedTables(lambda feed: warehouse.read(feed.bronze_table))
