"""Metrics for late-arriving and out-of-order changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from tillworks.feeds import FEEDS, Feed
from tillworks.functions.dates import to_micros, micros_between, utc_date
from tillworks.operators.running import with_preceding
from tillworks.operators.tables import union_labelled
from tillworks.sources.dataset import Dataset

ALLOWED_DELAY = timedelta(hours=24)


def delay_micros() -> Column:
    return micros_between("changed_at", "received_at")


def is_late() -> Column:
    """Return whether a change's arrival delay exceeds `ALLOWED_DELAY`, or null if it has no timestamp."""
    return delay_micros() > to_micros(ALLOWED_DELAY)


def compute_daily_lateness(updates: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows that are late, out of order or missing an event time, per feed and UTC arrival date."""
    # Break ties in arrival time by event time, so rows received together are not counted as out of order.
    sort_keys = ["received_at", "changed_at", "update_id"]
    arrivals = {
        feed.updates_table: df.select(col(feed.key).alias("record_id"), *sort_keys)
        for feed, df in updates.items()
    }
    running_max_df = with_preceding(
        union_labelled(arrivals, "table_name"),
        ["table_name", "record_id"],
        sort_keys,
        maxima={"newest": col("changed_at")},
    )
    return running_max_df.groupBy(
        "table_name", utc_date("received_at").alias("received_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("changed_at")).alias("untimed_rows"),
        count_if(is_late()).alias("late_rows"),
        count_if(isnotnull("record_id") & (col("newest") > col("changed_at"))).alias(
            "overtaken_rows"
        ),
        (F.max(delay_micros()) / to_micros(timedelta(seconds=1))).alias(
            "max_delay_seconds"
        ),
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily update counts, including rows that are late, out of order or missing an event time."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_lateness({feed: dataset.updates(feed) for feed in FEEDS})
