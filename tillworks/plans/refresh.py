"""Full refresh: rebuilds an environment's twelve tables from the four CSV feeds in the landing directory."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Mapping
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillworks.feeds import FEEDS, ITEMS, Feed
from tillworks.operators.tables import count_table_rows
from tillworks.plans.bronze import ingest
from tillworks.plans.gold import GOLD_TABLES, build_gold_tasks
from tillworks.plans.silver import SILVER_TABLES, run_silver
from tillworks.session import run_concurrently
from tillworks.sources.filesystem import Folder
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SETUP_TASK = "setup"
SILVER_TASK = "silver_transform"
TABLES = (*[feed.bronze_table for feed in FEEDS], *SILVER_TABLES, *GOLD_TABLES)
TASK_BY_TABLE = {
    table: SILVER_TASK if table in SILVER_TABLES else table for table in TABLES
}
TASKS = (SETUP_TASK, *dict.fromkeys(TASK_BY_TABLE.values()))

_STARTED = "started"


class RunLog:
    """Tracks a run's completed tasks as empty `<task>.<attempt>` marker files alongside the tables."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        if not re.fullmatch(r"\w[\w.-]*", run_id):
            raise ValueError(f"not a valid run id: {run_id!r}")
        self._folder = Folder(warehouse.spark, f"{warehouse.location}/_runs/{run_id}")

    def start_attempt(self) -> int:
        attempt = 1 + sum(task == _STARTED for task, _ in self._entries())
        self.record(_STARTED, attempt)
        return attempt

    def record(self, task: str, attempt: int) -> None:
        self._folder.touch(f"{task}.{attempt}")

    def finished(self) -> dict[str, int]:
        """Map each completed task to the attempt that completed it."""
        return {task: attempt for task, attempt in self._entries() if task != _STARTED}

    def _entries(self) -> list[tuple[str, int]]:
        return [
            (task, int(attempt))
            for task, attempt in (name.split(".") for name in self._folder.names())
        ]


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    run_id: str | None = None,
    run_time: datetime | None = None,
    only: Collection[str] = TASKS,
    file_names: Mapping[Feed, str] | None = None,
    branch_lines: DataFrame | None = None,
) -> str:
    """Rebuild all twelve tables, each layer from the stored upstream layer, and return the run id.

    Pass the id of an interrupted run to resume it: completed tasks are skipped and the rest rerun in
    full. Every task overwrites its tables, so partial output from an interrupted task is harmless.
    `only` limits the run to the given tasks, and `file_names` overrides a feed's default path in the
    landing directory. `branch_lines` holds the lines of additional order item files.
    """
    if unknown_tasks := set(only).difference(TASKS):
        raise ValueError(f"no such task: {', '.join(sorted(unknown_tasks))}")
    run_time = run_time or datetime.now(timezone.utc)
    run_id = run_id or f"{run_time:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    run_log = RunLog(warehouse, run_id)
    pending_tasks = set(only).difference(run_log.finished())
    attempt = run_log.start_attempt()
    log.info(
        "refresh %s of %s: attempt %d, %d tasks to do",
        run_id,
        warehouse.namespace,
        attempt,
        len(pending_tasks),
    )

    def run_bronze(feed: Feed) -> None:
        feed_branch_lines = branch_lines if feed == ITEMS else None
        ingest(
            warehouse,
            feed,
            landing_dir,
            run_time,
            (file_names or {}).get(feed),
            feed_branch_lines,
        )

    def run_task(name: str, action: Callable[[], object]) -> None:
        action()
        run_log.record(name, attempt)

    layers = (
        {SETUP_TASK: Folder(warehouse.spark, landing_dir).create},
        {feed.bronze_table: partial(run_bronze, feed) for feed in FEEDS},
        {SILVER_TASK: partial(run_silver, warehouse, run_time)},
        build_gold_tasks(warehouse, run_time),
    )
    for tasks in layers:
        actions = [
            partial(run_task, name, task)
            for name, task in tasks.items()
            if name in pending_tasks
        ]
        with scratch_scope(warehouse.spark):
            run_concurrently(warehouse.spark, actions)
    return run_id


def table_counts(warehouse: Warehouse, tables: Collection[str] = TABLES) -> DataFrame:
    return count_table_rows({table: warehouse.read(table) for table in tables})


def with_source_counts(counts: DataFrame) -> DataFrame:
    """Add the row count of each silver table's bronze source as `source_row_count`."""
    source_counts = counts.select(
        _map_table_name({feed.bronze_table: feed.silver_table for feed in FEEDS}).alias(
            "table_name"
        ),
        col("row_count").alias("source_row_count"),
    )
    return counts.join(source_counts, "table_name", "left")


def build_refresh_report(
    warehouse: Warehouse, tables: Collection[str] = TABLES
) -> DataFrame:
    """Report the row count of each stored table and, for each clean table, its source row count."""
    return with_source_counts(table_counts(warehouse, tables))


def build_attempts_report(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Report each table's row count and the task and attempt that wrote it. The run must have completed."""
    attempts = RunLog(warehouse, run_id).finished()
    return table_counts(warehouse).select(
        "table_name",
        _map_table_name(TASK_BY_TABLE).alias("task_name"),
        _map_table_name(
            {table: attempts[task] for table, task in TASK_BY_TABLE.items()}
        ).alias("attempt"),
        "row_count",
    )


def refresh_and_compare(
    warehouse: Warehouse, landing_dir: str, run_id: str | None = None
) -> DataFrame:
    """Refresh an already populated environment and report each table's row count before and after."""
    counts_before = materialize(
        table_counts(warehouse).withColumnRenamed("row_count", "rows_before")
    )
    refresh(warehouse, landing_dir, run_id)
    return counts_before.join(
        table_counts(warehouse).withColumnRenamed("row_count", "rows_after"),
        "table_name",
    )


def _map_table_name(values: Mapping[str, object]) -> Column:
    return coalesce(
        *[
            when(col("table_name") == table, lit(value))
            for table, value in values.items()
        ]
    )
