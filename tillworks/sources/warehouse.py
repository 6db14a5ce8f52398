"""Read and write an environment's warehouse tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from tillworks.operators.joins import lookup
from tillworks.sources.filesystem import Folder, OwnedFolder
from tillworks.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_NAMESPACE = re.compile(r"\w+(\.\w+)?", re.ASCII)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """A catalog namespace (`schema` or `catalog.schema`) of Parquet tables, created if missing.

    Each table is stored in `<location>/<table>`, where `location` defaults to the namespace's catalog
    location. The directories are the source of truth: a table missing from the session's catalog is
    registered on first use. Only one job may write to a table at a time.

    A partition column prefixed with an underscore only controls file layout and is hidden from readers.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not _NAMESPACE.fullmatch(namespace):
            raise ValueError(f"not a valid namespace: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        location = location and Folder(spark, location).uri()
        location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}{location_clause}")
        self.location = Folder(
            spark, spark.catalog.getDatabase(namespace).locationUri
        ).uri()
        if location and location != self.location:
            raise ValueError(
                f"{namespace} already exists at {self.location}, not at {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse whose files last until the application exits."""
        return cls(
            spark, f"scratch_{uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def holds(self, table: str) -> bool:
        return Folder(self.spark, self.location).holds(table)

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table, picking up recent writes from streams or other sessions."""
        catalog = self.spark.catalog
        qualified_name = self.name(table)
        if catalog.tableExists(qualified_name):
            catalog.refreshTable(qualified_name)
        elif self.holds(table):
            has_hidden_partitions = any(
                _is_hidden_partition_column(entry) and "=" in entry
                for entry in Folder(self.spark, self.path(table)).names()
            )
            catalog.createTable(
                qualified_name,
                self.path(table),
                "parquet",
                recursiveFileLookup=str(has_hidden_partitions),
            )
            if self._is_partitioned(qualified_name):
                catalog.recoverPartitions(qualified_name)
        else:
            raise FileNotFoundError(f"{qualified_name} has not been stored yet")
        return self.spark.table(qualified_name)

    def declare(self, table: str, schema: str, partition_by: str) -> None:
        """Register a partitioned table if needed, so it can be read even before any data is written."""
        if not self.spark.catalog.tableExists(self.name(table)):
            Folder(self.spark, self.path(table)).create()
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({schema}) USING parquet "
                f"PARTITIONED BY ({partition_by}) LOCATION {_quote_sql_string(self.path(table))}"
            )
            self.spark.catalog.recoverPartitions(self.name(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite a table with `df` and return the number of rows written.

        Data is written to a staging directory first, so `df` may be derived from the target table, and a
        failed job leaves the table either unchanged or missing. On success, no old files remain.

        With `gather=False`, each task writes its own file in each partition, which avoids a shuffle.
        """
        if gather and partition_by and not _is_hidden_partition_column(partition_by):
            df = _rebalance_for_write(df, partition_by)
        staging_path = f"{self.location}/incoming-{table}-{uuid4().hex}"
        observation = Observation()
        staging_folder = OwnedFolder(self.spark, staging_path)
        try:
            _writer(df.observe(observation, count("*").alias("rows"))).parquet(
                staging_path, "append", partition_by
            )
        except BaseException:
            staging_folder.remove()
            raise

        qualified_name = self.name(table)
        row_count = observation.get["rows"]
        has_hidden_partitions = _is_hidden_partition_column(partition_by)
        has_visible_partitions = partition_by and not has_hidden_partitions
        if row_count and not (
            has_visible_partitions
            or self.holds(table)
            or self.spark.catalog.tableExists(qualified_name)
        ):
            staging_folder.move_into(self.path(table))
            schema = (
                df.drop(partition_by) if has_hidden_partitions else df
            ).schema.toNullable()
            self.spark.catalog.createTable(
                qualified_name,
                self.path(table),
                "parquet",
                schema,
                recursiveFileLookup=str(has_hidden_partitions),
            )
        else:
            self._store_empty(
                table,
                self.spark.read.schema(df.schema).parquet(staging_path),
                partition_by,
            )
            staging_folder.move_into(self.path(table))
            self._notice_files(table, partition_by)
        log.info("%s: %d rows written", qualified_name, row_count)
        return row_count

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if missing."""
        if self.holds(table):
            _writer(df).parquet(self.path(table), "append")
        else:
            self.replace(table, df)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, partition_values: Collection
    ) -> None:
        """Overwrite the partitions in `partition_values` with `df`, leaving other partitions unchanged.

        `df` may be derived from the target table: old files are replaced only after all new ones are written.
        """
        if not partition_values:
            return
        observation = Observation()
        observed_df = _rebalance_for_write(df, partition_by).observe(
            observation,
            collect_set(_format_partition_value(col(partition_by))).alias("filled"),
        )
        writer = _writer(observed_df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table), "overwrite", partition_by)
        partition_names = {
            _NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        for empty_partition in partition_names.difference(observation.get["filled"]):
            empty_df = df.drop(partition_by).limit(0)
            empty_df.write.parquet(
                f"{self.path(table)}/{partition_by}={empty_partition}", "overwrite"
            )
        self._notice_files(table, partition_by)
        log.info("%s: %d partitions rewritten", self.name(table), len(partition_values))

    def write_partition(
        self, table: str, df: DataFrame, partition_by: str, partition_value: int
    ) -> None:
        """Overwrite and register a single integer-valued partition. Retrying the write is idempotent."""
        _writer(df).parquet(
            f"{self.path(table)}/{partition_by}={partition_value}", "overwrite"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({partition_by} = {partition_value})"
        )

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        salted: bool = False,
    ) -> None:
        """Upsert and delete rows by key. The merge is idempotent.

        `changes` has one row per key, with the table's columns and `is_deleted`. It is read several
        times, so it should be materialized. For a partitioned table, only the affected partitions are
        rewritten. If the partition column is part of the key, rows cannot change partition, so the other
        partitions are not scanned either. Set `salted` if the table may contain duplicate rows.
        """
        target_df = self.read(table)
        upserts_df = changes.filter(~col("is_deleted")).select(*target_df.columns)
        join_changed_keys = partial(
            lookup,
            parents=changes.select(*keys),
            on=keys,
            nulls_match=True,
            salted=salted,
        )
        if partition_by is None:
            self.replace(
                table,
                join_changed_keys(target_df, how="left_anti").unionByName(upserts_df),
            )
            return
        affected_df = (
            changes
            if partition_by in keys
            else join_changed_keys(target_df, how="left_semi").unionByName(upserts_df)
        )
        if affected_partitions := get_partition_values(affected_df, partition_by):
            unchanged_df = join_changed_keys(
                target_df.filter(
                    build_partition_filter(partition_by, affected_partitions)
                ),
                how="left_anti",
            )
            self.replace_partitions(
                table,
                unchanged_df.unionByName(upserts_df),
                partition_by,
                affected_partitions,
            )

    def _store_empty(
        self, table: str, template_df: DataFrame, partition_by: str | None
    ) -> None:
        """Overwrite a table with an empty DataFrame, keeping its catalog entry if the layout is unchanged."""
        qualified_name = self.name(table)
        has_hidden_partitions = _is_hidden_partition_column(partition_by)
        writer = (
            (template_df.drop(partition_by) if has_hidden_partitions else template_df)
            .limit(0)
            .write.mode("overwrite")
        )
        if partition_by is None and self._is_plain_table_of(
            qualified_name, template_df
        ):
            writer.insertInto(qualified_name)
        else:
            writer.options(
                path=self.path(table),
                partitionOverwriteMode="static",
                recursiveFileLookup=has_hidden_partitions,
            )
            writer.saveAsTable(
                qualified_name,
                "parquet",
                partitionBy=None if has_hidden_partitions else partition_by,
            )

    def _notice_files(self, table: str, partition_by: str | None) -> None:
        if partition_by and not _is_hidden_partition_column(partition_by):
            self.spark.catalog.recoverPartitions(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def _is_plain_table_of(self, qualified_name: str, df: DataFrame) -> bool:
        if (
            not self.spark.catalog.tableExists(qualified_name)
            or self.spark.table(qualified_name).dtypes != df.dtypes
        ):
            return False
        return not self._is_partitioned(qualified_name)

    def _is_partitioned(self, qualified_name: str) -> bool:
        return any(
            column.isPartition
            for column in self.spark.catalog.listColumns(qualified_name)
        )


@contextmanager
def throwaway_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary warehouse and drop it on exit, so no entries remain even in a persistent catalog."""
    warehouse = Warehouse.scratch(spark)
    try:
        yield warehouse
    finally:
        spark.sql(f"DROP SCHEMA {warehouse.namespace} CASCADE")


def get_partition_values(df: DataFrame, partition_by: str) -> list:
    """Collect the distinct partition values. Partitions are calendar periods, so cardinality is low."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def build_partition_filter(partition_by: str, partition_values: Collection) -> Column:
    """Build a partition pruning filter for the given values, which may include null."""
    in_partitions = col(partition_by).isin(
        [value for value in partition_values if value is not None]
    )
    return (
        in_partitions | col(partition_by).isNull()
        if None in partition_values
        else in_partitions
    )


def _writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's compression codec if set, otherwise Zstandard.

    Tables are mostly IDs, which compress much better with Zstandard than with Snappy.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def _is_hidden_partition_column(partition_by: str | None) -> bool:
    return partition_by is not None and partition_by.startswith("_")


def _rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance so each small partition is written as one file and large ones are split across tasks."""
    return df.hint("rebalance", partition_by)


def _format_partition_value(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(_NULL_PARTITION))


def _quote_sql_string(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
