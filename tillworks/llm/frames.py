"""Shared DataFrame helpers. Intermediate results are written to the cluster's checkpoint directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from tillworks.session import temporary_settings
from tillworks.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and let Spark delete upstream shuffle files, which can be as large as the corpus."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Run `checkpoint_and_cleanup` and also return an aggregate observed during the write (0 for empty input)."""
    observation = Observation()
    return (
        checkpoint_and_cleanup(df.observe(observation, metric.alias("total"))),
        observation.get.get("total") or 0,
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit partition count so AQE does not coalesce compute-heavy tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name
