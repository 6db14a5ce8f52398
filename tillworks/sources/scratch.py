"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor, can be read column by column and tells the
optimizer its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillworks.sources.filesystem import OwnedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the current `scratch_scope`, or otherwise at application exit."""
    return f"{_scope.get() or _get_application_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be written elsewhere before then."""
    path = new_scratch_path(spark, "scope")
    folder = OwnedFolder(spark, path)
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so downstream steps do not recompute it."""
    return _write_and_read(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "table")
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def frees_its_passes(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative DataFrame operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, "table")
        with scratch_scope(spark):
            return _write_and_read(spark, operator(rows, *args, **kwargs), path)

    return wrapper


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Write `rows` to a staging directory and yield the copy, read through `spark`.

    The copy is deleted when the block succeeds. On failure it is kept in the checkpoint directory, since
    it may be the only complete version of a table that was being overwritten.
    """
    path = f"{get_checkpoint_dir(spark)}/tillworks-staged-{uuid4().hex}"
    folder = OwnedFolder(spark, path)
    yield _write_and_read(spark, rows, f"{path}/rows")
    folder.remove()


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/tillworks-{uuid4().hex}"
    OwnedFolder(spark, path).remove_at_exit()
    return path
