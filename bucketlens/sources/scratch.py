"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Unlike cached blocks, a materialized table survives executor loss. It also truncates the lineage, so a step
with two downstream consumers reads and parses the log only once. Each application stores these tables in its
own directory, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bucketlens.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, deleted when the current ``scratch_scope`` or the application ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid4().hex}"


def application_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that outlives any ``scratch_scope``."""
    return f"{_application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Intended for long-running sessions.

    Write or collect results inside the block: DataFrames created there may depend on those tables.
    """
    app_dir = _application_folder(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back.

    A DataFrame previously returned by this function is passed through unchanged.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete a table created by ``materialize`` once an iteration no longer needs it."""
    path = _materialized.pop(df)
    FileSystem(df.sparkSession, path).remove_own_folder(path)


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        app_dir = f"{checkpoint_dir.rstrip('/')}/bucketlens-{uuid4().hex}"
        FileSystem(spark, app_dir).create_folder(app_dir, remove_on_exit=True)
        _application_folders[checkpoint_dir] = app_dir
    return _application_folders[checkpoint_dir]
