"""Intermediate tables stored in a directory shared by all cluster nodes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanrisk.runtime.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanrisk-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, gives the planner accurate size statistics and
    allows column pruning on each read. It is deleted when the enclosing ``scratch_scope`` exits, or
    on application exit if there is no scope.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "scratch")
    df.write.parquet(folder)
    scratch_folders = _scoped_folders.get()
    if scratch_folders is None:
        HadoopFileSystem(spark, folder).remove_on_exit(folder)
    else:
        scratch_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within the block on exit, to limit storage use in long-running applications."""
    scratch_folders: list[str] = []
    reset_token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in scratch_folders:
            HadoopFileSystem(spark, folder).remove(folder)
