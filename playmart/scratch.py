"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written to randomly named folders created by this module. Only those folders are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from playmart.errors import PlaymartError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _ScratchFolder:
    """A newly created temporary folder on any Hadoop file system."""

    def __init__(self, context: SparkContext, parent: str):
        self._path = context._jvm.org.apache.hadoop.fs.Path(
            parent, f"playmart-{uuid.uuid4().hex}"
        )
        self._file_system = self._path.getFileSystem(context._jsc.hadoopConfiguration())
        self._file_system.mkdirs(self._path)
        self.uri = self._file_system.makeQualified(self._path).toString()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


_scope: ContextVar[_ScratchFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the enclosing scope or the application ends."""
    return f"{_current_folder(spark).uri}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage as Parquet and reading it back.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    return _stored(df, scratch_path(df.sparkSession, "rows"))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it wrote."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _stored(build_df(), path)


class LoopState:
    """Checkpointed state of an iterative job. Only the latest version is kept on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: _ScratchFolder | None = None

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``step(*args)``, then delete its intermediate results and the previous state."""
        previous_folder, self._folder = self._folder, _ScratchFolder(
            self._spark.sparkContext, _current_folder(self._spark).uri
        )
        with scratch_scope(self._spark):
            state = _stored(step(*args), f"{self._folder.uri}/rows")
        if previous_folder:
            previous_folder.remove()
        return state


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames that read them must not be used afterwards."""
    folder = _ScratchFolder(spark.sparkContext, _current_folder(spark).uri)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _current_folder(spark: SparkSession) -> _ScratchFolder:
    return _scope.get() or _application_folder(
        spark.sparkContext, spark.conf.get(SHARED_FOLDER_SETTING, None)
    )


@cache
def _application_folder(context: SparkContext, shared: str | None) -> _ScratchFolder:
    folder = _ScratchFolder(
        context,
        shared or context.getCheckpointDir() or _local_temp_folder(context.master),
    )
    folder.remove_on_exit()
    return folder


def _local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise PlaymartError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()
