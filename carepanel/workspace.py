"""Shared scratch space for intermediate tables, and concurrent submission of independent steps."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme that Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a location, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='carepanel-')}"


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_root()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch location under the shared root."""
    return f"{shared_root(spark)}/carepanel-{label}-{uuid.uuid4().hex}"


_SCRATCH_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables this thread creates in the block on exit, rather than at application shutdown."""
    token = _SCRATCH_SCOPE.set(folders := [])
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            _delete_scratch_folder(spark, folder)


def _write_scratch(rows: DataFrame, **options: int) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(folder)
    rows.write.options(**options).parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder), folder


def materialise(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table that lasts until application shutdown, and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives downstream joins accurate
    size statistics. Use a small ``rows_per_file`` for multi-megabyte rows, as Spark reads thousands per batch.
    """
    return _write_scratch(
        rows, **({"maxRecordsPerFile": rows_per_file} if rows_per_file else {})
    )[0]


class IterationCheckpoint:
    """Checkpoint iterative state to a scratch table, deleting the previous version after each write.

    The final version has the lifetime of the scratch scope in which this object was created.
    """

    def __init__(self) -> None:
        self._folder: str | None = None
        self._context = copy_context()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows``. The DataFrame returned by the previous call can no longer be read."""
        previous_folder = self._folder
        checkpointed_df, self._folder = self._context.run(_write_scratch, rows)
        if previous_folder:
            _delete_scratch_folder(rows.sparkSession, previous_folder)
        return checkpointed_df


def submit_in_background(spark: SparkSession, step: Callable[[], Any]) -> Future:
    """Run a step in a background thread that inherits the caller's Spark job group and scheduler pool."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(step))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to improve cluster utilisation, and return their results."""
    futures = [submit_in_background(spark, step) for step in steps]
    wait(futures)
    return [future.result() for future in futures]
