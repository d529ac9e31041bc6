"""Runtime helpers for scratch storage, checkpointing, caching and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from tallyhouse.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a unique path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/tallyhouse-output-{uuid4().hex}"


@cache
def session_scratch(spark: SparkSession) -> TemporaryFolder:
    """Return a scratch folder under the shared folder that lasts until the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the enclosing `scratch_scope` folder, falling back to the session's scratch folder."""
    return (_scoped_scratch.get() or session_scratch(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared scratch storage and return a DataFrame that reads it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    The files are kept until the enclosing `scratch_scope` exits, or otherwise the application.
    """
    return _materialize_to_parquet(
        rows, f"{get_scratch_folder(rows.sparkSession)}/{uuid4().hex}"
    )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for iterative jobs that keeps only the latest iteration to limit disk usage."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint. Only `rows` may depend on it."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, get_scratch_folder(spark))
        # Otherwise Spark keeps this iteration's shuffle files until the next garbage collection.
        original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        try:
            materialized = _materialize_to_parquet(rows, f"{self._folder.path}/rows")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)
        if previous_folder:
            previous_folder.remove()
        return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the `with` block on exit."""
    scratch = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete any intermediate results it materialized."""
    path = f"{get_scratch_folder(spark)}/{uuid4().hex}"
    with scratch_scope(spark):
        return _materialize_to_parquet(build_df(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def thread_safe_cache(func: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize `func` with a per-key lock, so concurrent callers wait for the first result."""
    locks: dict[Item, Lock] = {}
    cached_func = cache(func)

    def wrapper(key: Item) -> Result:
        with locks.setdefault(key, Lock()):
            return cached_func(key)

    return wrapper


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, to improve cluster utilization for small jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda step: step(), steps)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
