"""File system utilities that the DataFrame reader and writer APIs do not provide.

They use the session's Hadoop FileSystem, so they work on any path that Spark can read.
"""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _write(fs, hadoop_path, content: bytes) -> None:
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    _write(*_get_fs_and_path(spark, path), content)


def merge_part_files(
    spark: SparkSession, source_dir: str, path: str, header: bytes
) -> None:
    """Concatenate `header` and the part files in `source_dir`, in order, into a file at `path`."""
    source_fs, source_path = _get_fs_and_path(spark, source_dir)
    entries = (entry.getPath() for entry in source_fs.listStatus(source_path))
    part_files = [entry for entry in entries if entry.getName().startswith("part-")]
    target_fs, target_path = _get_fs_and_path(spark, path)
    with closing(target_fs.create(target_path)) as output_stream:
        output_stream.write(header)
        for part in sorted(
            part_files, key=lambda part: int(part.getName().split("-")[1])
        ):
            with closing(source_fs.open(part)) as input_stream:
                input_stream.transferTo(output_stream)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_partition_values(spark: SparkSession, path: str) -> set[str]:
    """Return the values of a table's first partition column without a recursive listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return {entry.getPath().getName().partition("=")[2] for entry in entries} - {""}


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of `df` is at or under `path`."""
    target = urlsplit(as_uri(df.sparkSession, path))
    return exists(df.sparkSession, path) and any(
        source[:2] == target[:2] and f"{source.path}/".startswith(f"{target.path}/")
        for source in map(urlsplit, df.inputFiles())
    )


class JobStateStore:
    """A small JSON key-value store that persists job state between runs.

    Writes alternate between two files, so a crash mid-write leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, hadoop_path = _get_fs_and_path(spark, path)
        self._files = [hadoop_path.suffix(f"-{slot}.json") for slot in (0, 1)]
        self._values = max(
            map(self._read, self._files), key=lambda state: state["revision"]
        )

    def get(self, name: str, default: Any = None) -> Any:
        return self._values.get(name, default)

    def save(self, **updates: Any) -> None:
        """Atomically update the given keys."""
        state = {**self._values, **updates, "revision": self._values["revision"] + 1}
        _write(
            self._system, self._files[state["revision"] % 2], json.dumps(state).encode()
        )
        self._values = state

    def _read(self, file) -> dict[str, Any]:
        empty_state = {"revision": 0}
        if not self._system.exists(file):
            return empty_state
        stream = self._system.open(file)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return empty_state
        finally:
            stream.close()


class TemporaryFolder:
    """A uniquely named directory under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tallyhouse-scratch-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of at exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
