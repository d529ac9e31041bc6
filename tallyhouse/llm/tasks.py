"""Helpers for running this package's Python code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.files import write_bytes
from tallyhouse.runtime import session_scratch

# Limit worker memory by converting this many rows to Python objects at a time, not a whole batch.
ROW_BATCH_SIZE = 256


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{session_scratch(spark).path}/{package_dir.name}-{uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def make_broadcast_udf(
    spark: SparkSession, func: Callable[[Any], Any], return_type: DataType | str
) -> Callable[[Column], Column]:
    """Wrap a scalar function as an Arrow UDF.

    `func` is broadcast, so a bound method's model is sent to each worker once, and any state it
    caches there is reused across tasks.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    return_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_chunks(batches):
            yield pa.array(list(map(broadcast_func.value, values)), arrow_type)

    return F.arrow_udf(apply, return_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream the rows of each partition, as dictionaries, through a generator."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(_iter_chunks(batches)))
        while chunk := list(islice(results, ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(apply, schema)


def force_repartition(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to the full shuffle partition count so AQE does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _iter_chunks(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield batch.slice(start, ROW_BATCH_SIZE).to_pylist()


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def flatten_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    list_array = column.combine_chunks()
    row_idx = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().to_numpy()
    )
    return list_array.flatten().to_numpy(zero_copy_only=False), row_idx


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
