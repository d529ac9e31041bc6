"""Helpers for collecting and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.catalog import Job, load_expected_sql, prepend_shared_ctes


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in order, with timestamps as UTC instants."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_text(result: DataFrame) -> list[str]:
    """Collect all rows as comma-separated strings, in order, to compare with hand-computed values."""
    return [", ".join(map(str, row)) for row in rows_of(result)]


def list_data_files(folder: str | Path) -> set[str]:
    """List the data files under `folder` recursively. Every write produces new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def _stages_after(spark: SparkSession, stage_id: int) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
    newest_first = stages.iterator()
    while (
        newest_first.hasNext() and (stage := newest_first.next()).stageId() > stage_id
    ):
        yield stage


def _latest_stage_id(spark: SparkSession) -> int:
    return next((stage.stageId() for stage in _stages_after(spark, -1)), -1)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that, after the block exits, returns how many input records it read."""
    last_stage_id, counts = _latest_stage_id(spark), []
    yield lambda: sum(counts)
    counts += [stage.inputRecords() for stage in _stages_after(spark, last_stage_id)]


@contextmanager
def largest_task(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that, after the block exits, returns the max shuffle records read per task."""
    last_stage_id = _latest_stage_id(spark)
    counts = []
    yield lambda: max(counts)
    store = spark.sparkContext._jsc.sc().statusStore()
    for stage in _stages_after(spark, last_stage_id):
        if stage.shuffleReadRecords():
            tasks = store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            ).iterator()
            while tasks.hasNext():
                counts.append(
                    tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()
                )


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet dataset in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(folder: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may use shared CTEs such as `wide_lines`."""
    with connect_duckdb(folder) as connection:
        return rows_of(connection.sql(prepend_shared_ctes(sql)).to_arrow_table())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert the rows are equal as multisets. Floats use a tolerance; other values match exactly."""

    def sort_key(row: tuple) -> list:
        return [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Job, folder: str | Path) -> None:
    """Assert the result has the same schema and rows as the job's reference SQL run on `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_expected_sql(job)).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(rows_of(result), rows_of(expected))
