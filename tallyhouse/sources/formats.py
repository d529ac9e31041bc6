"""Dataset readers and writers for the supported file formats."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from io import StringIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse import files
from tallyhouse.runtime import map_concurrently, get_scratch_folder, scratch_scope

# Spreadsheet-compatible RFC 4180: a header row, doubled quotes and no trimming. Setting the line
# separator explicitly stops the reader from normalising carriage returns inside quoted values.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {**_CSV_DIALECT, "emptyValue": ""},
}

_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        # The default for this option is NUL, which the reader would then drop from quoted values.
        "charToEscapeQuoteEscaping": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}

FORMATS = tuple(_READ_OPTIONS)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def dataset_path(folder: str, name: str, format: str = "parquet") -> str:
    """Return the path of a dataset, which may be a single file or a folder of part files."""
    if format not in FORMATS:
        raise ValueError(
            f"Unknown format {format!r}; choose from {', '.join(FORMATS)}."
        )
    return f"{folder}/{name}.{format}"


def read_dataset(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    format: str = "parquet",
) -> DataFrame:
    """Read a dataset with an explicit schema, so no schema inference job is triggered."""
    path = dataset_path(folder, name, format)
    reader = spark.read.format(format).schema(schema).options(**_READ_OPTIONS[format])
    if format == "csv":
        # multiLine makes files unsplittable, and only string columns can contain line breaks.
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader.option(
            "multiLine", any(field.dataType == StringType() for field in fields)
        )
    return reader.load(path)


def write_dataset(
    df: DataFrame, folder: str, name: str, format: str = "parquet"
) -> DataFrame:
    """Overwrite a dataset and read it back. Sort order is preserved across part files."""
    path = dataset_path(folder, name, format)
    df.write.format(format).mode("overwrite").options(**_WRITE_OPTIONS[format]).save(
        path
    )
    return read_dataset(df.sparkSession, folder, name, df.schema, format)


def write_csv_file(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite `<name>.csv` with a single spreadsheet-compatible file, preserving row order.

    Part files are written in parallel and then concatenated. This is intended for reports; use
    `write_dataset` for tables.
    """
    spark, header = df.sparkSession, StringIO()
    csv.writer(header, lineterminator=_CSV_DIALECT["lineSep"]).writerow(df.columns)
    options = {**_WRITE_OPTIONS["csv"], "header": "false", "maxRecordsPerFile": 0}
    with scratch_scope(spark):
        parts_path = f"{get_scratch_folder(spark)}/parts"
        df.write.format("csv").options(**options).save(parts_path)
        files.merge_part_files(
            spark, parts_path, f"{folder}/{name}.csv", header.getvalue().encode()
        )


def write_datasets(
    datasets: Mapping[str, DataFrame], folder: str, format: str = "parquet"
) -> dict[str, DataFrame]:
    """Overwrite several named datasets concurrently and read them back."""

    def write(name: str) -> DataFrame:
        return write_dataset(datasets[name], folder, name, format)

    spark = next(iter(datasets.values())).sparkSession
    return dict(zip(datasets, map_concurrently(spark, write, datasets)))


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], keep_others: bool
) -> None:
    """Overwrite a partitioned Parquet table, or only the partitions in `df` if `keep_others` is set.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    (
        df.hint("rebalance", partition_cols[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_partitioned(
    df: DataFrame, folder: str, name: str, partition_col: str, keep_others: bool = False
) -> DataFrame:
    """Write a Parquet dataset partitioned by one column and read back the full dataset."""
    overwrite_partitions(df, dataset_path(folder, name), [partition_col], keep_others)
    return read_dataset(df.sparkSession, folder, name, df.schema).select(*df.columns)


def replace_partition(
    df: DataFrame, folder: str, name: str, partition_col: str, value: str | None
) -> DataFrame:
    """Overwrite one partition with the matching rows of `df`, even if no rows match."""
    path = f"{dataset_path(folder, name)}/{partition_col}={quote(value or NULL_PARTITION, safe='')}"
    partition_df = df.filter(F.col(partition_col).eqNullSafe(value)).drop(partition_col)
    partition_df.hint("rebalance").write.mode("overwrite").parquet(path)
    return read_dataset(df.sparkSession, folder, name, df.schema).select(*df.columns)
