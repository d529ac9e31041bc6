"""Read and write the five sales tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyhouse import files
from tallyhouse.schema import TABLES, SalesTables, Table
from tallyhouse.sources.formats import dataset_path, read_dataset, write_datasets


def load_tables(
    spark: SparkSession, folder: str, format: str = "parquet"
) -> SalesTables:
    """Read the tables stored as `<folder>/<table>.<format>` using their declared schemas.

    A column missing from a file takes its default, if it has one. Explicit nulls stay null.
    """

    def read_table(table: Table) -> DataFrame:
        # CSV cannot distinguish missing values from nulls, and its header must list every column.
        schema = table.schema if format == "csv" else _schema_with_defaults(table)
        return read_dataset(spark, folder, table.name, schema, format)

    return SalesTables(read_table)


def write_tables(
    tables: SalesTables,
    folder: str,
    format: str = "parquet",
    only: Sequence[Table] = TABLES,
) -> SalesTables:
    """Overwrite the five tables in `folder`, or the subset in `only`, and read them back."""
    datasets = {table.name: tables[table] for table in only}
    for name, df in datasets.items():
        _check_not_overwriting_input(df, dataset_path(folder, name, format))
    write_datasets(datasets, folder, format)
    return load_tables(tables[only[0]].sparkSession, folder, format)


def conform_table(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of `df` to match the schema of `table`.

    A missing optional column takes its default, or null. Explicit nulls stay null.
    """
    missing_cols = [
        name for name in (table.key, *table.required) if name not in df.columns
    ]
    if missing_cols:
        raise ValueError(f"{table.name} needs the columns {', '.join(missing_cols)}.")

    def get_or_default(name: str) -> Column:
        return (
            F.col(name)
            if name in df.columns
            else F.expr(table.defaults.get(name, "NULL"))
        )

    return df.select(
        *(
            get_or_default(field.name).cast(field.dataType).alias(field.name)
            for field in table.schema
        )
    )


def from_rows(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from positional tuples, for small datasets such as a product catalogue.

    Using Arrow embeds the rows in the query plan, with a known size and no Python workers.
    """
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    return spark.createDataFrame(arrow_table, table.schema)


def _schema_with_defaults(table: Table) -> StructType:
    """Return the schema with the metadata that Spark's file readers use to fill missing columns."""
    return StructType(
        [
            (
                StructField(
                    field.name, field.dataType, metadata={"EXISTS_DEFAULT": default}
                )
                if (default := table.defaults.get(field.name))
                else field
            )
            for field in table.schema
        ]
    )


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if `df` reads from `path`, since Spark would delete the input before reading it."""
    if files.reads_from(df, path):
        raise ValueError(
            f"{path} is also an input; store the tables in another folder."
        )
