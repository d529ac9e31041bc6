"""Temporary views that expose the tables and reports to Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.reports import REPORTS
from tallyhouse.runtime import map_concurrently, materialize
from tallyhouse.schema import TABLES, SalesTables

# First-stage views in report_views.sql read only base tables. Second-stage views are the shared
# aggregates that depend on them.
FIRST_STAGE_VIEWS = (
    "sales_by_order",
    "sales_by_product",
    "region_product_rank",
    "discount_impact",
    "shipping_days_by_region",
)
SECOND_STAGE_VIEWS = ("sales_by_month", "sales_by_customer")

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""


class StatementError(RuntimeError):
    """Raised when a SQL statement fails. The message includes its number, text and the cause."""


def register_views(tables: SalesTables, orders_alias: str | None = None) -> None:
    """Register the five tables and twelve reports as temporary views.

    The views are lazy: a statement computes only what it reads. `orders_alias` adds an alias for
    `sales_orders`. It does not default to `orders`, which would shadow the TPC-H table.
    """
    for table in TABLES:
        tables[table].createOrReplaceTempView(table.name)
    if orders_alias:
        tables.orders.createOrReplaceTempView(orders_alias)
    script = (
        resources.files(__package__).joinpath("report_views.sql").read_text("utf-8")
    )
    tables.items.sparkSession.sql(script)


def materialize_report_views(spark: SparkSession) -> dict[str, DataFrame]:
    """Materialize all registered reports and replace their views with the results."""
    for names in (
        FIRST_STAGE_VIEWS,
        SECOND_STAGE_VIEWS,
        [name for name in REPORTS if name not in FIRST_STAGE_VIEWS],
    ):
        _materialize_views(spark, names)
    return {name: spark.table(name) for name in REPORTS}


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements on semicolons outside quotes and comments."""
    chunks = re.findall(f"(?s)(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script)
    return [
        chunk.strip()
        for chunk in chunks
        if re.sub(f"(?s){_COMMENT_PATTERN}", "", chunk).strip()
    ]


def run_statements(
    spark: SparkSession,
    script: str,
    parameters: Mapping[str, object] | None = None,
    result_handler: Callable[[int, DataFrame], DataFrame] = lambda number, df: df,
) -> Iterator[DataFrame]:
    """Run each statement in order and yield its result after applying `result_handler`.

    The handler receives the 1-based statement number and the result DataFrame. A Spark error in
    the statement or the handler is re-raised as `StatementError`.
    """
    for number, statement in enumerate(split_statements(script), 1):
        try:
            result = result_handler(
                number, spark.sql(statement, args=dict(parameters or {}))
            )
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(
                f"Statement {number} failed:\n{statement}\n{error}"
            ) from error
        yield result


def _materialize_views(spark: SparkSession, names: Iterable[str]) -> None:
    results = map_concurrently(
        spark, lambda name: materialize(spark.table(name)), names
    )
    for name, df in zip(names, results):
        df.createOrReplaceTempView(name)
