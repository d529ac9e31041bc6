"""Command-line interface: `python -m tallyhouse JOB INPUT [OUTPUT] [--option VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.quality import row_counts
from tallyhouse.analytics.views import register_views
from tallyhouse.catalog import JOBS, Job
from tallyhouse.plans.adhoc import write_query_results
from tallyhouse.plans.loads import import_flat_export
from tallyhouse.plans.refresh import run_pipeline
from tallyhouse.session import build_session
from tallyhouse.sources.formats import FORMATS, dataset_path, write_dataset
from tallyhouse.sources.synthetic import generate_tables
from tallyhouse.sources.tables import load_tables

MAX_DISPLAY_ROWS = 50


def demo(
    spark: SparkSession,
    out_dir: str,
    customers: int = 500,
    orders: int = 3500,
    seed: int = 42,
) -> DataFrame:
    """Generate synthetic sales data, run a full refresh and return the KPI summary."""
    run_pipeline(generate_tables(spark, customers, orders, seed), out_dir)
    return spark.read.parquet(dataset_path(f"{out_dir}/dashboard", "kpi_summary"))


def sql_file(
    spark: SparkSession,
    script: Path,
    data_dir: str,
    out_dir: str,
    parameters: Mapping[str, object] | None = None,
    orders_as: str | None = "orders",
    result_format: str = "csv",
) -> DataFrame:
    """Run a SQL file against the table and report views, and write each query's result."""
    register_views(load_tables(spark, data_dir), orders_as)
    results = write_query_results(
        spark, script.read_text("utf-8-sig"), out_dir, parameters, result_format
    )
    if not results:
        raise ValueError(f"{script} holds no query.")
    return row_counts(
        {f"statement_{number}": df for number, df in results.items()}, "result"
    )


COMMANDS = (demo, sql_file, import_flat_export, *JOBS.values())


def build_parser(
    jobs: Sequence[Job] = COMMANDS, default_format: str = "csv"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        _add_arguments(subparser, job, default_format)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = COMMANDS,
    default_format: str = "csv",
) -> None:
    """Run a job, optionally write its result, and print the first rows."""
    options = vars(build_parser(jobs, default_format).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir", None)
    result_format = options.pop("format", None)
    result = job(build_session(), **options)
    if result_dir:
        result = write_dataset(result, result_dir, job.__name__, result_format)
    result.show(MAX_DISPLAY_ROWS, truncate=60)


def _add_arguments(
    parser: argparse.ArgumentParser, job: Job, default_format: str
) -> None:
    parser.set_defaults(job=job)
    parameters = inspect.signature(job, eval_str=True).parameters
    for name, parameter in list(parameters.items())[1:]:
        if name == "data_dir":
            parser.add_argument(name, metavar="INPUT", help="folder of input tables")
        elif name == "out_dir":
            parser.add_argument(
                name, metavar="OUTPUT", help="folder for what the job stores"
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, metavar=name.upper(), type=parameter.annotation)
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter.annotation),
            )
    if "out_dir" not in parameters:
        parser.add_argument(
            "result_dir", metavar="OUTPUT", nargs="?", help="folder for its rows"
        )
        parser.add_argument(
            "--format",
            choices=FORMATS,
            default=default_format,
            help="default: %(default)s",
        )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Convert a type annotation to `add_argument` keyword arguments.

    Sequences accept multiple values, and mappings accept a JSON object.
    """
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}
