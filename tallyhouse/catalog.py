"""All runnable jobs by name, and the SQL that states what they return."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    adhoc,
    audits,
    baskets,
    changes,
    customers,
    demo,
    estimates,
    loads,
    marts,
    predictions,
    refresh,
    reports,
    trends,
)
from tallyhouse.streaming import bookings, ingest, shipping
from tallyhouse.streaming import reports as live_reports

Job = Callable[..., DataFrame]

_MODULES = (
    refresh,
    reports,
    adhoc,
    demo,
    loads,
    audits,
    changes,
    marts,
    trends,
    customers,
    baskets,
    estimates,
    predictions,
    ingest,
    live_reports,
    bookings,
    shipping,
)

# A job is a public function whose first two parameters are a session and an input folder.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def load_expected_sql(job: Job) -> str | None:
    """A DuckDB statement of the job's result over its input tables, if SQL can state it.

    In a statement's file, `${name}` stands for the statement of the job of that name.
    """
    folder = resources.files(job.__module__.rpartition(".")[0]) / "sql"

    def statement(name: str) -> str:
        text = (folder / f"{name}.sql").read_text("utf-8")
        return re.sub(r"\$\{(\w+)\}", lambda mention: statement(mention[1]), text)

    is_stated = (folder / f"{job.__name__}.sql").is_file()
    return prepend_shared_ctes(statement(job.__name__)) if is_stated else None


def prepend_shared_ctes(statement: str) -> str:
    """Put the common table expressions that the DuckDB statements share in front of one."""
    shared = resources.files("tallyhouse.plans") / "sql" / "shared_views.sql"
    return f"{shared.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
