"""Fault injection helpers that crash a job between writes to simulate a node failure."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock
from typing import TypeVar

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhouse.files import JobStateStore

CRASH_MESSAGE = "a crash staged by the test"
MAX_ATTEMPTS = 60

Result = TypeVar("Result")


class InjectedCrash(Exception):
    pass


def run_with_injected_crashes(job: Callable[[], Result]) -> Result:
    """Restart `job` after each injected crash until it completes, and return its result.

    Each attempt crashes right after a table or job state write that has not yet triggered a crash,
    so the job must recover once from each of its durable writes.
    """
    crashed_targets: set[str] = set()
    for attempt in range(MAX_ATTEMPTS):
        with pytest.MonkeyPatch.context() as monkeypatch:
            _inject_crash_after_new_write(monkeypatch, crashed_targets)
            try:
                result = job()
            except (InjectedCrash, StreamingQueryException) as error:
                assert CRASH_MESSAGE in str(error)
            else:
                assert attempt, "The job wrote nothing."
                return result
    pytest.fail(f"The job still made new writes after {MAX_ATTEMPTS} attempts.")


def _inject_crash_after_new_write(
    monkeypatch: pytest.MonkeyPatch, crashed_targets: set[str]
) -> None:
    initial_count, lock = len(crashed_targets), Lock()

    def patch_write_method(
        cls: type, method_name: str, get_target: Callable[..., str]
    ) -> None:
        original_write = getattr(cls, method_name)

        def patched_write(*args, **kwargs):
            target = get_target(*args, **kwargs)
            if "tallyhouse-scratch" in target:
                return original_write(*args, **kwargs)
            with lock:
                if len(crashed_targets) == initial_count:
                    original_write(*args, **kwargs)
                    crashed_targets.add(target)
                if len(crashed_targets) > initial_count:
                    raise InjectedCrash(CRASH_MESSAGE)

        monkeypatch.setattr(cls, method_name, patched_write)

    patch_write_method(DataFrameWriter, "parquet", lambda writer, path: path)
    patch_write_method(DataFrameWriter, "save", lambda writer, path: path)
    patch_write_method(
        JobStateStore,
        "save",
        lambda state_store, **values: f"{state_store.path} {sorted(values)}",
    )
