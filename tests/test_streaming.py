"""Streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tallyhouse.streaming import bookings, ingest, reports, shipping
from tests import datasets
from tests.crashes import run_with_injected_crashes
from tests.datasets import TINY_DATASET, parse_utc
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_text,
    query_duckdb,
    rows_of,
)

# Maps each job to its streaming source tables.
STREAM_JOB_INPUTS = {
    ingest.stream_item_ingest: ["item_changes"],
    ingest.stream_customer_upsert: ["customer_changes"],
    reports.stream_monthly_revenue: ["order_items"],
    reports.stream_top_customers: ["order_items"],
    reports.stream_top_products: ["item_changes"],
    bookings.stream_category_trend: ["item_changes"],
    bookings.stream_daily_close: ["item_changes"],
    bookings.stream_hourly_region_revenue: ["order_changes", "item_changes"],
    shipping.stream_shipping_watch: ["order_changes"],
}


def test_processes_backlog_in_multiple_batches_with_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.job.BATCHES_PER_COMPACTION", 2)
    dataset = datasets.generate_edge_case_dataset(seed=4)
    changes = sorted(dataset.pop("order_changes"), key=lambda change: change[3])
    input_dir = datasets.write(tmp_path / "in", dataset)
    for start in range(0, len(changes), 150):
        datasets.add_file(input_dir, "order_changes", changes[start : start + 150])
    stream = shipping.ShippingMonitor(
        spark, input_dir, str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(stream.run(), shipping.stream_shipping_watch, input_dir)
    assert (tmp_path / "shipping_watch/_checkpoint/commits/4").exists()


def test_recovers_from_crashes_during_initial_run(spark, awkward_dir, tmp_path):
    job = reports.stream_top_products
    result = run_with_injected_crashes(lambda: job(spark, awkward_dir, str(tmp_path)))
    assert_matches_sql(result, job, awkward_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to the tiny dataset, runs a job and returns its result."""
    input_dir = datasets.write(tmp_path / "in", TINY_DATASET)

    def append_and_run(job, **tables):
        for table_name, rows in tables.items():
            datasets.add_file(input_dir, table_name, rows)
        return job(spark, input_dir, str(tmp_path / "out"))

    return append_and_run


def make_order_change(
    change_id, change_type, event_time, order_id, customer_id=1, status="Pending"
):
    timestamp = parse_utc(f"2026-01-{event_time}")
    return (
        change_id,
        change_type,
        timestamp,
        timestamp,
        order_id,
        customer_id,
        "2026-01-01",
        "",
        status,
    )


def make_line_insert(change_id, event_time, arrival_time=None, revenue="10.00"):
    timestamps = (
        parse_utc(f"2026-01-{text}")
        for text in (event_time, arrival_time or event_time)
    )
    return change_id, "insert", *timestamps, 100 + change_id, 50, 1, 1, "0", revenue


def test_order_becomes_overdue_as_time_advances_and_late_changes_correct_outcome(
    deliver,
):
    def get_outcomes_after(*changes):
        result = deliver(shipping.stream_shipping_watch, order_changes=changes)
        return collect_as_text(result.select("outcome"))

    assert get_outcomes_after(make_order_change(1, "insert", "10 12:00", 50)) == [
        "open"
    ]
    assert get_outcomes_after(make_order_change(2, "update", "17 12:00", 99)) == [
        "open"
    ]
    assert get_outcomes_after(make_order_change(3, "update", "17 12:01", 99)) == [
        "overdue"
    ]
    assert get_outcomes_after() == ["overdue"]
    assert get_outcomes_after(
        make_order_change(4, "update", "17 12:00", 50, status="Completed")
    ) == ["shipped"]
    assert get_outcomes_after(make_order_change(5, "insert", "09 12:00", 50)) == [
        "overdue"
    ]
    assert get_outcomes_after(make_order_change(6, "delete", "09 12:00", 50)) == [
        "cancelled"
    ]


def test_line_item_is_buffered_until_order_arrives_and_reassigned_to_earlier_insert(
    deliver,
):
    def get_totals_after(**changes):
        return rows_of(deliver(bookings.stream_hourly_region_revenue, **changes))

    assert get_totals_after(item_changes=[make_line_insert(1, "02 00:10")]) == []
    assert get_totals_after(
        order_changes=[make_order_change(1, "insert", "02 01:10", 50)]
    ) == [(parse_utc("2026-01-02 01:00"), 1, 1, 10)]
    assert get_totals_after(
        order_changes=[make_order_change(2, "insert", "01 23:10", 50, customer_id=4)]
    ) == [(parse_utc("2026-01-01 23:00"), None, 1, 10)]


def test_only_changes_received_at_or_after_daily_close_become_adjustments(
    spark, deliver, tmp_path
):
    changes = [
        make_line_insert(1, "05 23:00", "06 01:59:59"),
        make_line_insert(2, "05 09:00", "06 02:00"),
    ]
    for _ in range(2):
        totals = deliver(bookings.stream_daily_close, item_changes=changes)
    assert collect_as_text(totals) == ["2026-01-05, 1, 10.00, 1, 10.00"]
    adjustments = spark.read.parquet(f"{tmp_path}/out/daily_close/adjustments.parquet")
    assert collect_as_text(adjustments.select("change_id", "booking_day")) == [
        "2, 2026-01-05"
    ]


def test_returned_item_removes_customer_from_leaderboard(deliver, monkeypatch):
    monkeypatch.setattr(reports, "BOARD_SIZE", 2)
    assert rows_of(deliver(reports.stream_top_customers)) == [
        (1, 1000, 1, 1),
        (2, 1000, 2, 1),
    ]
    leaderboard = deliver(
        reports.stream_top_customers, order_items=[(11, 1, 1, -1, "0", "-1000.00")]
    )
    assert rows_of(leaderboard) == [(2, 1000, 2, 1), (3, Decimal("744.40"), 3, 2)]


def test_rejected_customer_changes_are_quarantined_once(spark, awkward_dir, tmp_path):
    stream = ingest.CustomerUpsert(spark, awkward_dir, str(tmp_path))
    stream.run()
    rejected_sql = """SELECT DISTINCT * FROM customer_changes
                  WHERE change_type <> 'delete' AND customer_name IS NULL"""
    assert_same_rows(
        rows_of(stream.customers.rejected()), query_duckdb(awkward_dir, rejected_sql)
    )
