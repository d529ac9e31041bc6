"""Batch jobs over the change feeds resume from stored state and reprocess as little as possible."""

from __future__ import annotations

import pytest

from tallyhouse.plans import changes
from tests import datasets
from tests.crashes import run_with_injected_crashes
from tests.datasets import TINY_DATASET, parse_utc
from tests.support import assert_matches_sql, list_data_files, collect_as_text, rows_of


@pytest.mark.parametrize(
    "job", [changes.merge_order_changes, changes.incremental_monthly_revenue]
)
def test_incremental_job_recovers_from_crashes_and_is_idempotent(spark, tmp_path, job):
    dataset = datasets.generate_edge_case_dataset(seed=3)
    feeds = {name: dataset[name] for name in ("order_changes", "item_changes")}
    initial_feeds = {name: rows[::2] for name, rows in feeds.items()}
    folder = datasets.write(tmp_path / "in", {**dataset, **initial_feeds})

    def run():
        return job(spark, folder, str(tmp_path / "out"))

    assert_matches_sql(run(), job, folder)
    for name, rows in feeds.items():
        datasets.add_file(folder, name, rows[1::2])
    assert_matches_sql(run_with_injected_crashes(run), job, folder)
    files_before = list_data_files(tmp_path / "out")
    assert_matches_sql(run(), job, folder)
    assert list_data_files(tmp_path / "out") == files_before


def test_order_date_change_rewrites_only_old_and_new_month_partitions(spark, tmp_path):
    folder = datasets.write(tmp_path / "in", TINY_DATASET)
    out_dir = str(tmp_path / "out")
    report_path = tmp_path / "out/restated_revenue/monthly_revenue.parquet"

    def update_order_date(change_id, order_date):
        changed_at = parse_utc(f"2026-01-0{change_id}")
        change = (
            change_id,
            "update",
            changed_at,
            changed_at,
            4,
            2,
            order_date,
            "",
            "Pending",
        )
        datasets.add_file(folder, "order_changes", [change])
        result = changes.incremental_monthly_revenue(spark, folder, out_dir)
        return collect_as_text(result.filter("month BETWEEN '2024-03' AND '2024-11'"))

    changes.incremental_monthly_revenue(spark, folder, out_dir)
    files_before = list_data_files(report_path)
    empty_april_row = "2024-04, 0.00, 0, None, -500.00"
    assert update_order_date(1, "2024-06-01") == [
        empty_april_row,
        "2024-06, 500.00, 1, 500.00, 500.00",
    ]
    rewritten_partitions = {
        name.split("/")[0] for name in list_data_files(report_path) ^ files_before
    }
    assert rewritten_partitions == {"month=2024-04", "month=2024-06"}
    # June is omitted because it had no line items originally and has none now.
    assert update_order_date(2, "2024-07-01") == [
        empty_april_row,
        "2024-07, 500.00, 1, 500.00, 500.00",
    ]


def test_history_skips_no_op_changes_and_leaves_gap_after_delete(spark, tmp_path):
    days = [parse_utc(f"2024-0{month}-01") for month in range(1, 5)]
    operations = [("update", 1), ("update", 2), ("delete", None), ("insert", 2)]
    feed = [
        (change_id, op, day, day, 1, "C1", "new@example.com", region, "Consumer")
        for change_id, (day, (op, region)) in enumerate(zip(days, operations))
    ]
    folder = datasets.write(
        tmp_path, {**TINY_DATASET, "customer_changes": feed[::-1] + feed}
    )
    history = changes.customer_history(spark, folder).filter("customer_id = 1")
    assert rows_of(
        history.orderBy("valid_from").select("valid_from", "valid_to", "region_id")
    ) == [
        (None, days[1], 1),
        (days[1], days[2], 2),
        (days[3], None, 2),
    ]
