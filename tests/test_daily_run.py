"""Tests for the daily incremental refresh from the change feeds and its single-file CSV exports."""

from __future__ import annotations

import csv

from tallyhouse.analytics.reports import EXPORTED_REPORTS
from tallyhouse.plans import refresh
from tallyhouse.sources.formats import write_csv_file
from tallyhouse.sources.replicas import sync_replicas
from tests import datasets
from tests.crashes import run_with_injected_crashes
from tests.datasets import TINY_DATASET, parse_utc
from tests.support import assert_same_rows, list_data_files, create_df, rows_of


def make_change(change_id, op, changed_day, received_day, *row):
    return (
        change_id,
        op,
        parse_utc(f"2026-01-0{changed_day}"),
        parse_utc(f"2026-01-0{received_day}"),
        *row,
    )


MOVED_CUSTOMER = (1, "C1", None, 2, "Corporate")
NEW_LINE = (11, 6, 4, 1, "0", "100.00")
FIRST_DAY_CHANGES = {
    "customer_changes": [make_change(1, "update", 2, 2, *MOVED_CUSTOMER)],
    "order_changes": [
        make_change(1, "delete", 2, 2, 8, None, None, None, None),
        make_change(2, "update", 2, 2, 1, 1, None, "", "Completed"),
    ],
}
SECOND_DAY_CHANGES = {
    "order_changes": [make_change(3, "update", 1, 3, *TINY_DATASET["sales_orders"][7])],
    "item_changes": [make_change(1, "insert", 3, 3, *NEW_LINE)] * 2,
}
EXPECTED_DATASET = TINY_DATASET | {
    "customers": [MOVED_CUSTOMER, *TINY_DATASET["customers"][1:]],
    "sales_orders": TINY_DATASET["sales_orders"][:7],
    "order_items": [*TINY_DATASET["order_items"], NEW_LINE],
}


def test_daily_runs_match_full_refresh(spark, tmp_path):
    source_dir = tmp_path / "source"
    daily_dir = tmp_path / "daily"
    full_dir = tmp_path / "full"
    refresh.feed_refresh_run(
        spark,
        datasets.write(source_dir, TINY_DATASET | FIRST_DAY_CHANGES),
        str(daily_dir),
    )
    for name, rows in SECOND_DAY_CHANGES.items():
        datasets.add_file(source_dir, name, rows)
    refresh.feed_refresh_run(spark, str(source_dir), str(daily_dir))
    refresh.full_refresh_run(
        spark, datasets.write(tmp_path / "after", EXPECTED_DATASET), str(full_dir)
    )

    for name in EXPORTED_REPORTS:
        [part_file] = full_dir.glob(f"reports/{name}.csv/part-*")
        assert (daily_dir / f"exports/{name}.csv").read_text() == part_file.read_text()
    for name in refresh.DASHBOARD_DATA:
        panels = (
            spark.read.parquet(f"{out_dir}/dashboard/{name}.parquet")
            for out_dir in (daily_dir, full_dir)
        )
        assert_same_rows(*map(rows_of, panels))
    rejected = spark.read.parquet(
        f"{daily_dir}/live_tables/rejected_order_changes/layers/0"
    )
    assert rows_of(rejected.select("change_id")) == [(2,)]


def test_sync_replicas_recovers_from_crashes_and_is_idempotent(spark, tmp_path):
    source_dir = datasets.write(tmp_path / "source", TINY_DATASET | FIRST_DAY_CHANGES)
    store_dir = f"{tmp_path}/store"
    tables = run_with_injected_crashes(
        lambda: sync_replicas(spark, source_dir, store_dir)
    )
    assert_same_rows(rows_of(tables.customers), EXPECTED_DATASET["customers"])
    assert_same_rows(rows_of(tables.orders), EXPECTED_DATASET["sales_orders"])
    files_before = list_data_files(store_dir)
    sync_replicas(spark, source_dir, store_dir)
    assert list_data_files(store_dir) == files_before


def test_csv_export_has_one_header_and_preserves_order_across_partitions(
    spark, tmp_path
):
    def round_trip(df):
        write_csv_file(df, str(tmp_path), "report")
        with open(tmp_path / "report.csv", newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    assert round_trip(spark.range(0, 99, 1, 12)) == [
        ["id"],
        *([str(n)] for n in range(99)),
    ]
    assert round_trip(spark.range(0)) == [["id"]]
    text = ' say "é",\ntwice'
    assert round_trip(create_df(spark, "`a,b` string", [(text,)])) == [["a,b"], [text]]
