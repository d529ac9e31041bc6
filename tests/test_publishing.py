"""Test the output files of the refresh, export and publishing jobs."""

from __future__ import annotations

import pytest
from tallyhouse.catalog import JOBS
from tallyhouse.plans import audits, marts, refresh
from tallyhouse.sources.formats import read_dataset
from tests import datasets
from tests.crashes import run_with_injected_crashes
from tests.datasets import HIGHEST_ID, LOWEST_ID, TINY_DATASET
from tests.support import assert_matches_sql, list_data_files, collect_as_text, rows_of


def test_full_refresh_overwrites_each_dataset_with_matching_report(
    spark, awkward_dir, tiny_dir, tmp_path
):
    refresh.full_refresh_run(spark, awkward_dir, str(tmp_path))
    row_counts = dict(rows_of(refresh.full_refresh_run(spark, tiny_dir, str(tmp_path))))
    outputs = [*tmp_path.glob("reports/*.csv"), *tmp_path.glob("dashboard/*.parquet")]
    assert len(outputs) == len(row_counts) == 14
    for path in outputs:
        report = JOBS[path.stem](spark, str(tmp_path / "tables"))
        stored_df = read_dataset(
            spark, str(path.parent), path.stem, report.schema, path.suffix[1:]
        )
        assert_matches_sql(stored_df, JOBS[path.stem], tiny_dir)
        assert row_counts[path.stem] == stored_df.count()


def test_interrupted_reload_recovers_on_retry(spark, awkward_dir, tiny_dir, tmp_path):
    refresh.reload_tables(spark, awkward_dir, str(tmp_path))
    summary = run_with_injected_crashes(
        lambda: refresh.reload_tables(spark, tiny_dir, str(tmp_path))
    )
    assert_matches_sql(summary, refresh.reload_tables, tiny_dir)


def test_duplicate_and_null_keys_are_counted_exactly(spark, tmp_path):
    keys = [*range(-70, 70), LOWEST_ID, HIGHEST_ID]
    regions = [(key, "A") for key in (*keys, -1, 63, 63, LOWEST_ID, None, None)] + [
        (99, None)
    ]
    checks = audits.check_constraints(
        spark, datasets.write(tmp_path, {"regions": regions})
    )
    assert sorted(collect_as_text(checks.filter("violations > 0"))) == [
        "regions, region_id, primary_key, 6",
        "regions, region_name, not_null, 1",
    ]


def test_export_writes_standard_csv_in_report_order(spark, tmp_path):
    customers = [(1, "C1", None, 1, 'Big, "bold"\nØ'), (2, "C2", None, 1, None)]
    items = [(1, 1, 1, 1, "0", "123456789012.00"), (2, 2, 1, 1, "0", "0.00")]
    data_dir = datasets.write(
        tmp_path, {**TINY_DATASET, "customers": customers, "order_items": items}
    )
    report_names = ["segment_kpis", "shipping_days_by_region"]
    summary = refresh.export_report_bundle(spark, data_dir, str(tmp_path), report_names)
    assert sorted(collect_as_text(summary)) == [
        "segment_kpis, 2, 123456789012.00",
        "shipping_days_by_region, 1, None",
    ]
    [export_file] = tmp_path.glob("reports/segment_kpis.csv/part-*")
    assert export_file.read_text("utf-8") == (
        "segment,total_orders,unique_customers,total_revenue,avg_order_value\n"
        '"Big, ""bold""\nØ",1,1,123456789012.00,123456789012.00\n'
        ",1,1,0.00,0.00\n"
    )


def test_rebuilding_month_overwrites_only_its_partition(spark, tiny_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    table_path = tmp_path / "out/order_totals.parquet"
    marts.order_totals_table(spark, tiny_dir, out_dir)
    initial_files = list_data_files(table_path)
    orders = [(1, 1, "2024-01-11", "", None), (2, 2, "2024-01-32", "", None)]
    updated_dir = datasets.write(
        tmp_path / "in", {**TINY_DATASET, "sales_orders": orders}
    )
    for month in ("2024-01", "2024-02", "undated"):
        result = marts.order_totals_table(spark, updated_dir, out_dir, month)
    assert collect_as_text(result.orderBy("order_id").select("order_id", "order_date"))[
        :3
    ] == [
        "1, 2024-01-11",
        "2, None",
        "4, 2024-04-01",
    ]
    overwritten = {
        name.split("/")[0] for name in initial_files - list_data_files(table_path)
    }
    assert overwritten == {"month=2024-01", "month=2024-02"}
    with pytest.raises(ValueError, match="yyyy-MM"):
        marts.order_totals_table(spark, updated_dir, out_dir, "../2024")


def test_republishing_line_fact_table_drops_stale_partitions(
    spark, awkward_dir, tiny_dir, tmp_path
):
    marts.line_fact_table(spark, awkward_dir, str(tmp_path))
    line_facts = marts.line_fact_table(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(line_facts, marts.line_fact_table, tiny_dir)
    assert len(list(tmp_path.glob("line_facts.parquet/month=*"))) == 7
