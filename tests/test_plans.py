"""Test the physical plan properties that jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from tallyhouse.analytics.dashboard import PANELS
from tallyhouse.analytics.reports import REPORTS
from tallyhouse.catalog import JOBS
from tallyhouse.operators.groups import find_duplicate_keys


@pytest.fixture
def plan_of(settings, capsys):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", [*REPORTS, *PANELS, "kpi_summary"])
def test_reports_avoid_python_udfs_and_row_explosion(spark, tiny_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny_dir))
    assert "FileScan parquet" in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Expand", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_revenue", "order_id revenue order_date"),
        ("category_revenue", "product_id quantity revenue category"),
        ("regional_sales", "order_id revenue customer_id region_id region_name"),
        ("discount_impact", "quantity discount revenue"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, plan_of, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(JOBS[name](spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == set(columns.split())


@pytest.mark.parametrize("name", ["monthly_revenue", "top_products", "regional_sales"])
def test_line_items_are_partially_aggregated_before_first_shuffle(
    spark, tiny_dir, plan_of, name
):
    plan_above_scan = plan_of(JOBS[name](spark, tiny_dir)).partition(
        "order_items.parquet"
    )[0]
    assert "partial_sum(revenue" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["top_products", "top_customers", "top_customers_per_region_year"]
)
def test_top_n_limit_is_applied_per_partition(spark, tiny_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny_dir))
    assert re.search("TakeOrderedAndProject|WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("name", "largest"),
    [
        ("region_product_rank", "order_items"),
        ("shipping_percentiles", "sales_orders"),
        ("generate_order_items", "sales_orders"),
    ],
)
def test_largest_table_is_not_broadcast(
    spark, large_dir, settings, plan_of, name, largest
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plan = plan_of(JOBS[name](spark, large_dir))
    broadcast_scans = re.findall(r"BroadcastExchange(?s:.*?)FileScan(.*)", plan)
    assert broadcast_scans and not any(largest in scan for scan in broadcast_scans)


def test_duplicate_key_join_uses_skew_join_for_hot_key(spark, settings, plan_of):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    duplicates_df = df.join(find_duplicate_keys(df, ["key"], "id", "first"), "key")
    duplicates_df.collect()
    assert "skew=true" in plan_of(duplicates_df)
