"""Customer history (SCD Type 2) and point-in-time attribution of sales to regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import total
from tallyhouse.operators.changes import change_order, is_complete, is_delete
from tallyhouse.operators.sequences import slice_by_sort_order, with_running_values
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import CUSTOMERS, SalesTables


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's region and segment.

    `valid_from` is null for versions from the `customers` snapshot, and `valid_to` is null for
    current versions. Updates that alter neither attribute are ignored, and a delete leaves a gap.
    """
    state = F.struct((~is_delete()).alias("open"), "region_id", "segment")
    deduped_changes = (
        changes.filter(is_complete(CUSTOMERS))
        .groupBy("customer_id", "changed_at")
        .agg(F.max_by(state, "change_id").alias("state"))
    )
    snapshot = customers.select(
        "customer_id",
        F.struct(F.lit(True).alias("open"), "region_id", "segment").alias("state"),
    )
    window_kwargs = {"keys": ["customer_id"], "order": ["changed_at"]}
    events = slice_by_sort_order(
        union_all([deduped_changes, snapshot]), "customer_id", "changed_at"
    )
    transitions = materialize(
        with_running_values(
            events, **window_kwargs, previous={"before": F.col("state")}
        )
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .drop("before")
    )
    versions = with_running_values(
        transitions,
        **window_kwargs,
        previous={"valid_to": F.col("changed_at")},
        descending=True,
    )
    return versions.filter("state.open").select(
        "customer_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "state.region_id",
        "state.segment",
    )


def regional_sales_as_of(tables: SalesTables, changes: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's region as of the start of the order date (UTC).

    Changes and sales are each reduced to one row per customer and day, then unioned and the region
    forward-filled in one pass. This avoids a many-to-many join for high-volume accounts.
    """
    # Wrap region_id in a struct so that a null region still overrides the previous one.
    region_struct = F.struct(
        F.when(~is_delete(), F.col("region_id")).alias("region_id")
    )
    region_changes = (
        changes.filter(is_complete(CUSTOMERS))
        .groupBy(
            "customer_id", F.date_add(utc_day(F.col("changed_at")), 1).alias("day")
        )
        .agg(F.max_by(region_struct, change_order()).alias("place"))
    )
    initial_regions = tables.customers.select(
        "customer_id", F.struct("region_id").alias("place")
    )
    daily_sales = (
        rollups.dated_order_totals(tables)
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", F.isnull("place"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    buyers = (
        union_all([region_changes, initial_regions, daily_sales])
        .withColumn(
            "region_id",
            F.last("place", ignorenulls=True).over(as_of_window)["region_id"],
        )
        .filter(F.isnotnull("orders"))
        .groupBy("customer_id", "region_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            total("revenue").alias("total_revenue"),
        )
    )
    return tables.regions.join(
        rollups.aggregate_by_buyer_group(buyers, "region_id"), "region_id"
    )
