"""A materialized monthly revenue report, updated incrementally from order and item changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import JobStateStore
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.money import AMOUNT_TYPE, ratio, total
from tallyhouse.operators import changes
from tallyhouse.runtime import materialize, run_concurrently, union_all
from tallyhouse.schema import ITEMS, ORDERS, STRING, LONG, SalesTables, struct_of
from tallyhouse.sources.formats import (
    read_dataset,
    write_dataset,
    write_datasets,
    write_partitioned,
)
from tallyhouse.sources.replicas import Replica
from tallyhouse.sources.stores import UNDATED, KeyedTable, month_partition

REPORT_SCHEMA = struct_of(
    month=STRING,
    total_revenue=AMOUNT_TYPE,
    total_orders=LONG,
    avg_order_value=AMOUNT_TYPE,
    line_items=LONG,
)
# Line items can arrive before their order or remain after its deletion; `month` is then null.
ORDER_TOTALS_SCHEMA = struct_of(
    order_id=LONG, month=STRING, line_items=LONG, total_revenue=AMOUNT_TYPE
)

# The baseline report (before any changes) and the current report (partitioned by month).
OPENING_REPORT_NAME = "opening_report"
CURRENT_REPORT_NAME = "monthly_revenue"

# Schemas of the rows that a batch stages for each table.
STAGING_SCHEMAS = {
    "orders": changes.version_schema(ORDERS),
    "items": changes.version_schema(ITEMS),
    "totals": ORDER_TOTALS_SCHEMA,
    "months": REPORT_SCHEMA,
}


class RestatedReport:
    """A monthly report stored in `folder`, backed by its own order and line item replicas.

    Totals are tracked per order. A batch subtracts each affected order's old totals from its old
    month and adds the new totals to its new month, without reprocessing other orders. All new rows
    are staged before any table is modified, so the next run can complete an interrupted one.
    """

    def __init__(self, tables: SalesTables, folder: str):
        self._spark = spark = tables.orders.sparkSession
        self._folder = folder
        self._staging = f"{folder}/staged"
        self._note = JobStateStore(spark, f"{folder}/progress")
        self._totals = KeyedTable(
            spark, folder, "order_totals", ORDER_TOTALS_SCHEMA, ["order_id"]
        )
        self._orders, self._items, _ = run_concurrently(
            spark,
            lambda: Replica(tables.orders, ORDERS, folder),
            lambda: Replica(tables.items, ITEMS, folder),
            lambda: self._store_opening_report(tables),
        )
        self._store_staged()

    def apply(self, order_feed: DataFrame, item_feed: DataFrame) -> None:
        """Merge pending changes and overwrite the affected month partitions."""
        orders, items = run_concurrently(
            self._spark,
            lambda: self._orders.pending(order_feed),
            lambda: self._items.pending(item_feed),
        )
        new_items = changes.get_active_rows(items, ITEMS)
        old_items = self._items.lookup(items)
        order_deltas = materialize(
            _aggregate_by_order(
                [
                    _order_months(orders),
                    _line_deltas(new_items, 1),
                    _line_deltas(old_items, -1),
                ]
            )
        )
        old_totals = materialize(self._totals.lookup(order_deltas))
        new_totals = _aggregate_by_order([old_totals, order_deltas])

        report_deltas = union_all(
            [_monthly_deltas(new_totals, 1), _monthly_deltas(old_totals, -1)]
        )
        months = (
            union_all(
                [
                    self._read(CURRENT_REPORT_NAME),
                    report_deltas.withColumn("moved", F.lit(True)),
                ]
            )
            .groupBy("month")
            .agg(*_report_aggregates(), F.max("moved").alias("moved"))
            .filter("moved")
        )
        write_datasets(
            dict(zip(STAGING_SCHEMAS, (orders, items, new_totals, months))),
            self._staging,
        )
        self._note.save(staged=True)
        self._store_staged()

    def with_changes(self) -> DataFrame:
        """Return the report with each month's `revenue_change` relative to the baseline."""
        baseline = self._read(OPENING_REPORT_NAME).select(
            "month", F.col("total_revenue").alias("opening")
        )
        return (
            union_all([self._read(CURRENT_REPORT_NAME), baseline])
            .filter((F.col("total_orders") > 0) | F.isnotnull("opening"))
            .groupBy("month")
            .agg(
                *_report_aggregates(),
                (total("total_revenue") - total("opening")).alias("revenue_change"),
            )
            .drop("line_items")
            .orderBy("month")
        )

    def _store_opening_report(self, tables: SalesTables) -> None:
        if not self._note.get("opened"):
            headers = _order_months(changes.to_initial_versions(tables.orders, ORDERS))
            self._totals.initialize(
                _aggregate_by_order([headers, _line_deltas(tables.items, 1)])
            )
            report = (
                _monthly_deltas(self._totals.read(), 1)
                .groupBy("month")
                .agg(*_report_aggregates())
            )
            baseline = write_dataset(report, self._folder, OPENING_REPORT_NAME)
            write_partitioned(baseline, self._folder, CURRENT_REPORT_NAME, "month")
            self._note.save(opened=True)

    def _store_staged(self) -> None:
        """Commit any staged batch. Idempotent, as staged rows hold absolute values, not deltas."""
        if self._note.get("staged"):
            orders, items, totals, months = (
                read_dataset(self._spark, self._staging, *entry)
                for entry in STAGING_SCHEMAS.items()
            )
            run_concurrently(
                self._spark,
                lambda: self._orders.store(orders),
                lambda: self._items.store(items),
                lambda: self._totals.upsert(totals),
                lambda: write_partitioned(
                    months, self._folder, CURRENT_REPORT_NAME, "month", keep_others=True
                ),
            )
            self._note.save(staged=False)

    def _read(self, name: str) -> DataFrame:
        return read_dataset(self._spark, self._folder, name, REPORT_SCHEMA)


def _order_months(versions: DataFrame) -> DataFrame:
    """Return the month partition of each order version, or null for deleted orders."""
    month = F.when(~F.col("deleted"), month_partition(parse_date(F.col("order_date"))))
    return versions.select(
        "order_id", month.alias("month"), F.lit(True).alias("new_header")
    )


def _line_deltas(items: DataFrame, sign: int) -> DataFrame:
    revenue = (sign * F.col("revenue")).alias("total_revenue")
    return items.dropna(subset="order_id").select(
        "order_id", F.lit(sign).alias("line_items"), revenue
    )


def _aggregate_by_order(dfs: list[DataFrame]) -> DataFrame:
    """Sum line counts and revenue per order, keeping its month unless a new header overrides it."""
    month = F.col("month")
    has_new_header = F.max("new_header")
    return (
        union_all(dfs)
        .groupBy("order_id")
        .agg(
            F.when(has_new_header, F.max(F.when(F.col("new_header"), month)))
            .otherwise(F.max(month))
            .alias("month"),
            has_new_header.alias("new_header"),
            _sum_or_zero("line_items").alias("line_items"),
            total("total_revenue").alias("total_revenue"),
        )
    )


def _monthly_deltas(order_totals: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to its monthly totals, negated when `sign` is -1."""
    return order_totals.filter(F.isnotnull("month") & (F.col("line_items") > 0)).select(
        F.nullif("month", F.lit(UNDATED)).alias("month"),
        F.lit(sign).alias("total_orders"),
        *((sign * F.col(name)).alias(name) for name in ("line_items", "total_revenue")),
    )


def _report_aggregates() -> tuple[Column, ...]:
    """Return the monthly report's aggregate expressions; months without line items get zeros."""
    return (
        total("total_revenue").alias("total_revenue"),
        _sum_or_zero("total_orders").alias("total_orders"),
        ratio(total("total_revenue"), _sum_or_zero("line_items"), 2).alias(
            "avg_order_value"
        ),
        _sum_or_zero("line_items").alias("line_items"),
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
