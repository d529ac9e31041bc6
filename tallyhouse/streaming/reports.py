"""Streaming jobs that incrementally maintain the monthly report and two top-ten leaderboards."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.analytics import rollups
from tallyhouse.analytics.reports import format_monthly_report
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators import changes
from tallyhouse.operators.ranking import top_n_rows, top_n_with_ties
from tallyhouse.runtime import materialize, run_concurrently, union_all
from tallyhouse.schema import DATE, ITEMS, LONG, struct_of
from tallyhouse.sources.formats import dataset_path, write_dataset
from tallyhouse.sources.pruning import build_key_range_filter
from tallyhouse.sources.stores import KeyedTable
from tallyhouse.streaming.job import StreamJob

BOARD_SIZE = 10

COUNTED_ORDER_SCHEMA = struct_of(order_id=LONG, first_batch=LONG)
MONTHLY_TOTALS_SCHEMA = struct_of(
    month_start=DATE, total_revenue=AMOUNT_TYPE, total_orders=LONG, line_items=LONG
)
CUSTOMER_TOTALS_SCHEMA = struct_of(
    customer_id=LONG, total_revenue=AMOUNT_TYPE, total_orders=LONG
)
PRODUCT_TOTALS_SCHEMA = struct_of(
    product_id=LONG, total_revenue=AMOUNT_TYPE, units_sold=LONG, line_items=LONG
)


class _StreamingReport(StreamJob):
    """Maintains running totals and publishes a report as plain Parquet after each batch."""

    @abstractmethod
    def update_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the totals."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Build the report from the current totals."""

    def keyed_table(self, name: str, schema: StructType) -> KeyedTable:
        """Open one of the job's tables, keyed by its first column."""
        return KeyedTable(self.spark, self.out_dir, name, schema, schema.names[:1])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update_totals(batch_df, batch_id)
        write_dataset(self.report(), self.out_dir, "report")

    def result(self) -> DataFrame:
        path = dataset_path(self.out_dir, "report")
        return (
            self.spark.read.parquet(path)
            if files.exists(self.spark, path)
            else self.report()
        )


class _OrderReport(_StreamingReport):
    """A report on incoming line items that also counts their distinct orders.

    An order is counted when its first line item arrives. A state table of counted orders keeps
    the count exact no matter how late the remaining line items arrive.
    """

    def open_tables(self) -> None:
        self.counted = self.keyed_table("counted", COUNTED_ORDER_SCHEMA)

    def source(self) -> DataFrame:
        return self.stream_table(ITEMS).select("order_id", "revenue")

    def update_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        order_totals = rollups.aggregate_lines_by_order(batch_df).withColumnRenamed(
            "revenue", "total_revenue"
        )
        order_totals = materialize(order_totals)
        pruned_orders = self.tables.orders.filter(
            build_key_range_filter(order_totals, "order_id")
        )
        headers = rollups.parse_order_dates(pruned_orders).select(
            "order_id",
            "customer_id",
            F.trunc("order_date", "month").alias("month_start"),
        )
        orders = materialize(order_totals.join(headers, "order_id"))
        # A replayed batch must not treat orders from its own first attempt as already counted.
        already_counted = self.counted.lookup(orders).filter(
            F.col("first_batch") < batch_id
        )
        new_orders = orders.join(already_counted, "order_id", "left_anti")
        order_counts = new_orders.select(
            "customer_id", "month_start", F.lit(1).alias("total_orders")
        )
        run_concurrently(
            self.spark,
            lambda: self.counted.upsert(
                new_orders.withColumn("first_batch", F.lit(batch_id))
            ),
            lambda: self.add(union_all([orders, order_counts]), batch_id),
        )

    @abstractmethod
    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Apply `total_revenue`, `line_items` and `total_orders` increments to the totals.

        Each input row carries its customer and month.
        """


class MonthlyRevenue(_OrderReport):
    """Maintains the monthly revenue report as line items arrive."""

    name = "monthly_revenue"

    def open_tables(self) -> None:
        super().open_tables()
        self.totals = self.keyed_table("totals", MONTHLY_TOTALS_SCHEMA)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        self.totals.add(increments, batch_id)

    def report(self) -> DataFrame:
        return format_monthly_report(self.totals.read())


class TopCustomers(_OrderReport):
    """Maintains the top ten customers. All totals are stored, since a leader can drop in rank."""

    name = "top_customers"

    def open_tables(self) -> None:
        super().open_tables()
        self.totals = self.keyed_table("totals", CUSTOMER_TOTALS_SCHEMA)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Update totals only for customers with a known region, so the report needs no join."""
        sum_exprs = (
            F.sum(name).alias(name) for name in ("total_revenue", "total_orders")
        )
        deltas = materialize(increments.groupBy("customer_id").agg(*sum_exprs))
        customers = rollups.get_customers_with_known_region(self.tables).filter(
            build_key_range_filter(deltas, "customer_id")
        )
        self.totals.add(deltas.join(customers, "customer_id", "left_semi"), batch_id)

    def report(self) -> DataFrame:
        top_customers = top_n_with_ties(
            self.totals.read(), "total_revenue", "revenue_rank", BOARD_SIZE
        )
        return top_customers.orderBy("revenue_rank", "customer_id")


class TopProducts(_StreamingReport):
    """Maintains the top ten products as line items are inserted, updated and deleted.

    The base table is never copied. Versions are stored only for changed line items, and each new
    version retracts the previous version's contribution to the product totals.
    """

    name = "top_products"

    def open_tables(self) -> None:
        self.changed = self.keyed_table("lines", changes.version_schema(ITEMS))
        self.totals = self.keyed_table("totals", PRODUCT_TOTALS_SCHEMA)
        self.totals.initialize(
            _product_deltas(changes.to_initial_versions(self.tables.items, ITEMS), 1)
        )

    def source(self) -> DataFrame:
        return self.stream_feed(ITEMS)

    def update_totals(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(changes.changes_to_versions(batch_df, ITEMS))
        existing = union_all([self._originals(incoming), self.changed.lookup(incoming)])
        before = materialize(changes.get_latest_versions(existing, ITEMS))
        after = changes.get_latest_versions(union_all([before, incoming]), ITEMS)
        # Update the totals first: their deltas need the old versions, which the upsert overwrites.
        self.totals.add(
            union_all([_product_deltas(after, 1), _product_deltas(before, -1)]),
            batch_id,
        )
        self.changed.upsert(after)

    def _originals(self, incoming: DataFrame) -> DataFrame:
        """Return the base table's initial versions of the line items in `incoming`."""
        pruned_items = self.tables.items.filter(
            build_key_range_filter(incoming, "item_id")
        )
        return changes.to_initial_versions(
            pruned_items.join(incoming, "item_id", "left_semi"), ITEMS
        )

    def report(self) -> DataFrame:
        product_sales = (
            self.totals.read()
            .filter("line_items > 0")
            .join(self.tables.products, "product_id")
        )
        return top_n_rows(
            product_sales, "total_revenue", "product_id", BOARD_SIZE
        ).select(
            "position", "product_id", "product_name", "units_sold", "total_revenue"
        )


def _product_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Aggregate line item versions into per-product deltas. A negative `sign` retracts them."""
    return (
        changes.get_active_rows(versions, ITEMS)
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            (sign * F.sum("revenue")).alias("total_revenue"),
            (sign * F.sum("quantity")).alias("units_sold"),
            (sign * F.count("*")).alias("line_items"),
        )
    )


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the monthly revenue report as line items arrive."""
    return MonthlyRevenue(spark, data_dir, out_dir).run(every)


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-customer totals and the top-ten leaderboard as line items arrive."""
    return TopCustomers(spark, data_dir, out_dir).run(every)


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ten products as line items are inserted, updated and deleted."""
    return TopProducts(spark, data_dir, out_dir).run(every)
