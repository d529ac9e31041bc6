"""A consolidated store for internal orders and order items and those imported from other shops."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse import files
from tallyhouse.runtime import map_concurrently, materialize, run_concurrently
from tallyhouse.schema import ITEMS, ORDERS, STRING, SalesTables, Table
from tallyhouse.sources import imports
from tallyhouse.sources.formats import dataset_path, read_dataset
from tallyhouse.sources.imports import LOADED, RAW_RECORD_SCHEMA

ORIGIN_COLUMN = "origin"
INTERNAL_ORIGIN = "own"


class ShopStore:
    """Copies of `sales_orders` and `order_items` in `<folder>/tables`, partitioned by `origin`.

    Internal rows are copied on first use and never rewritten. An import overwrites only its shop's
    partitions, there and in `<folder>/quarantine`, so it is safe to retry after a failure.
    """

    def __init__(self, internal_tables: SalesTables, folder: str):
        self._spark = internal_tables.orders.sparkSession
        self._folder = folder

        def initialize_table(table: Table) -> None:
            state = files.JobStateStore(self._spark, f"{folder}/{table.name}_copied")
            if not state.get("copied"):
                self._write(internal_tables[table], "tables", table, INTERNAL_ORIGIN)
                state.save(copied=True)

        map_concurrently(self._spark, initialize_table, (ORDERS, ITEMS))

    def read(self, table: Table) -> DataFrame:
        """Read all stored orders or order items, including the `origin` column."""
        schema = StructType([*table.schema, StructField(ORIGIN_COLUMN, STRING)])
        return read_dataset(self._spark, f"{self._folder}/tables", table.name, schema)

    def take_over(
        self, shop: str, raw_orders_df: DataFrame, raw_items_df: DataFrame
    ) -> None:
        """Import the full set of raw JSON orders and raw CSV order items from `shop`.

        Records are quarantined if they cannot be parsed, if their key belongs to another origin
        (`id_taken`), or if they are items with no accepted order (`order_not_imported`).
        Dates are stored as required strings, so an unparseable date becomes an empty string.
        """
        if shop == INTERNAL_ORIGIN or not re.fullmatch(r"[a-z][a-z0-9_-]*", shop):
            raise ValueError(
                f"A shop needs a lower-case name other than {INTERNAL_ORIGIN!r}, not {shop!r}."
            )
        orders_df, items_df = run_concurrently(
            self._spark,
            lambda: materialize(
                self._judge(imports.parse_order_records(raw_orders_df), ORDERS, shop)
            ),
            lambda: self._judge(imports.parse_item_records(raw_items_df), ITEMS, shop),
        )
        is_loaded = F.col("outcome") == LOADED
        accepted_ids_df = orders_df.filter(is_loaded).select(ORDERS.key)
        items_df = materialize(
            _reject_by_id(
                items_df, accepted_ids_df, "order_not_imported", if_listed=False
            )
        )

        def write_outputs(table: Table, validated_df: DataFrame) -> None:
            dates = {
                name: F.coalesce(F.col(name).cast(STRING), F.lit(""))
                for name in table.dates
            }
            accepted_df = (
                validated_df.filter(is_loaded).withColumns(dates).select(*table.columns)
            )
            self._write(accepted_df, "tables", table, shop)
            rejected_df = validated_df.filter(~is_loaded).select(
                *RAW_RECORD_SCHEMA.names, F.col("outcome").alias("reason")
            )
            self._write(rejected_df, "quarantine", table, shop)

        run_concurrently(
            self._spark,
            lambda: write_outputs(ORDERS, orders_df),
            lambda: write_outputs(ITEMS, items_df),
        )

    def _judge(self, parsed_df: DataFrame, table: Table, shop: str) -> DataFrame:
        records_df = materialize(imports.mark_duplicates(parsed_df, table))
        other_origin_ids_df = (
            self.read(table).filter(F.col(ORIGIN_COLUMN) != shop).select(table.key)
        )
        incoming_ids_df = records_df.filter(F.col("outcome") == LOADED).select(
            table.key
        )
        # With the import on the right, Spark can broadcast a small one and avoid shuffling the store.
        conflicting_ids_df = materialize(
            other_origin_ids_df.join(incoming_ids_df, table.key, "left_semi").distinct()
        )
        return _reject_by_id(records_df, conflicting_ids_df, "id_taken", if_listed=True)

    def _write(self, df: DataFrame, subfolder: str, table: Table, origin: str) -> None:
        path = dataset_path(f"{self._folder}/{subfolder}", table.name)
        df.write.mode("overwrite").parquet(f"{path}/{ORIGIN_COLUMN}={origin}")


def _reject_by_id(
    df: DataFrame, ids_df: DataFrame, reason: str, if_listed: bool
) -> DataFrame:
    """Reject valid records whose id is in `ids_df`, or is not in it if `if_listed` is false.

    Rejected records get `reason` as their outcome. The ids in `ids_df` must be distinct.
    """
    should_reject = (F.col("outcome") == LOADED) & (F.isnotnull("listed") == if_listed)
    return (
        df.join(ids_df.withColumn("listed", F.lit(True)), ids_df.columns, "left")
        .withColumn(
            "outcome", F.when(should_reject, reason).otherwise(F.col("outcome"))
        )
        .select(*df.columns)
    )
