"""Sales table replicas kept in sync through change data capture (CDC) feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import changes
from tallyhouse.runtime import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)
from tallyhouse.schema import TABLES, SalesTables, Table
from tallyhouse.sources.feeds import FEED_NAMES, FeedProgress, feed_schema
from tallyhouse.sources.stores import KeyedTable
from tallyhouse.sources.tables import load_tables


class Replica:
    """A replica of `source_df` in `folder`, initialized on first use and updated by merging changes.

    Merging is idempotent and commutative: batches may be replayed or arrive out of order.
    """

    def __init__(self, source_df: DataFrame, table: Table, folder: str):
        self._spark = spark = source_df.sparkSession
        self._table = table
        version_schema = changes.version_schema(table)
        quarantine_name = f"rejected_{FEED_NAMES[table]}"
        self._versions = KeyedTable(
            spark, folder, table.name, version_schema, [table.key]
        )
        self._versions.initialize(changes.to_initial_versions(source_df, table))
        self._quarantine = KeyedTable(
            spark, folder, quarantine_name, feed_schema(table), ["change_id"]
        )

    def rows(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return changes.get_active_rows(self._versions.read(), self._table)

    def rejected(self) -> DataFrame:
        """Return the changes quarantined for missing a required value."""
        return self._quarantine.read()

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        return changes.get_active_rows(self._versions.lookup(keys_df), self._table)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the complete changes in `changes_df` and quarantine the incomplete ones."""
        incoming_df = changes.changes_to_versions(changes_df, self._table)
        incomplete_df = changes_df.filter(~changes.is_complete(self._table)).distinct()

        def get_latest(versions_df: DataFrame) -> DataFrame:
            return changes.get_latest_versions(versions_df, self._table)

        run_concurrently(
            self._spark,
            lambda: self._versions.upsert(incoming_df, get_latest),
            lambda: self._quarantine.upsert(incomplete_df),
        )

    def pending(self, changes_df: DataFrame) -> DataFrame:
        """Return the versions that `changes_df` would upsert, so callers can inspect them first."""
        incoming_df = materialize(changes.changes_to_versions(changes_df, self._table))
        stored_df = self._versions.lookup(incoming_df)
        return materialize(
            changes.filter_newer_versions(incoming_df, stored_df, self._table)
        )

    def store(self, pending_df: DataFrame) -> None:
        """Upsert the versions returned by `pending`."""
        self._versions.upsert(pending_df)


def sync_replicas(spark: SparkSession, data_dir: str, folder: str) -> SalesTables:
    """Merge all new changes into the replicas in `folder` and return the five sales tables.

    Tables are copied on first use. Feed progress is checkpointed only after the merge, so an
    interrupted merge is replayed on the next run.
    """
    sources = load_tables(spark, data_dir)

    def sync_table(table: Table) -> DataFrame:
        if table not in FEED_NAMES:
            snapshot = KeyedTable(spark, folder, table.name, table.schema, [table.key])
            snapshot.initialize(sources[table])
            return snapshot.read()
        replica = Replica(sources[table], table, folder)
        progress = FeedProgress(spark, data_dir, table, folder)
        if progress.pending:
            with scratch_scope(spark):
                replica.merge(progress.on(progress.pending))
            progress.mark_taken(progress.pending)
        return replica.rows()

    return SalesTables(
        dict(zip(TABLES, map_concurrently(spark, sync_table, TABLES))).__getitem__
    )
