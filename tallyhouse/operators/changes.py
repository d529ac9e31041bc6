"""Change data capture (CDC) semantics for applying a change feed to a table.

A change contains the full post-image of the row, and a delete contains only the key. The latest
change per key wins, with ties broken by the higher change id, so out-of-order or duplicate delivery
does not affect the result. A *version* is a table row plus the metadata of the change that produced
it. Deleted rows are retained as tombstones so that late-arriving older changes cannot restore them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.schema import TIMESTAMP, LONG, Table, struct_of

CHANGE_TYPES = ("insert", "update", "delete")
VERSION_SCHEMA = struct_of(changed_at=TIMESTAMP, change_id=LONG, deleted=BooleanType())


def is_insert() -> Column:
    return F.col("change_type") == "insert"


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def is_complete(table: Table) -> Column:
    """Return whether a change can be applied: it is a delete, or no required column is null."""
    has_required_values = F.lit(True)
    for name in table.required:
        has_required_values &= F.isnotnull(name)
    return is_delete() | has_required_values


def change_order() -> Column:
    """Return the chronological sort key for changes. Rows that were never changed sort first."""
    return F.struct("changed_at", "change_id")


def version_schema(table: Table) -> StructType:
    return StructType([*table.schema, *VERSION_SCHEMA])


def to_initial_versions(df: DataFrame, table: Table) -> DataFrame:
    """Convert existing table rows to initial versions that precede all changes."""
    return df.select(
        *table.columns,
        F.lit(None).cast(TIMESTAMP).alias("changed_at"),
        F.lit(None).cast(LONG).alias("change_id"),
        F.lit(False).alias("deleted"),
    )


def changes_to_versions(changes: DataFrame, table: Table) -> DataFrame:
    """Drop incomplete changes and return the latest version of each key."""
    versions = changes.filter(is_complete(table)).withColumn("deleted", is_delete())
    return get_latest_versions(versions, table)


def get_latest_versions(versions: DataFrame, table: Table) -> DataFrame:
    """Return the latest version per key. Partial aggregation reduces hot keys before shuffling."""
    non_key_cols = [
        name for name in version_schema(table).fieldNames() if name != table.key
    ]
    latest = F.max_by(F.struct(*non_key_cols), change_order()).alias("winner")
    return versions.groupBy(table.key).agg(latest).select(table.key, "winner.*")


def filter_newer_versions(
    candidates: DataFrame, current: DataFrame, table: Table
) -> DataFrame:
    """Return candidates that are newer than their key's current version, or have a new key."""
    current_sort_keys = current.select(table.key, change_order().alias("held"))
    return (
        candidates.join(current_sort_keys, table.key, "left")
        .filter(F.isnull("held") | (change_order() > F.col("held")))
        .drop("held")
    )


def get_active_rows(versions: DataFrame, table: Table) -> DataFrame:
    """Return the table snapshot for the given current versions, excluding tombstones."""
    return versions.filter(~F.col("deleted")).select(*table.columns)
