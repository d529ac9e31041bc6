"""Full, incremental and streaming readers for change data capture (CDC) feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.functions.dates import MICROS_PER_DAY, utc_day_number
from tallyhouse.schema import (
    CUSTOMERS,
    TIMESTAMP,
    ITEMS,
    ORDERS,
    STRING,
    LONG,
    Table,
    struct_of,
)
from tallyhouse.sources.formats import dataset_path, read_dataset

FEED_NAMES = {
    CUSTOMERS: "customer_changes",
    ORDERS: "order_changes",
    ITEMS: "item_changes",
}

# Rows sharing a `change_id` are duplicate deliveries of one change, identical in every column.
ENVELOPE_SCHEMA = struct_of(
    change_id=LONG, change_type=STRING, changed_at=TIMESTAMP, received_at=TIMESTAMP
)

# By default, a file stream ignores new files dated over a week before the latest file it has seen.
MAX_FILE_AGE = "36500d"


def feed_schema(table: Table) -> StructType:
    """Return the feed schema: the change envelope followed by the row's after-image."""
    return StructType([*ENVELOPE_SCHEMA, *table.schema])


def read_feed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read all change records received for `table`, including duplicate deliveries."""
    return read_dataset(spark, folder, FEED_NAMES[table], feed_schema(table))


class FeedProgress:
    """Tracks a batch job's progress through a change feed by UTC arrival day.

    Each processed day's record count is saved, so a day that gains records becomes `pending` again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: Table, out_dir: str):
        self._feed = read_feed(spark, data_dir, table)
        self._day = utc_day_number(F.col("received_at"))
        self._note = files.JobStateStore(spark, f"{out_dir}/{FEED_NAMES[table]}_taken")
        self._taken = dict(self._note.get("deliveries", ()))
        self._arrived = dict(self._feed.groupBy(self._day).count().collect())
        self.pending = sorted(
            day for day, _ in self._arrived.items() - self._taken.items()
        )

    def on(self, days: Sequence[int]) -> DataFrame:
        """Return records received on `days`. The `received_at` range enables file skipping."""
        day_bounds = (min(days, default=0), max(days, default=0) + 1)
        start, end = (
            F.timestamp_micros(F.lit(day * MICROS_PER_DAY)) for day in day_bounds
        )
        return self._feed.filter(
            F.col("received_at").between(start, end) & self._day.isin(days)
        )

    def mark_taken(self, days: Sequence[int]) -> None:
        self._taken.update((day, self._arrived[day]) for day in days)
        self._note.save(deliveries=list(self._taken.items()))


def stream_dataset(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    """Read a Parquet dataset as a stream of its existing and newly added files."""
    path = dataset_path(folder, name)
    if not files.is_directory(spark, path):
        # File streams require a directory or glob, so convert a single file path to a glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(path)
