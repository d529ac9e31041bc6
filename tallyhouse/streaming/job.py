"""Base class for streaming jobs, covering sources, checkpointing and lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime import resolve_output_folder, scratch_scope
from tallyhouse.schema import Table
from tallyhouse.sources.feeds import FEED_NAMES, feed_schema, stream_dataset
from tallyhouse.sources.stores import AppendOnlyTable
from tallyhouse.sources.tables import load_tables

FILES_PER_BATCH = 1000
BATCHES_PER_COMPACTION = 64


class StreamJob(ABC):
    """A job that streams files from `data_dir` and stores its tables and checkpoint in `out_dir`.

    A new instance with the same `out_dir` resumes where the previous one stopped or failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = f"{resolve_output_folder(spark, out_dir)}/{self.name}"
        self.tables = load_tables(spark, data_dir)
        self._files_per_batch = files_per_batch
        self.open_tables()

    @property
    @abstractmethod
    def name(self) -> str:
        """The job's subdirectory name, which lets several jobs share one `out_dir`."""

    @abstractmethod
    def open_tables(self) -> None:
        """Open the tables that the job maintains."""

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Poll for new files at an interval such as `1 minute`; if unset, stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.source()
            .writeStream.foreachBatch(self._process_in_scope)
            .option("checkpointLocation", f"{self.out_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Start the stream, wait for it to terminate, and return the result."""
        self.start(trigger_interval).awaitTermination()
        return self.result()

    def stream_table(self, table: Table) -> DataFrame:
        """Read a stored table as a stream of appended rows."""
        return stream_dataset(
            self.spark, self.data_dir, table.name, table.schema, self._files_per_batch
        )

    def stream_feed(self, table: Table) -> DataFrame:
        """Read a table's change feed as a stream."""
        return stream_dataset(
            self.spark,
            self.data_dir,
            FEED_NAMES[table],
            feed_schema(table),
            self._files_per_batch,
        )

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % BATCHES_PER_COMPACTION == 0:
            for table in vars(self).values():
                if isinstance(table, AppendOnlyTable):
                    table.compact(batch_id)
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
