"""Parquet tables that are updated incrementally, one batch at a time.

A batch writes only its own rows, reads only the relevant partitions or key ranges, and can be
retried after a crash at any point. Compaction is a separate step. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse import files
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.fingerprints import multiset_fingerprint
from tallyhouse.runtime import map_concurrently, materialize, union_all
from tallyhouse.schema import STRING, LONG
from tallyhouse.sources.formats import dataset_path, overwrite_partitions
from tallyhouse.sources.pruning import build_key_range_filter

UNDATED = "undated"

# A keyed table compacts its newest layers when the layer count exceeds this limit.
MAX_LAYERS = 8


def month_partition(day: Column) -> Column:
    """Return the calendar month partition value for `day`, falling back to `UNDATED`."""
    return F.coalesce(month_label(day), F.lit(UNDATED))


def get_partition_values(rows: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition values of `rows` to the driver.

    Use only for low-cardinality values such as days or months, never for keys.
    """
    values_df = (
        rows.select(partition.alias("name"))
        .select(F.col("name").cast(STRING))
        .distinct()
    )
    return {value for (value,) in values_df.collect()}


class AppendOnlyTable:
    """An append-only Parquet table, partitioned by a non-null data column and then by batch id.

    A retried batch overwrites the output of its earlier attempt and never reads it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        partition: str,
    ):
        self._spark = spark
        self._path = dataset_path(folder, name)
        self._columns = schema.fieldNames()
        self._stored_schema = StructType([*schema, StructField("batch_id", LONG)])
        self._partition = partition
        self._staging = f"{folder}/{name}_compaction/rows"
        self._note = files.JobStateStore(spark, f"{folder}/{name}_compaction/state")
        self._finish_compaction()

    def partitions(self) -> set[str]:
        return files.list_partition_values(self._spark, self._path)

    def read(self) -> DataFrame:
        return self._read(self.partitions()).select(*self._columns)

    def earlier(self, partitions: Iterable[str], batch_id: int) -> DataFrame:
        """Read rows written to `partitions` before `batch_id`, without listing files in others."""
        df = self._read(self.partitions().intersection(partitions))
        return df.filter(F.col("batch_id") < batch_id).select(*self._columns)

    def around(self, rows: DataFrame, partition: Column, batch_id: int) -> DataFrame:
        """Read earlier batches from the partitions found by evaluating `partition` on `rows`."""
        return self.earlier(
            get_partition_values(rows, partition) if batch_id else (), batch_id
        )

    def seen(self, rows: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        """Return the keys of `rows` written by earlier batches. Keys must never change partition."""
        stored_keys_df = self.around(rows, F.col(self._partition), batch_id).select(
            *keys
        )
        # Joining to the batch's keys lets Spark broadcast them and avoid shuffling the table.
        return stored_keys_df.join(rows.select(*keys).distinct(), keys)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        batch_df = rows.select(*self._columns, F.lit(batch_id).alias("batch_id"))
        overwrite_partitions(
            batch_df, self._path, [self._partition, "batch_id"], keep_others=True
        )

    def compact(self, next_batch: int) -> None:
        """Compact the batches before `next_batch` in each partition. They must never be replayed.

        Rows are staged first, so an interrupted compaction is completed the next time the table is
        opened.
        """
        fragmented_partitions = [
            name
            for name in sorted(self.partitions())
            if len(
                files.list_partition_values(self._spark, self._folder(self._path, name))
            )
            > 1
        ]
        if fragmented_partitions:
            new_batch_id = F.when(F.col("batch_id") < next_batch, 0).otherwise(
                F.col("batch_id")
            )
            compacted_df = self._read(fragmented_partitions).withColumn(
                "batch_id", new_batch_id
            )
            overwrite_partitions(
                compacted_df, self._staging, [self._partition], keep_others=False
            )
            self._note.save(staged=fragmented_partitions)
            self._finish_compaction()

    def _finish_compaction(self) -> None:
        def commit_partition(name: str) -> None:
            staged_df = self._spark.read.parquet(self._folder(self._staging, name))
            overwrite_partitions(
                staged_df, self._folder(self._path, name), ["batch_id"], False
            )

        if staged_partitions := self._note.get("staged"):
            map_concurrently(self._spark, commit_partition, staged_partitions)
            self._note.save(staged=[])

    def _folder(self, path: str, name: str) -> str:
        return f"{path}/{self._partition}={name}"

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        paths = [self._folder(self._path, name) for name in sorted(partitions)]
        reader = self._spark.read.schema(self._stored_schema).option(
            "basePath", self._path
        )
        return (
            reader.parquet(*paths)
            if paths
            else _empty_df(self._spark, self._stored_schema)
        )


def deduplicate_across_batches(
    rows: DataFrame, keys: list[str], tables: Iterable[AppendOnlyTable], batch_id: int
) -> DataFrame:
    """Return the distinct rows whose keys no earlier batch wrote to any of `tables`."""
    new_df = rows.distinct()
    for table in tables:
        new_df = new_df.join(table.seen(rows, keys, batch_id), keys, "left_anti")
    return new_df


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a few Parquet layers sorted by key.

    An upsert adds a layer whose rows supersede those with the same keys in older layers. It commits
    when the table's state (`note`), which lists the layers, is saved. Each layer is
    range-partitioned according to its own size, so the layout scales with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self.note = files.JobStateStore(spark, f"{folder}/{name}/state")
        self._spark = spark
        self._path = f"{folder}/{name}/layers"
        self._schema = schema
        self._keys = list(keys)
        self._typed = [F.col(field.name).cast(field.dataType) for field in schema]

    def initialize(self, rows: DataFrame) -> None:
        """Load the initial rows, unless the table is already initialized."""
        if not self.note.get("initialized"):
            self.upsert(rows, initialized=True)

    def read(self) -> DataFrame:
        return self._visible(self._layers, F.lit(True))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys are in `keys_df`, which must have few duplicates per key.

        If the first key column is a BIGINT id, a range filter limits the scan to nearby pages.
        """
        can_prune = self._layers and self._schema[self._keys[0]].dataType == LONG
        range_filter = (
            build_key_range_filter(keys_df, self._keys[0]) if can_prune else F.lit(True)
        )
        return self._matching(
            self._visible(self._layers, range_filter), keys_df, "left_semi"
        )

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        **progress: Any,
    ) -> None:
        """Insert or replace `rows`, which must contain one row per key.

        If given, `merge_fn` reduces the stored and incoming rows for each key to a single row. Any
        `progress` values are committed to the table's state together with the update.
        """
        rows = rows.select(*self._typed)
        if merge_fn and self._layers:
            rows = materialize(rows)
            rows = merge_fn(self.lookup(rows).unionByName(rows))
        layer = self._write(rows)
        # A batch retried after a crash must not add a duplicate layer.
        fingerprint = self._fingerprint(layer) if self._layers else None
        is_new = layer["rows"] and not (
            fingerprint and fingerprint == self.note.get("last_update")
        )
        layers = [*self._layers, layer] if is_new else self._layers
        self.note.save(layers=layers, last_update=fingerprint, **progress)

        if len(self._layers) > MAX_LAYERS:
            # Defer compacting a layer until newer ones hold as many rows, to limit write amplification.
            sizes = [layer["rows"] for layer in self._layers]
            eligible_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(keep=next(eligible_indices, len(sizes) - 2))

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add `increments_df` to the running totals in all non-key columns, once per batch."""
        measures = [
            name for name in self._schema.fieldNames() if name not in self._keys
        ]

        def sum_by_key(rows: DataFrame) -> DataFrame:
            sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
            return rows.groupBy(*self._keys).agg(*sums)

        if batch_id > self.note.get("batch_id", -1):
            self.upsert(sum_by_key(increments_df), sum_by_key, batch_id=batch_id)

    def compact(self, keep: int = 0) -> None:
        """Merge all but the `keep` oldest layers into one, range-partitioned to suit its size."""
        retained = self._layers[:keep]
        to_merge = self._layers[keep:]
        self.note.save(
            layers=[*retained, self._write(self._visible(to_merge, F.lit(True)))]
        )

    @property
    def _layers(self) -> list[dict[str, int]]:
        """The folder id (`folder`) and row count (`rows`) of each layer, oldest first."""
        return self.note.get("layers", [])

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write a layer to the first unused folder, overwriting any stale data."""
        used_folders = {layer["folder"] for layer in self._layers}
        folder = min(set(range(len(used_folders) + 1)) - used_folders)
        sorted_df = rows.select(*self._typed).orderBy(*self._keys)
        sorted_df.write.mode("overwrite").parquet(f"{self._path}/{folder}")
        return {"folder": folder, "rows": self._open(folder).count()}

    def _fingerprint(self, layer: dict[str, int]) -> str:
        fingerprint = multiset_fingerprint(*self._schema.names).cast(STRING)
        return self._open(layer["folder"]).agg(fingerprint).first()[0]

    def _open(self, folder: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._path}/{folder}")

    def _visible(
        self, layers: Sequence[dict[str, int]], predicate: Column
    ) -> DataFrame:
        if not layers:
            return _empty_df(self._spark, self._schema)
        base_df, *delta_dfs = (
            self._open(layer["folder"]).filter(predicate) for layer in layers
        )
        if not delta_dfs:
            return base_df
        updates_df = union_all(
            df.withColumn("_height", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest_row = F.max_by(F.struct(*self._schema.names), "_height").alias("row")
        latest_df = updates_df.groupBy(*self._keys).agg(latest_row).select("row.*")
        return self._matching(base_df, updates_df, "left_anti").unionByName(latest_df)

    def _matching(self, stored_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        keys_df = rows.select(*(F.col(key).alias(f"_{key}") for key in self._keys))
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self._keys]
        return stored_df.join(keys_df, join_condition, how)


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
