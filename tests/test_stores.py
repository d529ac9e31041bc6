"""Test incrementally updated tables: upserts, idempotency, compaction and crash recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.files import JobStateStore
from tallyhouse.schema import STRING, LONG, struct_of
from tallyhouse.sources import stores
from tallyhouse.sources.pruning import build_key_range_filter
from tallyhouse.sources.stores import (
    KeyedTable,
    AppendOnlyTable,
    deduplicate_across_batches,
)
from tests.crashes import InjectedCrash, run_with_injected_crashes
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    rows_of,
    rows_read,
)

COUNTS_SCHEMA = struct_of(key=LONG, count=LONG)
ENTRIES_SCHEMA = struct_of(key=LONG, day=STRING)
MILLION = 1_000_000


def make_zero_counts(spark, num_rows):
    return spark.range(num_rows).selectExpr("id AS key", "0 AS count")


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the same keyed table to simulate a job restart."""
    return lambda: KeyedTable(spark, str(tmp_path), "counts", COUNTS_SCHEMA, ["key"])


def test_job_state_falls_back_to_previous_version_after_partial_write(spark, tmp_path):
    state = JobStateStore(spark, f"{tmp_path}/note")
    state.save(first=1)
    state.save(second=2)
    assert [
        JobStateStore(spark, state.path).get(key) for key in ("first", "second")
    ] == [1, 2]
    # Simulate a partially written state file.
    (tmp_path / "note-0.json").write_text("")
    assert [
        JobStateStore(spark, state.path).get(key) for key in ("first", "second")
    ] == [1, None]


def test_upsert_replaces_rows_by_key_without_rewriting_existing_files(
    spark, reopen, tmp_path
):
    reopen().initialize(
        create_df(spark, COUNTS_SCHEMA, [(1, 1), (2, 2), (None, 3), (11, 4)])
    )
    reopen().initialize(create_df(spark, COUNTS_SCHEMA, [(99, 99)]))
    initial_files = list_data_files(tmp_path)
    for rows in ([(1, 10), (25, 50)], [(None, 30)], [], [(25, 51)]):
        reopen().upsert(create_df(spark, COUNTS_SCHEMA, rows))
    assert_same_rows(
        rows_of(reopen().read()), [(1, 10), (2, 2), (None, 30), (11, 4), (25, 51)]
    )
    assert initial_files < list_data_files(tmp_path)


def test_repeated_upsert_adds_no_layer_but_reverting_values_does(spark, reopen):
    reopen().initialize(make_zero_counts(spark, 1))
    for count in (1, 1, 1, 2, 1):
        reopen().upsert(create_df(spark, COUNTS_SCHEMA, [(0, count)]))
    assert (
        rows_of(reopen().read()) == [(0, 1)] and len(reopen().note.get("layers")) == 4
    )


def test_lookup_prunes_parquet_pages_by_key(spark, reopen):
    reopen().initialize(make_zero_counts(spark, MILLION))
    with rows_read(spark) as get_rows_read:
        result = rows_of(
            reopen().lookup(create_df(spark, "key BIGINT", [(2,), (999_999,), (-77,)]))
        )
    assert sorted(result) == [(2, 0), (999_999, 0)]
    assert get_rows_read() < MILLION / 20


def test_key_range_filter_matches_all_sparse_keys(spark):
    sparse_keys = spark.range(10_000).select(F.xxhash64("id").alias("key"))
    keys = sparse_keys.union(
        create_df(spark, "key BIGINT", [(None,), (-(2**63),), (2**63 - 1,)])
    )
    assert keys.filter(build_key_range_filter(keys, "key")).count() == 10_003
    assert keys.filter(build_key_range_filter(keys.limit(0), "key")).isEmpty()


def test_batch_add_is_atomic_and_idempotent(spark, reopen):
    increments = create_df(spark, COUNTS_SCHEMA, [(1, 1), (1, 2), (11, None)])
    reopen().add(increments.filter("key = 1"), batch_id=0)

    def inject_crash(**kwargs):
        raise InjectedCrash

    failing_table = reopen()
    failing_table.note.save = inject_crash
    with pytest.raises(InjectedCrash):
        failing_table.add(increments, batch_id=1)
    assert rows_of(reopen().read()) == [(1, 3)]
    for _ in range(2):
        reopen().add(increments, batch_id=1)
    assert_same_rows(rows_of(reopen().read()), [(1, 6), (11, 0)])


def test_sparse_updates_write_only_changed_rows(spark, reopen, tmp_path):
    reopen().initialize(make_zero_counts(spark, MILLION))
    initial_files = list_data_files(tmp_path)
    reopen().add(
        spark.range(0, MILLION, 10_000).selectExpr("id AS key", "1 AS count"),
        batch_id=0,
    )
    new_files = [
        f"{tmp_path}/{name}" for name in list_data_files(tmp_path) - initial_files
    ]
    assert spark.read.parquet(*new_files).count() == 100
    assert rows_of(reopen().read().agg(F.count("*"), F.sum("count"))) == [
        (MILLION, 100)
    ]


def test_small_layers_are_merged_without_rewriting_base_layer(
    spark, reopen, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_LAYERS", 2)
    reopen().initialize(make_zero_counts(spark, 100))
    base_files = list_data_files(tmp_path)
    for batch_id in range(4):
        increments = create_df(spark, COUNTS_SCHEMA, [(7, 1), (batch_id, 10)])
        run_with_injected_crashes(lambda: reopen().add(increments, batch_id))
    assert base_files < list_data_files(tmp_path)
    reopen().upsert(create_df(spark, COUNTS_SCHEMA, [(0, 0)]))
    assert len(reopen().note.get("layers")) == 2
    assert_same_rows(
        rows_of(reopen().read().filter("count > 0")),
        [(1, 10), (2, 10), (3, 10), (7, 4)],
    )


def test_initially_empty_table_is_repartitioned_as_it_grows(spark, reopen):
    reopen().initialize(make_zero_counts(spark, 0))
    for num_rows in (10, MILLION):
        reopen().upsert(make_zero_counts(spark, num_rows))
    run_with_injected_crashes(lambda: reopen().compact())
    assert reopen().read().count() == MILLION
    assert len(reopen().note.get("layers")) == 1 < len(reopen().read().inputFiles())


def test_append_only_table_compaction_recovers_from_crashes(spark, tmp_path):
    def open_table():
        return AppendOnlyTable(spark, str(tmp_path), "entries", ENTRIES_SCHEMA, "day")

    batches = [[(1, "mon")], [(2, "mon"), (3, "tue")], [(4, "mon")], [(5, "mon")]]
    for batch_id, rows in enumerate(batches):
        open_table().append(create_df(spark, ENTRIES_SCHEMA, rows), batch_id)
    run_with_injected_crashes(lambda: open_table().compact(next_batch=3))
    assert sorted(rows_of(open_table().read())) == sum(batches, [])
    assert sorted(rows_of(open_table().earlier(["mon"], 3).select("key"))) == [
        (1,),
        (2,),
        (4,),
    ]
    assert len(list_data_files(tmp_path / "entries.parquet/day=mon")) == 2


def test_batch_replay_is_idempotent_and_deduplicates_against_earlier_batches(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), "entries", ENTRIES_SCHEMA, "day")
    assert rows_of(table.read()) == []
    batches = [[(1, "mon"), (2, "tue")], [(2, "tue"), (3, "tue"), (4, "wed")]]
    for batch_id in (0, 0, 1, 1):
        batch_df = create_df(spark, ENTRIES_SCHEMA, batches[batch_id] * 2)
        table.append(
            deduplicate_across_batches(batch_df, ["key"], [table], batch_id), batch_id
        )
    assert sorted(rows_of(table.read())) == [
        (1, "mon"),
        (2, "tue"),
        (3, "tue"),
        (4, "wed"),
    ]
    assert rows_of(table.earlier(["tue", "sun"], batch_id=1)) == [(2, "tue")]
