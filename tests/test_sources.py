"""Test table readers, writers and source adapters."""

from __future__ import annotations

import csv
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import load_tables, write_tables
from tallyhouse.schema import ITEMS, ORDERS, REGIONS, TABLES
from tallyhouse.sources.formats import FORMATS, write_dataset
from tallyhouse.sources.tables import conform_table, from_rows
from tallyhouse.sources.tpch import from_tpch
from tests import datasets
from tests.support import assert_same_rows, create_df, collect_as_text, rows_of


@pytest.mark.parametrize("format", FORMATS)
def test_write_tables_overwrites_and_round_trips(
    spark, tiny_dir, awkward_dir, tmp_path, format
):
    tables = load_tables(spark, awkward_dir)
    write_tables(load_tables(spark, tiny_dir), str(tmp_path), format)
    stored_tables = write_tables(tables, str(tmp_path), format)
    for table in TABLES:
        expected = tables[table].replace("", None) if format == "csv" else tables[table]
        assert stored_tables[table].dtypes == expected.dtypes
        assert_same_rows(rows_of(stored_tables[table]), rows_of(expected))


def test_csv_preserves_special_characters_for_spark_and_python_readers(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('a ",\\\r\n\0', repeat=size)
    ]
    stored_df = write_dataset(
        from_rows(spark, REGIONS, enumerate(texts)), str(tmp_path), "x", "csv"
    )
    assert sorted(rows_of(stored_df)) == list(enumerate(texts))

    records = {}
    for part_file in tmp_path.glob("x.csv/part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            _, *rows = csv.reader(file)
            records.update((int(region_id), text) for region_id, text in rows)
    assert records == dict(enumerate(texts))


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_defaults_apply_to_missing_columns_but_not_nulls(
    spark, tiny_dir, tmp_path, format
):
    tables = load_tables(spark, tiny_dir)
    for table, column in ((ORDERS, "status"), (ITEMS, "discount")):
        source_df = tables[table].limit(1)
        path = str(tmp_path / f"{table.name}.{format}")
        for df in (
            source_df.drop(column),
            source_df.withColumn(column, F.nullif(column, column)),
        ):
            df.write.save(path, format, "append", ignoreNullFields=False)
    loaded = load_tables(spark, str(tmp_path), format)
    assert_same_rows(rows_of(loaded.orders.select("status")), [("Completed",), (None,)])
    assert_same_rows(rows_of(loaded.items.select("discount")), [(0,), (None,)])
    assert loaded.items.filter(F.isnotnull("discount")).count() == 1
    assert loaded.orders.filter("status = 'Completed'").count() == 1


def test_conform_table_casts_fills_and_drops_columns(spark):
    schema = "revenue STRING, note STRING, quantity INT, item_id INT"
    df = create_df(spark, schema, [("1.5", "", 2, 3)])
    conformed_df = conform_table(df, ITEMS)
    assert conformed_df.schema.simpleString() == ITEMS.schema.simpleString()
    assert rows_of(conformed_df) == [(3, None, None, 2, 0, Decimal("1.50"))]
    with pytest.raises(ValueError, match="quantity"):
        conform_table(df.drop("quantity"), ITEMS)


def test_write_tables_rejects_overwriting_input_files(spark, tmp_path):
    data_dir = datasets.write(tmp_path / "with space", datasets.TINY_DATASET)
    with pytest.raises(ValueError, match="also an input"):
        write_tables(load_tables(spark, data_dir), data_dir)
    assert load_tables(spark, data_dir).items.count() == 10


def test_unknown_format_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="Unknown format"):
        load_tables(spark, tiny_dir, "xlsx")[ITEMS]


def test_large_order_items_csv_is_split_into_multiple_partitions(
    spark, tmp_path, settings
):
    lines = (f"{item_id},1,1,1,0.1,9.50" for item_id in range(20_000))
    (tmp_path / "order_items.csv").write_text(
        "\n".join([",".join(ITEMS.columns), *lines])
    )
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    items = load_tables(spark, str(tmp_path), "csv").items
    [(num_partitions, revenue)] = rows_of(
        items.withColumn("task", F.spark_partition_id()).agg(
            F.max("task") + 1, F.sum("revenue")
        )
    )
    assert num_partitions > 3 and revenue == 190_000


def test_tpch_item_ids_are_consecutive_across_files(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    for order_id, num_rows in enumerate((3, 0, 2)):
        datasets.add_file(
            tmp_path, "lineitem", [(order_id, 1, 2.5, 1.005, 0.5, None)] * num_rows
        )
    assert collect_as_text(
        from_tpch(spark, str(tmp_path)).items.orderBy("item_id")
    ) == [
        f"{item_id}, {order_id}, 1, 3, 0.5000, 0.51"
        for item_id, order_id in enumerate((0, 0, 0, 2, 2), 1)
    ]
