"""Parse raw text records from an external system and validate them against the declared schemas.

Input rows have `record_no`, `file_name` and `body`. Every record gets an `outcome`: `loaded`, or
the first rejection reason that applies.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.parsing import (
    get_last_member,
    parse_json_object,
    parse_number,
)
from tallyhouse.operators.groups import find_duplicate_keys
from tallyhouse.runtime import materialize, scratch_scope, union_all
from tallyhouse.schema import ITEMS, ORDERS, STRING, LONG, Table, struct_of
from tallyhouse.sources.formats import read_dataset, write_datasets

RAW_RECORD_SCHEMA = struct_of(record_no=LONG, file_name=STRING, body=STRING)
LOADED = "loaded"


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset of raw text records."""
    return read_dataset(spark, folder, name, RAW_RECORD_SCHEMA)


def parse_order_records(raw_df: DataFrame) -> DataFrame:
    """Parse each body as a JSON order, with outcome `malformed`, `missing`, `bad_id` or `loaded`.

    Values are parsed from their text, whether quoted or not. An invalid date loads as null. A
    missing status takes the column's default, while an explicit null stays null.
    """
    members = F.col("members")
    fields_df = raw_df.withColumn("members", parse_json_object(F.col("body"))).select(
        *raw_df.columns,
        members.isNull().alias("malformed"),
        *(get_last_member(members, name).alias(name) for name in ORDERS.columns),
    )

    def get_text(name: str) -> Column:
        default = F.expr(ORDERS.defaults.get(name, "NULL"))
        return F.when(F.isnull(name), default).otherwise(F.col(name)["value"])

    ids = {
        name: parse_number(get_text(name), LONG) for name in ("order_id", "customer_id")
    }
    dates = {name: parse_date(get_text(name)) for name in ORDERS.dates}
    values = {**ids, **dates, "status": get_text("status")}
    reject_reason = (
        F.when(F.col("malformed"), "malformed")
        .when(
            _any_of(get_text(name).isNull() for name in (ORDERS.key, *ORDERS.required)),
            "missing",
        )
        .when(
            _any_of(get_text(name).isNotNull() & ids[name].isNull() for name in ids),
            "bad_id",
        )
    )
    return _with_outcome(fields_df, reject_reason, values)


def parse_item_records(raw_df: DataFrame) -> DataFrame:
    """Parse each body as six unquoted CSV fields, in the column order of the order items table.

    Blank lines and headers are `skipped`. The other outcomes are `field_count`, `bad_number`,
    `missing` and `loaded`. Fields are trimmed, and empty fields become null.
    """
    fields_df = raw_df.withColumn("fields", F.split("body", ",")).withColumns(
        {
            name: F.nullif(F.trim(F.get("fields", index)), F.lit(""))
            for index, name in enumerate(ITEMS.columns)
        }
    )
    values = {
        field.name: parse_number(F.col(field.name), field.dataType)
        for field in ITEMS.schema
    }
    is_blank = F.isnull("body") | (F.trim("body") == "")
    reject_reason = (
        F.when(is_blank | (F.col(ITEMS.key) == ITEMS.key), "skipped")
        .when(F.size("fields") != len(ITEMS.columns), "field_count")
        .when(
            _any_of(F.isnotnull(name) & values[name].isNull() for name in values),
            "bad_number",
        )
        .when(
            _any_of(F.isnull(name) for name in (ITEMS.key, *ITEMS.required)), "missing"
        )
    )
    return _with_outcome(fields_df, reject_reason, values)


def mark_duplicates(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Keep the first valid record for each key and mark later valid records as `duplicate`."""
    parsed_df = materialize(parsed_df)
    is_valid = F.col("outcome") == LOADED
    duplicate_keys_df = find_duplicate_keys(
        parsed_df.filter(is_valid), [table.key], "record_no", "first_record_no"
    )
    is_duplicate = is_valid & (F.col("record_no") > F.col("first_record_no"))
    return (
        parsed_df.join(duplicate_keys_df, table.key, "left")
        .withColumn(
            "outcome", F.when(is_duplicate, "duplicate").otherwise(F.col("outcome"))
        )
        .select(*parsed_df.columns)
    )


def load_records(parsed_df: DataFrame, table: Table, folder: str) -> DataFrame:
    """Overwrite the typed table and its quarantine table, and read back every record's outcome.

    Loaded rows keep their `record_no`, so each record can be traced to one of the two outputs.
    """
    is_loaded = F.col("outcome") == LOADED
    reason = F.col("outcome").alias("reason")
    with scratch_scope(parsed_df.sparkSession):
        validated_df = mark_duplicates(parsed_df, table)
        outputs = {
            f"imported_{table.name}": validated_df.filter(is_loaded).select(
                "record_no", *table.columns
            ),
            f"rejected_{table.name}": validated_df.filter(~is_loaded).select(
                *RAW_RECORD_SCHEMA.fieldNames(), reason
            ),
        }
        stored_datasets = write_datasets(outputs, folder)
    return union_all(stored_datasets.values()).select(
        "record_no",
        F.coalesce("reason", F.lit(LOADED)).alias("outcome"),
        *table.columns,
    )


def _with_outcome(
    df: DataFrame, reject_reason: Column, values: dict[str, Column]
) -> DataFrame:
    return df.select(
        *RAW_RECORD_SCHEMA.fieldNames(),
        reject_reason.otherwise(LOADED).alias("outcome"),
        *(value.alias(name) for name, value in values.items()),
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
