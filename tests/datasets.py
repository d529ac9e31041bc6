"""Test datasets. All names, addresses and malformed records are synthetic."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schema import TABLES
from tallyhouse.sources.feeds import FEED_NAMES, feed_schema
from tallyhouse.sources.imports import RAW_RECORD_SCHEMA

Dataset = dict[str, list[tuple]]

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def _columns(**types: str) -> pa.Schema:
    return pa.schema({name: pa.type_for_alias(alias) for name, alias in types.items()})


SCHEMAS = {
    **{table.name: to_arrow_schema(table.schema) for table in TABLES},
    **{name: to_arrow_schema(feed_schema(table)) for table, name in FEED_NAMES.items()},
    "raw_orders": to_arrow_schema(RAW_RECORD_SCHEMA),
    "raw_items": to_arrow_schema(RAW_RECORD_SCHEMA),
    "region": _columns(r_regionkey="int32", r_name="string"),
    "nation": _columns(n_nationkey="int32", n_regionkey="int32"),
    "customer": _columns(
        c_custkey="int64", c_name="string", c_nationkey="int32", c_mktsegment="string"
    ),
    "part": _columns(
        p_partkey="int64",
        p_name="string",
        p_brand="string",
        p_type="string",
        p_retailprice="double",
    ),
    "orders": _columns(
        o_orderkey="int64",
        o_custkey="int64",
        o_orderstatus="string",
        o_orderdate="timestamp[us]",
    ),
    "lineitem": _columns(
        l_orderkey="int64",
        l_partkey="int64",
        l_quantity="double",
        l_extendedprice="double",
        l_discount="double",
        l_shipdate="timestamp[us]",
    ),
}


def sample_folder(scale_factor: str) -> str:
    """Return the path of the sample dataset for a scale factor such as `sf0.01`."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{folder}/{scale_factor}"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def add_file(folder: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as one new Parquet file. Decimals may be given as strings."""
    schema = SCHEMAS[table_name]
    table_dir = Path(folder) / f"{table_name}.parquet"

    def coerce_value(field: pa.Field, value):
        return (
            Decimal(value)
            if pa.types.is_decimal(field.type) and value is not None
            else value
        )

    records = [
        {
            field.name: coerce_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{part_number:03d}.parquet",
    )


def write(folder: Path, dataset: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every known table, empty unless `dataset` has rows for it, and return the folder."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, dataset.get(table_name, ()))
    return str(folder)


# Small enough to verify every report by hand. Customers 1 and 2 tie, customer 4 has no region,
# order 4 is cancelled, order 6 has no line items, order 7 is free, and line item 10 is orphaned.
TINY_DATASET: Dataset = {
    "regions": [(1, "North"), (2, "South"), (3, "East")],
    "customers": [
        (1, "C1", "c1@example.com", 1, "Consumer"),
        (2, "C2", "c2@example.com", 1, "Corporate"),
        (3, "C3", "c3@example.com", 2, "Consumer"),
        (4, "C4", None, None, None),
        (5, "C5", "c5@example.com", 3, "Home Office"),
    ],
    "products": [
        (1, "Laptop", "Technology", "Computers", "1000.00"),
        (2, "Chair", "Furniture", "Chairs", "250.00"),
        (3, "Pens", "Office Supplies", "Pens", "8.99"),
        (4, "Shelf", "Furniture", "Bookcases", "100.00"),
    ],
    "sales_orders": [
        (1, 1, "2024-01-10", "2024-01-12", "Completed"),
        (2, 2, "2024-01-31", "2024-02-03", "Completed"),
        (3, 3, "2024-02-28", "2024-03-01", "Completed"),
        (4, 2, "2024-04-01", "2024-04-08", "Cancelled"),
        (5, 4, "2024-12-31", "2025-01-01", "Completed"),
        (6, 5, "2025-01-05", "2025-01-10", "Completed"),
        (7, 3, "2025-02-01", "2025-02-02", "Completed"),
        (8, 3, "2025-03-15", "2025-03-19", "Completed"),
    ],
    "order_items": [
        (1, 1, 1, 1, "0.00", "1000.00"),
        (2, 2, 2, 2, "0.00", "500.00"),
        (3, 3, 3, 10, "0.05", "85.41"),
        (4, 3, 2, 1, "0.10", "225.00"),
        (5, 4, 2, 2, "0.00", "500.00"),
        (6, 5, 1, 1, "0.20", "800.00"),
        (7, 7, 3, 1, "1.00", "0.00"),
        (8, 8, 2, 2, "0.15", "425.00"),
        (9, 8, 3, 1, None, "8.99"),
        (10, 99, 3, 2, "0.00", "17.98"),
    ],
}

TEXTS = (
    *(
        "",
        " ",
        "NULL",
        "Ada Quill",
        "ada quill ",
        " ADA QUILL",
        "Émile",
        "émile",
        "\tAda Quill",
    ),
    *('say "hi"', '"', '""', "a,b", "back\\", '\\"', "two\nlines", "cr\rlf\r\n", "#1"),
    *("\ufeffmark", "a\0b", '\0"\0', "\u2028", "😀" * 29, "～" * 28, "long " * 3000),
)
BAD_DATES = (
    *(
        "",
        "TBD",
        "2024",
        "2024-3-5",
        "2023-02-29",
        "2024-13-05",
        "0000-01-01",
        "14/03/2024",
    ),
    *(
        " 2024-03-05",
        "2024-03-05 ",
        "2024-03-05\n",
        "2024-03-05T10",
        "+2024-03-05",
        "２０２４-03-05",
    ),
)
SEGMENTS = (
    "Consumer",
    "Consumer",
    "consumer",
    "Corporate",
    " Corporate",
    "",
    "null",
    None,
)
CATEGORIES = ("Technology", "technology", "Furniture", "Furniture ", "", "😀", "～")
STATUSES = (
    "Completed",
    "Completed",
    "Cancelled",
    "Pending",
    "Pending",
    "completed",
    "",
    None,
)
DISCOUNTS = (
    "0",
    "0",
    "0.05",
    "0.10",
    "0.1001",
    "0.20",
    "0.2001",
    "1",
    "-0.05",
    "9.9999",
    None,
)
AMOUNTS = (
    "0",
    "0.01",
    "0.05",
    "0.50",
    "10",
    "10",
    "10",
    "-10",
    "250.50",
    "500",
    "-1500",
)
CHANGE_TYPES = ("insert",) * 5 + ("update",) * 3 + ("delete", "delete", "DELETE", "")
NUMBER_TEXTS = (
    *(
        "",
        " ",
        " 7 ",
        "\t7",
        "007",
        "-0",
        "+7",
        "7.",
        ".5",
        "7.0",
        "1e3",
        "NaN",
        "10%",
        "٧",
        "-",
    ),
    *("0.00005", "-0.005", "9.99994", "9.99995", "0.004" + "9" * 60, "0" * 50 + "1"),
    *("9999999999999999.994", "9999999999999999.995", "9" * 50),
    *(str(HIGHEST_ID), str(HIGHEST_ID + 1), str(LOWEST_ID), str(LOWEST_ID - 1)),
)
FLOATS = (
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.5,
        2.5,
        -2.5,
        1.005,
        2.675,
        0.00005,
        1e-300,
    ),
    *(9.99994, 9.99995, 9e15, 1e16, 1e19, 1e300),
)


def generate_edge_case_dataset(seed: int = 1) -> Dataset:
    """Generate all tables with ties, nulls, dangling foreign keys, extreme values and hot keys."""
    return _EdgeCaseGenerator(seed).dataset()


class _EdgeCaseGenerator(Random):
    """Samples rows from narrow ranges so that keys and values often collide or hit boundaries."""

    def dataset(self) -> Dataset:
        self.ids = {
            entity: [
                *self.sample(range(-size, 4 * size), size - 2),
                LOWEST_ID,
                HIGHEST_ID,
            ]
            for entity, size in dict(
                region=6, customer=70, product=25, order=400, item=1200
            ).items()
        }
        orders = [self.order(key) for key in self.ids["order"]]
        items = [self.item(key) for key in self.ids["item"]]
        self.repeat_some_orders(orders, items)
        tables = {
            "regions": [
                (key, self.choice(TEXTS[:4] + TEXTS[9:17]))
                for key in self.ids["region"]
            ],
            "customers": [self.customer(key) for key in self.ids["customer"]],
            "products": [self.product(key) for key in self.ids["product"]],
            "sales_orders": orders,
            "order_items": items,
            "customer_changes": self.feed(
                "customer", self.customer, "2023-01-01", 24 * 14, 70
            ),
            "order_changes": self.feed("order", self.order, "2026-03-28", 28, 12),
            "item_changes": self.feed("item", self.changed_item, "2026-03-28", 28, 12),
            "raw_orders": self.records(self.order_text),
            "raw_items": self.records(self.item_text),
            **self.foreign_tables(),
        }
        return {name: self.sample(rows, len(rows)) for name, rows in tables.items()}

    def mostly(self, default, alternatives: Sequence, probability: float = 0.15):
        return self.choice(alternatives) if self.random() < probability else default

    def link(self, entity: str, among: int | None = None) -> int | None:
        """Sample a skewed foreign key: about a third use the first ID; some are null or dangling."""
        valid_id = self.mostly(
            self.choice(self.ids[entity][:among]), self.ids[entity][:1], 1 / 3
        )
        return self.mostly(valid_id, (None, 10**6, 10**6 + 1), 0.1)

    def customer(self, key: int) -> tuple:
        name = self.mostly(f"Buyer {self.randrange(12)}", TEXTS, 0.6)
        email = self.choice(("{}@example.com", " {}@EXAMPLE.com ")).format(
            self.randrange(45)
        )
        email = self.mostly(email, (None, "", "n/a", "NULL", "@"), 0.3)
        return key, name, email, self.link("region"), self.choice(SEGMENTS)

    def product(self, key: int) -> tuple:
        price = self.mostly(self.choice(AMOUNTS), ("9999999999999999.99",), 0.05)
        return (
            key,
            self.choice(TEXTS),
            self.choice(CATEGORIES),
            self.choice("ab"),
            price,
        )

    def order(self, key: int) -> tuple:
        year = self.choice((2021, 2023, 2024, 2024))
        month = self.choice((1, 2, 3, 7, 12))
        order_date = date(year, month, self.choice((1, 2, 15, 28)))
        ship_date = order_date + timedelta(self.choice((-2, 0, 1, 1, 3, 7, 8, 45)))
        dates = (
            self.mostly(str(day), BAD_DATES, 0.1) for day in (order_date, ship_date)
        )
        return key, self.link("customer"), *dates, self.choice(STATUSES)

    def item(self, key: int) -> tuple:
        quantity = self.mostly(self.randint(1, 3), (0, -1, -3, 7, 10**10))
        revenue = self.mostly(self.choice(AMOUNTS), ("9999999999999999.99",), 0.01)
        foreign_keys = self.link("order"), self.link("product")
        return key, *foreign_keys, quantity, self.choice(DISCOUNTS), revenue

    def changed_item(self, key: int) -> tuple:
        return key, self.link("order", among=60), *self.item(key)[2:]

    def repeat_some_orders(self, orders: list[tuple], items: list[tuple]) -> None:
        """Append duplicate orders under new IDs, some with one line item repeated."""
        for new_id, (original_id, *header) in enumerate(
            self.choices(orders[1:30], k=40), 5000
        ):
            orders.append((new_id, *header))
            lines = [line[2:] for line in items if line[1] == original_id]
            for line in lines + self.mostly([], [lines[:1]], 0.3):
                items.append((10_000 + len(items), new_id, *line))

    def feed(
        self, entity: str, make_row, start: str, step_hours: int, num_steps: int
    ) -> list[tuple]:
        """Generate changes at fixed time steps, some jittered by an hour, a microsecond or both."""
        hour = timedelta(hours=1)
        microsecond = timedelta(microseconds=1)
        changes = []
        for change_id in self.sample(range(-100, 1000), 500):
            key = self.link(entity, among=60) or 2 * 10**6 + self.randrange(20)
            change_type, (_, *values) = self.choice(CHANGE_TYPES), make_row(key)
            null_probability = 0.9 if change_type == "delete" else 0.05
            values = [self.mostly(value, (None,), null_probability) for value in values]
            changed_at = (
                parse_utc(start) + self.randrange(num_steps) * step_hours * hour
            )
            changed_at += self.mostly(
                0 * microsecond,
                (microsecond, -microsecond, hour, -hour, hour + microsecond),
                0.5,
            )
            received_at = changed_at + self.choice((-1, 0, 2, 6, 10, 26, 100)) * hour
            changes.append(
                (change_id, change_type, changed_at, received_at, key, *values)
            )
        return changes + self.choices(changes, k=60)

    def records(self, make_body) -> list[tuple]:
        def maybe_corrupt(body: str) -> str | None:
            placeholders = (None, "", "  ", "\t", "null", "7", "{}", " item_id ,x")
            mutations = (
                body[:-3],
                body * 2,
                f" {body} ",
                f"{body},",
                f"[{body}]",
                f"{body},{body}",
            )
            return self.mostly(body, placeholders + mutations)

        return [
            (3 * i, f"file-{i % 3}", maybe_corrupt(make_body())) for i in range(600)
        ]

    def order_text(self) -> str:
        fields = list(
            zip(SCHEMAS["sales_orders"].names, self.order(self.link("order")))
        )
        fields.append(
            (self.choice(("note", "STATUS", "status", "order_id")), self.choice(TEXTS))
        )
        edge_values = (
            None,
            True,
            7.5,
            HIGHEST_ID + 1,
            [1],
            {"status": "x"},
            *NUMBER_TEXTS,
        )
        serialized_fields = [
            json.dumps(
                {name: self.mostly(value, edge_values, 0.1)}, separators=(",", ":")
            )[1:-1]
            for name, value in self.sample(fields, self.choice((5, 6, 6)))
        ]
        return "{" + ", ".join(serialized_fields) + "}"

    def item_text(self) -> str:
        fields = (
            "" if value is None else str(value)
            for value in self.item(self.link("item"))
        )
        return ",".join(self.mostly(field, NUMBER_TEXTS, 0.12) for field in fields)

    def foreign_tables(self) -> Dataset:
        def rand_key(max_key: int) -> int | None:
            return self.mostly(self.randrange(max_key + 1), (None,), 0.1)

        def rand_float(max_value: float, decimals: int) -> float | None:
            return self.mostly(
                round(self.uniform(0, max_value), decimals), FLOATS, 0.25
            )

        def rand_timestamp() -> datetime | None:
            hours = 744 * self.randrange(40) - self.randrange(2)
            return self.mostly(
                datetime(1969, 1, 1) + timedelta(hours=hours), (None,), 0.1
            )

        lines = [
            (
                self.randrange(5, 90),
                rand_key(10),
                rand_float(50, 1),
                rand_float(900, 3),
                rand_float(1, 5),
                rand_timestamp(),
            )
            for _ in range(250)
        ]
        return {
            "region": [(id_, self.choice(TEXTS)) for id_ in range(3)],
            "nation": [(id_, rand_key(3)) for id_ in range(6)],
            "customer": [
                (id_, f"C{id_}", rand_key(6), self.choice(SEGMENTS))
                for id_ in range(20)
            ],
            "part": [
                (id_, f"P{id_}", "brand", "type", rand_float(900, 3))
                for id_ in range(10)
            ],
            "orders": [
                (id_, rand_key(20), self.choice(STATUSES), rand_timestamp())
                for id_ in range(80)
            ],
            "lineitem": lines + self.choices(lines, k=30),
        }
