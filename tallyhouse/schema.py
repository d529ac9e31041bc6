"""Schemas and constraints for the five sales tables, and a container for their DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.runtime import thread_safe_cache

LONG = LongType()
STRING = StringType()
MONEY = DecimalType(18, 2)
FRACTION = DecimalType(5, 4)
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key.

    `required` lists the other non-nullable columns, and `links` maps each foreign key to its parent
    table. `defaults` holds SQL literals for columns missing from the input. `dates` lists string
    columns expected to hold `yyyy-MM-dd` dates, and `labels` lists categorical columns.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    links: Mapping[str, Table] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


REGIONS = Table(
    "regions", struct_of(region_id=LONG, region_name=STRING), required=("region_name",)
)

CUSTOMERS = Table(
    "customers",
    struct_of(
        customer_id=LONG,
        customer_name=STRING,
        email=STRING,
        region_id=LONG,
        segment=STRING,
    ),
    required=("customer_name",),
    links={"region_id": REGIONS},
    labels=("segment",),
)

PRODUCTS = Table(
    "products",
    struct_of(
        product_id=LONG,
        product_name=STRING,
        category=STRING,
        sub_category=STRING,
        unit_price=MONEY,
    ),
    required=("product_name", "category", "sub_category", "unit_price"),
    labels=("category", "sub_category"),
)

ORDERS = Table(
    "sales_orders",
    struct_of(
        order_id=LONG,
        customer_id=LONG,
        order_date=STRING,
        ship_date=STRING,
        status=STRING,
    ),
    required=("order_date", "ship_date"),
    links={"customer_id": CUSTOMERS},
    defaults={"status": "'Completed'"},
    dates=("order_date", "ship_date"),
    labels=("status",),
)

ITEMS = Table(
    "order_items",
    struct_of(
        item_id=LONG,
        order_id=LONG,
        product_id=LONG,
        quantity=LONG,
        discount=FRACTION,
        revenue=MONEY,
    ),
    required=("quantity", "revenue"),
    links={"order_id": ORDERS, "product_id": PRODUCTS},
    defaults={"discount": "0"},
)

# Dependency order: parent tables precede the tables that reference them.
TABLES = (REGIONS, CUSTOMERS, PRODUCTS, ORDERS, ITEMS)


class SalesTables:
    """Lazily loaded DataFrames for the five sales tables.

    Each table is loaded once, on first access, so a job requires only the tables it reads and all
    its steps see the same file listing.
    """

    def __init__(self, loader: Callable[[Table], DataFrame]):
        self._open = thread_safe_cache(loader)

    @classmethod
    def of(cls, **dfs: DataFrame) -> SalesTables:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(lambda table: dfs[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def regions(self) -> DataFrame:
        return self[REGIONS]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def items(self) -> DataFrame:
        return self[ITEMS]
