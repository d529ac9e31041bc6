"""Spark revenue reporting over orders, line items, customers, products and regions."""

from tallyhouse.schema import SalesTables
from tallyhouse.session import build_session
from tallyhouse.sources.tables import load_tables, write_tables

__all__ = ["SalesTables", "build_session", "load_tables", "write_tables"]
