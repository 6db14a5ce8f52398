"""Schemas, keys and table names for the shop's four source feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillworks.session import once


@dataclass(frozen=True)
class Feed:
    """A source feed for one record type. The first column of `schema` is its key, which may be null or duplicated."""

    name: str
    updates_table: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def integer_columns(self) -> list[str]:
        return [name for name, data_type in self.types.items() if data_type == "int"]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def updates_schema(self) -> str:
        """The CDC schema: the full record plus an update id, delete flag, event time and arrival time."""
        return f"update_id bigint, {self.schema}, is_deleted boolean, changed_at timestamp, received_at timestamp"


CUSTOMERS = Feed(
    "customers",
    "customer_updates",
    "customer_id string, customer_name string, email string, phone string, "
    "city string, country string, signup_date string, age int",
)
PRODUCTS = Feed(
    "products",
    "product_updates",
    "product_id string, product_name string, category string, price string, stock_quantity string",
)
ORDERS = Feed(
    "orders",
    "order_updates",
    "order_id string, customer_id string, order_date string, "
    "status string, payment_method string, shipping_city string",
)
ITEMS = Feed(
    "order_items",
    "item_updates",
    "order_item_id string, order_id string, product_id string, quantity int, unit_price string",
)
FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)

# Customer columns that contain personally identifiable information.
PII_COLUMNS = ("customer_name", "email", "phone")


class FeedTables:
    """One table per feed. `of(feed)` loads it lazily, so a job opens only the tables it uses."""

    def __init__(self, load_table: Callable[[Feed], DataFrame]):
        self._tables = {feed: once(partial(load_table, feed)) for feed in FEEDS}

    def of(self, feed: Feed) -> DataFrame:
        return self._tables[feed]()

    @property
    def customers(self) -> DataFrame:
        return self.of(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.of(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.of(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.of(ITEMS)
