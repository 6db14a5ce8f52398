"""Column-level standardization rules and record-level validation checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, trim

from tillworks.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Feed
from tillworks.functions.dates import parse_date
from tillworks.functions.numbers import (
    null_outside,
    clip_lower,
    read_decimal,
    read_integer,
)
from tillworks.functions.text import (
    label_by_alias,
    label_by_keyword,
    lower_case,
    null_if_placeholder,
    title_case,
)

# Canonical labels mapped to their lowercase aliases.
COUNTRY_ALIASES = {
    "USA": ("usa", "u.s.a.", "united states"),
    "UK": ("uk", "united kingdom"),
    "India": ("in", "india"),
}
PAYMENT_ALIASES = {
    "COD": ("cod", "cash on delivery"),
    "Credit Card": ("credit card",),
    "Debit Card": ("debit card",),
    "PayPal": ("paypal",),
    "UPI": ("upi",),
}
SHIPPING_CITY_ALIASES = {"Bengaluru": ("bangalore", "bengaluru")}

# Keywords mapped to product categories. The first match takes precedence.
CATEGORY_KEYWORDS = {
    "electronic": "Electronics",
    "cloth": "Clothing",
    "home": "Home & Kitchen",
    "kitchen": "Home & Kitchen",
    "book": "Books",
    "toy": "Toys",
    "sport": "Sports",
    "beauty": "Beauty",
    "grocery": "Grocery",
}

# Order lifecycle statuses. Unrecognized statuses are passed through.
KNOWN_STATUSES = ("pending", "shipped", "delivered", "cancelled", "returned")

# Accepted date formats. Slash-separated dates are month-first; dot-separated dates are day-first.
SIGNUP_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "d-MMM-yyyy")
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "d.M.yyyy")

MAX_AGE = 120


def phone(raw: Column) -> Column:
    return null_if_placeholder(raw, "unknown")


def city(raw: Column) -> Column:
    return title_case(null_if_placeholder(trim(raw), "n/a"))


def country(raw: Column) -> Column:
    return coalesce(label_by_alias(raw, COUNTRY_ALIASES), title_case(raw))


def signup_date(raw: Column) -> Column:
    return parse_date(raw, SIGNUP_DATE_FORMATS)


def age(raw: Column) -> Column:
    return null_outside(raw.try_cast("int"), 0, MAX_AGE)


def category(raw: Column) -> Column:
    return coalesce(label_by_keyword(raw, CATEGORY_KEYWORDS), title_case(raw))


def catalog_price(raw: Column) -> Column:
    """Parse a catalog price, ignoring dollar signs and whitespace because prices are entered manually."""
    return read_decimal(regexp_replace(raw, r"[$\s]", ""))


def stock_quantity(raw: Column) -> Column:
    """Parse a stock level, clipping negative (oversold) values to zero. Text such as 'in stock' becomes null."""
    return clip_lower(read_integer(raw), 0)


def order_date(raw: Column) -> Column:
    return parse_date(raw, ORDER_DATE_FORMATS)


def payment_method(raw: Column) -> Column:
    return coalesce(label_by_alias(raw, PAYMENT_ALIASES), trim(raw))


def shipping_city(raw: Column) -> Column:
    return coalesce(label_by_alias(raw, SHIPPING_CITY_ALIASES), title_case(raw))


def quantity(raw: Column) -> Column:
    return raw.try_cast("int")


def unit_price(raw: Column) -> Column:
    """Parse the price paid. Zero is valid; negative values and values with a dollar sign become null."""
    return read_decimal(raw, at_least=0.0)


RULES: dict[Feed, dict[str, Callable[[Column], Column]]] = {
    CUSTOMERS: {
        "customer_name": title_case,
        "email": lower_case,
        "phone": phone,
        "city": city,
        "country": country,
        "signup_date": signup_date,
        "age": age,
    },
    PRODUCTS: {
        "product_name": title_case,
        "category": category,
        "price": catalog_price,
        "stock_quantity": stock_quantity,
    },
    ORDERS: {
        "order_date": order_date,
        "status": lower_case,
        "payment_method": payment_method,
        "shipping_city": shipping_city,
    },
    ITEMS: {"quantity": quantity, "unit_price": unit_price},
}


@cache
def clean_value(feed: Feed, column: str) -> Column:
    """Return the cleaning expression for a raw column. Cached because building it takes many JVM calls."""
    return RULES[feed][column](col(column))


def standardize(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's standardization rules. No rows are dropped, and columns without a rule pass through."""
    return df.withColumns({column: clean_value(feed, column) for column in RULES[feed]})


def has_price() -> Column:
    """Check that a standardized product has a positive price. This and the following checks never return null."""
    return _is_true(col("price") > 0)


def has_category() -> Column:
    return _is_true(col("category") != "")


def has_quantity() -> Column:
    return _is_true(col("quantity") > 0)


def has_unit_price() -> Column:
    return col("unit_price").isNotNull()


def is_complete(feed: Feed) -> Column:
    """Check that a standardized record has its required values. Always true for customers and orders."""
    if feed == PRODUCTS:
        return has_price() & has_category()
    return has_quantity() & has_unit_price() if feed == ITEMS else lit(True)


def has_order_date() -> Column:
    return col("order_date").isNotNull()


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
