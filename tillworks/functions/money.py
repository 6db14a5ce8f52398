"""Order-independent monetary aggregation that rounds only the final total.

Summing prices as doubles makes totals depend on partitioning, while wide decimals are slow and
overflow on a single extreme price. An *amount* is instead a struct of three doubles. `cents` and
`parts` (millionths of a cent) hold whole numbers, which sum exactly for totals of up to 90 trillion.
`rest` holds the remainder beyond eight decimal places, or the entire price if it is too large to
represent in cents.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, rint, struct, when

AMOUNT_TYPE = "struct<cents: double, parts: double, rest: double>"

_AMOUNT_FIELDS = ("cents", "parts", "rest")
_PARTS_PER_CENT = 1e6
_PARTS_PER_UNIT = 100 * _PARTS_PER_CENT
_EXACT_AMOUNT_LIMIT = 1e13


def to_cents(value: Column | str) -> Column:
    """Convert a value to the nearest whole number of cents."""
    return rint(_to_column(value) * 100)


def from_cents(cents: Column | str) -> Column:
    return _to_column(cents) / 100


def line_amount(
    quantity: Column | str = "quantity", price: Column | str = "unit_price"
) -> Column:
    """Return `quantity` times `price` as an unrounded amount. The price must be non-negative."""
    units = _to_column(quantity)
    price = _to_column(price)
    cents = to_cents(price)
    parts = rint((price - from_cents(cents)) * _PARTS_PER_UNIT)
    # Decimals preserve the price as written. The slow casts run only for the rare prices with fractional cents.
    rounded_price = from_cents(cents).cast("decimal(16, 2)") + (
        parts / _PARTS_PER_UNIT
    ).cast("decimal(9, 8)")
    remainder = (price.cast("decimal(35, 22)") - rounded_price).cast("double")
    exceeds_limit = price >= _EXACT_AMOUNT_LIMIT
    skip_fractional_cents = exceeds_limit | (price == from_cents(cents))
    return _amount_struct(
        units * when(exceeds_limit, 0.0).otherwise(cents),
        units * when(skip_fractional_cents, 0.0).otherwise(parts),
        units
        * when(exceeds_limit, price)
        .when(skip_fractional_cents, 0.0)
        .otherwise(remainder),
    )


def total(amounts: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts without rounding, so the result can be aggregated again."""
    sums = [F.sum(_to_column(amounts)[field]) for field in _AMOUNT_FIELDS]
    return _amount_struct(
        *(sums if over is None else [field_sum.over(over) for field_sum in sums])
    )


def round_amount(amount: Column | str) -> Column:
    """Convert an amount struct to a number, rounded half-up to cents."""
    cents, parts, remainder = (_to_column(amount)[field] for field in _AMOUNT_FIELDS)
    # Round the summed remainder to 16 decimal places so floating-point error cannot change how ties round.
    total_parts = parts + rint(remainder * _PARTS_PER_UNIT**2) / _PARTS_PER_UNIT
    rounded = from_cents(cents + floor(total_parts / _PARTS_PER_CENT + 0.5))
    return when(F.abs(remainder) < _EXACT_AMOUNT_LIMIT, rounded).otherwise(
        from_cents(cents) + remainder
    )


def sum_and_round(amounts: Column | str) -> Column:
    """Sum amounts and round only the total. Return 0 if there are no amounts."""
    return coalesce(round_amount(total(amounts)), lit(0.0))


def _amount_struct(*values: Column) -> Column:
    return struct(*[value.alias(field) for field, value in zip(_AMOUNT_FIELDS, values)])


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
