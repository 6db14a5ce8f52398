"""Parse numbers from string columns.

Values are validated with a regex before casting. Spark's cast alone would accept 'NaN', '5d' or
hexadecimal, and it incurs the cost of an exception for every value it rejects.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    when,
)

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_MAX_DOUBLE = sys.float_info.max


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_decimal(text: Column, at_least: float = -_MAX_DOUBLE) -> Column:
    """Parse a finite double, allowing surrounding whitespace. Return null if invalid or below `at_least`."""
    number = text.try_cast("double")
    is_valid = is_full_match(text, rf"\s*+{DECIMAL_PATTERN}\s*+") & number.between(
        at_least, _MAX_DOUBLE
    )
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_valid, number + 0.0)


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing surrounding whitespace. Return null for anything else, including '3.0'."""
    return when(
        is_full_match(text, rf"\s*+{INTEGER_PATTERN}\s*+"), text.try_cast("int")
    )


def read_whole_number(text: Column) -> Column:
    """Parse a number whose value is a 32-bit integer, such as ' 2', '2.0' or '2e1'. Return null otherwise.

    The integer check inspects the digits, since a double would round 2.00000000000000000001 to 2.
    """
    digits = regexp_replace(text, r"[eE].*|\D", "")
    significant_length = length(rtrim(digits, lit("0")))
    scale = length(regexp_extract(text, r"\.(\d*)", 1)) - (
        length(digits) - significant_length
    )
    exponent = coalesce(
        regexp_substr(text, lit(r"(?<=[eE])[+-]?\d+")).cast("double"), lit(0)
    )
    is_whole = is_full_match(text, rf"\s*+{DECIMAL_PATTERN}\s*+") & (
        (significant_length == 0) | (scale <= exponent)
    )
    is_plain_integer = is_full_match(text, rf"\s*+{INTEGER_PATTERN}(?:\.0*+)?\s*+")
    return when(is_plain_integer | is_whole, text.try_cast("double").try_cast("int"))


def null_outside(number: Column, lower_bound: float, upper_bound: float) -> Column:
    return when(number.between(lower_bound, upper_bound), number)


def clip_lower(number: Column, lower_bound: float) -> Column:
    """Clip values to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return when(number < lower_bound, lower_bound).otherwise(number)
