"""Parse dates in multiple formats and bucket timestamps into periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    try_to_date,
    unix_micros,
    when,
)

from tillworks.functions.numbers import is_full_match

_YEAR_PATTERN = r"(?!0000)\d{4}"

# Regex for each supported date format.
DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "yyyy-M-d": rf"{_YEAR_PATTERN}-\d\d?-\d\d?",
    "yyyy/M/d": rf"{_YEAR_PATTERN}/\d\d?/\d\d?",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "M/d/yy": r"\d\d?/\d\d?/\d\d",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN}",
}


def matches_date_format(text: Column, fmt: str) -> Column:
    return is_full_match(text, DATE_FORMAT_PATTERNS[fmt])


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse `text` with the first format that matches exactly and yields a valid date, or return null.

    A regex check selects the format, which avoids attempting a parse with every format in the list.
    """
    return coalesce(
        *[
            when(matches_date_format(text, fmt), try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_number(instant: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods from the Unix epoch to `instant`, regardless of the session time zone."""
    epoch_micros = unix_micros(instant)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(instant: Column | str, duration: timedelta) -> Column:
    """Round `instant` down to a multiple of `duration` in UTC."""
    return timestamp_micros(period_number(instant, duration) * to_micros(duration))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))
