"""Split CSV lines with a variable number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillworks.functions.numbers import is_full_match

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving whitespace. Fully quoted fields are unquoted and may contain commas."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(
        is_full_match(field, _QUOTED_FIELD_PATTERN),
        replace(unquoted, lit('""'), lit('"')),
    ).otherwise(field)
