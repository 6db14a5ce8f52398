"""Standardize names and labels. Trimming removes spaces only, and all matching is case-insensitive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    initcap,
    lit,
    lower,
    nullif,
    trim,
    when,
)


def lower_case(text: Column) -> Column:
    return lower(trim(text))


def title_case(text: Column) -> Column:
    """Trim and capitalize each space-separated word: 'USB-C cable' becomes 'Usb-c Cable'."""
    return initcap(lower_case(text))


def null_if_placeholder(text: Column, placeholder: str) -> Column:
    """Replace a placeholder such as 'n/a' with null."""
    return when(lower(text) != placeholder, text)


def label_by_alias(text: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Return the label whose lowercase aliases include the trimmed text, or null if none match."""
    normalized = lower_case(text)
    return first_matching_label(
        {label: normalized.isin(*names) for label, names in aliases.items()}
    )


def label_by_keyword(text: Column, keywords: Mapping[str, str]) -> Column:
    """Return the label of the first lowercase keyword that the text contains, or null if none match."""
    normalized = lower(text)
    return coalesce(
        *[
            when(normalized.contains(keyword), label)
            for keyword, label in keywords.items()
        ]
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `default` if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(default),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, or null if none match."""
    labels = concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
    return nullif(labels, lit(""))
