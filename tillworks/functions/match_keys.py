"""Normalized match keys for comparing spelling variants of names, labels and contact details."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    right,
    translate,
    when,
)

# Maps accented Latin letters to their base letters. Letters with a stroke have no Unicode decomposition.
_ACCENT_FOLDING_MAP = {
    **{
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xE0, 0x180))
        if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
    },
    "ø": "o",
    "đ": "d",
    "ł": "l",
}

# Matches a free-text note appended to a value, as in "Oslo - ring twice".
_TRAILING_NOTE_PATTERN = r"\s-\s.*"
_GENERATION_SUFFIX_PATTERN = r"(?i:\b[js]r\b)"


def strip_accents(text: Column) -> Column:
    """Lowercase the text and remove accents."""
    return translate(
        lower(text), "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )


def strip_notes(text: Column) -> Column:
    """Remove trailing notes and quoted nicknames. A match on the result is weaker than one on the full text."""
    return regexp_replace(text, rf'{_TRAILING_NOTE_PATTERN}|"[^"]*"', "")


def label_key(label: Column) -> Column:
    """Build a singularized match key from the label's letters and digits."""
    alphanumeric = regexp_replace(strip_accents(label), r"[^\p{L}\p{M}\p{N}]", "")
    return regexp_replace(
        regexp_replace(alphanumeric, r"(?<=...)ies$", "y"), r"(?<=...)s$", ""
    )


def person_name_key(name: Column) -> Column:
    """Build a match key from the name's letters, or return null if it has none."""
    return nullif(regexp_replace(strip_accents(name), r"[^\p{L}\p{M}]", ""), lit(""))


def short_name_key(name: Column) -> Column:
    """Build a name key that ignores notes, 'Jr.' or 'Sr.' and the second part of a hyphenated name."""
    return person_name_key(
        regexp_replace(
            strip_notes(name),
            rf"{_GENERATION_SUFFIX_PATTERN}|(?<=\p{{L}})-\p{{L}}+",
            "",
        )
    )


def extract_generation_suffix(name: Column) -> Column:
    """Return 'jr' or 'sr' if the name has that suffix, otherwise null."""
    return lower(regexp_substr(strip_notes(name), lit(_GENERATION_SUFFIX_PATTERN)))


def email_key(clean_email: Column) -> Column:
    """Return the email address, or null for a placeholder without '@'."""
    return when(clean_email.contains("@"), clean_email)


def phone_key(phone: Column) -> Column:
    """Return the last ten digits, or null if there are fewer than ten or they are all the same."""
    digits = right(regexp_replace(phone, "[^0-9]", ""), lit(10))
    return when(digits.rlike(r"\A(\d)(?!\1{9})\d{9}\z"), digits)
