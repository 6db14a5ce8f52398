"""Business reports built on the silver tables. All order statuses are included unless stated otherwise."""

from datetime import date

# Snapshot date of the full feeds, and the default as-of date for historical reports.
AS_OF = date(2025, 12, 31)
