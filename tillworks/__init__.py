"""Tillworks turns a shop's messy CSV feeds into clean tables, sales summaries and reports on Spark."""

__version__ = "0.1.0"
