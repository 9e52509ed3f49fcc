"""Spark jobs for retail orders, mobile usage, currency ticks and shared-expense ledgers."""

__version__ = "0.1.0"
