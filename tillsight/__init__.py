"""Payments analytics for a card acquirer, written as Spark jobs."""

__version__ = "0.1.0"
