"""Clickstream analytics for a web shop, on Spark tables and streams."""

__version__ = "0.1.0"
