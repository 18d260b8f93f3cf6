"""Incremental ingestion, cleaning and publishing of hourly weather observations on Spark."""

__version__ = "0.2.0"
