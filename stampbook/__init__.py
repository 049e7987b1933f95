"""Loyalty-programme analytics on Spark: marts, data quality checks, incremental loads, streams and models."""

from stampbook.settings import Settings

__all__ = ["Settings"]
