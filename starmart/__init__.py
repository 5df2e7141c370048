"""Spark ETL, incremental loading and reporting for a star schema built from raw order records."""

__version__ = "0.1.0"
