"""Readers and writers for Parquet tables, CSV exports, the star schema store and SQL databases."""
