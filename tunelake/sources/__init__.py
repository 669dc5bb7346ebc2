"""Readers for all input sources: Parquet tables, ZIP archives, CSV files and JSON recommendations."""
