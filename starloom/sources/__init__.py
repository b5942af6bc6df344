"""Readers: raw Parquet tables, CSV files and delivered feed lines."""
