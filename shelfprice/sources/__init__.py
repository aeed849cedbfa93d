"""Readers for Parquet tables, standalone feed files and nested feed archives."""
