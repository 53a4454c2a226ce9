"""Readers for Parquet tables, CSV files and streams, and a generator of synthetic purchases."""
