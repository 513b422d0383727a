"""Scans and sinks: CSV feeds, report files and the Parquet warehouse."""
