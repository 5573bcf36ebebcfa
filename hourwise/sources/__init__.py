"""Scans and sinks: Parquet tables, JSON, CSV, whole-text files and layer writes."""
