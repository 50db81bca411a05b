"""Readers for input tables, folders, and HTML, CSV, JSON, Parquet and YAML content."""
