"""Ingest delimited files and external databases into Parquet."""
