"""Ingestion, key extraction and reporting for vulnerability scanner exports."""
