"""Sync the curated company and contact matrices to the CRM."""
