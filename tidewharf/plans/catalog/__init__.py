"""Warehouse documentation: inventory, descriptions and comment statements."""
