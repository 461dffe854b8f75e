"""Input readers, and writers for tables, journals and files on shared storage."""
