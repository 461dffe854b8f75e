"""Claims: code lookups, search and summaries by provider role."""
