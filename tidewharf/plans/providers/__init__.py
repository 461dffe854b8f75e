"""Provider identifiers and link analysis for fraud investigation."""
