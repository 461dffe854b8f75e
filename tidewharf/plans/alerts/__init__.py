"""Fraud alerts: generation, storage by natural key, replication and snapshots."""
