"""Closing reports: daily summaries, CSV export, email recipients, and the freight cost job."""
