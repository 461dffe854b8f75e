"""Structured Streaming versions of the batch jobs.

No stream uses a watermark, because late rows must never be dropped. Writes are idempotent, so a
micro-batch that Spark replays after a restart takes effect only once.
"""
