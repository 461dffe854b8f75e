"""Streaming ingestion of scanner files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewharf.plans.scanner.loads import build_keyed_rows, keyed_table
from tidewharf.run import Run
from tidewharf.streaming.batches import start_micro_batch_query


def stream_scans(
    run: Run, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file's elements to its feed's keyed table, or quarantine the file."""
    process_batch = keyed_table(run).append
    return start_micro_batch_query(
        run, "scans", build_keyed_rows(files), process_batch, interval=interval
    )
