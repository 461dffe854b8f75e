"""Shared streaming helpers for checkpointing and labelling micro-batches."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewharf.run import Run
from tidewharf.session import session_settings


def build_state_partition_settings(num_partitions: int) -> dict[str, str]:
    """Return the Spark config for a stream's state partition count, fixed at its first start."""
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def start_micro_batch_query(
    run: Run,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, label)` per micro-batch, resuming from checkpoint `name`.

    With a trigger `interval` such as '1 minute', the query keeps running. Otherwise, it processes
    the available data and stops. For stateful streams, `process_batch` must evaluate the batch even
    if its label was already processed, or the state is not saved. `settings` apply only to this
    query.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{name}-batch-{batch_id}")

    with session_settings(run.spark, settings or {}):
        return (
            stream_df.writeStream.foreachBatch(process_with_label)
            .outputMode(output_mode)
            .option(
                "checkpointLocation", (run.warehouse / "stream_progress" / name).path
            )
            .trigger(**trigger)
            .start()
        )
