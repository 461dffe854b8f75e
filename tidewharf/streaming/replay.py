"""Replay stored tables through a streaming query, with one restart partway through."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewharf.functions.times import timestamp_literal
from tidewharf.run import Run
from tidewharf.sources.inputs import BATCH_BYTES

# The arrival timestamp column for each input table.
ARRIVAL_TIME_COLUMNS = {
    "card_activity": "received_at",
    "contact_matrix": "create_date",
    "landed_files": "load_timestamp",
    "response_log": "row_cre_dt",
    "update_queue": "committed_at",
}


def replay(
    run: Run,
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[str],
    stop_at: datetime,
) -> None:
    """Stream the rows that arrived before `stop_at`, then restart with the remaining rows."""
    inputs = run.inputs
    for is_first_pass in (True, False):
        input_dfs = {}
        for name in tables:
            before_cutoff = (
                F.col(ARRIVAL_TIME_COLUMNS[name]) < timestamp_literal(stop_at)
            ).eqNullSafe(True)
            input_dfs[name] = inputs[name].filter(
                before_cutoff if is_first_pass else ~before_cutoff
            )
        deliver(run, start_query, input_dfs)


def deliver(
    run: Run,
    start_query: Callable[..., StreamingQuery],
    input_dfs: Mapping[str, DataFrame],
) -> None:
    """Append each input to its inbox folder and run `start_query(run, *streams)` to completion."""
    streams = []
    for name, df in input_dfs.items():
        inbox_path = (run.warehouse / "inbox" / name).path
        df.write.mode("append").parquet(inbox_path)
        reader = run.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        streams.append(reader.schema(df.schema).parquet(inbox_path))
    start_query(run, *streams).awaitTermination()
