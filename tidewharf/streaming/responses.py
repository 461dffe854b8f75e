"""Streaming jobs that monitor the CRM response log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewharf.functions.times import hour_start
from tidewharf.operators.joins import join_dimension
from tidewharf.plans.feed.responses import OK, THROTTLED, UNAUTHORIZED, has_status
from tidewharf.run import Run
from tidewharf.sources.table import Table
from tidewharf.streaming.batches import (
    start_micro_batch_query,
    build_state_partition_settings,
)
from tidewharf.streaming.keys import BatchKeys

HOURLY_STATE_PARTITIONS = 4
RESPONSE_TIMEOUT = timedelta(hours=24)


def response_health_table(run: Run) -> Table:
    schema = """
        hour_start timestamp_ntz, responses bigint, ok_count bigint, unauthorized_count bigint,
        throttled_count bigint, server_error_count bigint, exception_count bigint"""
    return run.table("response_health", schema)


def stream_response_health(
    run: Run, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain response counts per clock hour. The streaming state holds one row per hour."""
    status = F.col("response_status")
    hourly_df = log.groupBy(hour_start("row_cre_dt").alias("hour_start")).agg(
        F.count("*").alias("responses"),
        F.count_if(status.between(200, 299)).alias("ok_count"),
        F.count_if(has_status(UNAUTHORIZED)).alias("unauthorized_count"),
        F.count_if(has_status(THROTTLED)).alias("throttled_count"),
        F.count_if(status.between(500, 599)).alias("server_error_count"),
        F.count_if(status.isNull()).alias("exception_count"),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        response_health_table(run).replace(batch_df)

    settings = build_state_partition_settings(HOURLY_STATE_PARTITIONS)
    return start_micro_batch_query(
        run, "response_health", hourly_df, process_batch, "complete", interval, settings
    )


def update_answers(run: Run) -> DataFrame:
    """Return each update's first response timestamp and overdue flag, as of the latest batch."""
    results_df = _update_responses_table(run).read()
    earliest_df = results_df.groupBy("update_id", "queued_at").agg(
        F.min("answered_at").alias("answered_at")
    )
    return earliest_df.withColumn("overdue", F.col("answered_at").isNull())


def stream_answers(
    run: Run, queue: DataFrame, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track each queued update's first HTTP 200 within 24 hours; without one, it is overdue.

    Updates and responses can arrive in either order and arbitrarily late, so a stream-stream join
    could never evict its state. Instead, both are stored in a table sorted by `update_id`. Each
    batch looks up its own update IDs there and appends only the results that changed.
    """
    updates_df = queue.selectExpr("update_id", "row_cre_dt AS queued_at")
    responses_df = log.filter(
        has_status(OK) & F.col("update_id").isNotNull()
    ).selectExpr("update_id", "row_cre_dt AS answered_at")
    events_df = updates_df.unionByName(responses_df, allowMissingColumns=True)
    events_table = run.table("update_events")
    results_table = _update_responses_table(run)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        appended_df = events_table.append(
            batch_df.distinct().sortWithinPartitions("update_id"), label
        )
        [update_ids] = BatchKeys.of(appended_df, "update_id")
        history_df = update_ids.narrow(events_table.read())
        queued_df = history_df.drop("answered_at").dropna()
        answered_df = history_df.drop("queued_at").dropna()
        changed_df = join_first_responses(queued_df, answered_df).subtract(
            update_ids.narrow(results_table.read())
        )
        results_table.append(changed_df.sortWithinPartitions("update_id"), label)

    return start_micro_batch_query(
        run, "update_answers", events_df, process_batch, interval=interval
    )


def join_first_responses(updates_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Add `answered_at`: the timestamp of each update's first response within 24 hours, or null."""
    queued_at = F.col("queued_at")
    earliest_df = (
        join_dimension(responses_df, updates_df, "update_id", "inner")
        .filter(
            F.col("answered_at").between(queued_at, queued_at + F.lit(RESPONSE_TIMEOUT))
        )
        .groupBy("update_id")
        .agg(F.min("answered_at").alias("answered_at"))
    )
    return updates_df.join(earliest_df, "update_id", "left")


def _update_responses_table(run: Run) -> Table:
    schema = "update_id bigint, queued_at timestamp_ntz, answered_at timestamp_ntz"
    return run.table("update_answers", schema)
