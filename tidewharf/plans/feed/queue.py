"""Persistent queues of updates awaiting delivery."""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.surrogates import generate_ids_above
from tidewharf.plans.entities import CONTACT, Entity
from tidewharf.plans.feed.ledger import QUEUE_STATS_EXPRS, QueueStats, Ledger
from tidewharf.run import Run
from tidewharf.sources.table import Table

_TICK = timedelta(microseconds=1)


class Batch(NamedTuple):
    """A queued batch whose rows share a creation timestamp and have consecutive `update_ids`."""

    batch_id: int
    rows: DataFrame
    extent: QueueStats
    update_ids: range


def queue_table(run: Run, entity: Entity) -> Table:
    """Return an entity's queue table. Only some jobs populate `reason` and `batch_id`."""
    columns_ddl = ", ".join(f"{name} string" for name in entity.columns)
    return run.table(
        entity.table_name("queue"),
        f"""update_id bigint, {columns_ddl}, row_cre_dt timestamp_ntz, row_cre_usr_id string,
            committed_at timestamp_ntz, reason string, batch_id bigint""",
        id_column="update_id",
    )


def bootstrap_contact_queue(run: Run) -> None:
    """Initialize the contact queue from the update_queue input without copying the data."""
    queue_table(run, CONTACT).start_from(run.inputs.path("update_queue"))


def enqueue(run: Run, entity: Entity, updates_df: DataFrame, label: str) -> DataFrame:
    """Append `updates_df` with new IDs and return the queued rows. Idempotent per `label`."""
    queue = queue_table(run, entity)
    id_expr = generate_ids_above(queue.greatest_id())
    return queue.append(
        _add_queue_metadata(run, entity, updates_df, id_expr, F.lit(0)), label
    )


def enqueue_in_batches(
    run: Run,
    entity: Entity,
    updates_df: DataFrame,
    order_col: str,
    first_batch_id: int,
    label_prefix: str,
) -> Callable[[int], Batch]:
    """Stage updates by `batch_id` in a single job and return a function that enqueues one batch.

    Update IDs are derived from `order_col`, which must be positive and contiguous within a batch.
    Each batch is timestamped one microsecond after the previous one, so it falls after the
    watermark of that batch's load. Stats for all batches are collected up front, so enqueuing a
    new batch triggers no Spark job.
    """
    queue = queue_table(run, entity)
    batch_col = F.col("batch_id")
    id_expr = F.col(order_col) + max(queue.greatest_id() or 0, 0)
    staged_df = _add_queue_metadata(
        run, entity, updates_df, id_expr, batch_col - first_batch_id
    ).drop(order_col)
    append = queue.prepare_appends(
        staged_df, F.concat(F.lit(f"{label_prefix}-batch-"), batch_col)
    )
    batch_stats = _collect_batch_stats(staged_df)

    def enqueue_batch(batch_id: int) -> Batch:
        label = f"{label_prefix}-batch-{batch_id}"
        # A batch enqueued before a restart keeps its original IDs and timestamps.
        already_queued = queue.has(label)
        queued_df = append(label)
        stats, update_ids = (
            _collect_batch_stats(queued_df) if already_queued else batch_stats
        )[batch_id]
        return Batch(batch_id, queued_df, stats, update_ids)

    return enqueue_batch


def filter_committed_before(queue_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the queue rows committed before `cutoff`, or all rows if it is None."""
    return (
        queue_df.filter(F.col("committed_at") < timestamp_literal(cutoff))
        if cutoff
        else queue_df
    )


def _collect_batch_stats(df: DataFrame) -> dict[int, tuple[QueueStats, range]]:
    aggregates = map(F.expr, ("min(update_id)", "max(update_id)", *QUEUE_STATS_EXPRS))
    return {
        batch_id: (QueueStats(*stats), range(min_id, max_id + 1))
        for batch_id, min_id, max_id, *stats in df.groupBy("batch_id")
        .agg(*aggregates)
        .collect()
    }


def _add_queue_metadata(
    run: Run,
    entity: Entity,
    updates_df: DataFrame,
    id_expr: Column,
    offset_micros: Column,
) -> DataFrame:
    # A run can enqueue more rows after a load. Timestamp them past the watermark so none are skipped.
    base_time = max(run.at, Ledger(run, entity).covered_through() + _TICK)
    created_at = timestamp_literal(base_time) + F.lit(_TICK) * offset_micros
    with_ids_df = run.stamp(updates_df.select(id_expr.alias("update_id"), "*"))
    return with_ids_df.withColumns(
        {"row_cre_dt": created_at, "committed_at": created_at}
    )
