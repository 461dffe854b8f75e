"""Stage contact updates in numbered batches and enqueue them, tracking status with a process flag."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.dispatch import DeliverySettings, Sender, pause
from tidewharf.operators.numbering import batch_count, batch_number, add_row_numbers
from tidewharf.plans.crm.changes import CONTACT_ORDER, get_changed_matches
from tidewharf.plans.crm.queueing import get_contact_sources
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.feeds import RecordFeed
from tidewharf.plans.feed.progress import Progress
from tidewharf.plans.feed.queue import Batch, enqueue_in_batches
from tidewharf.run import Run
from tidewharf.sources.journal import Entry

log = logging.getLogger(__name__)

NEW, PROCESSING, COMPLETE, ERROR = "N", "P", "C", "E"
BATCH_SIZE = 5000
# Delay between batches, and between parts of a batch, to throttle traffic to the CRM.
COOLDOWN_SECONDS = 120


class BatchFailedError(JobError):
    """Raised when a batch cannot be enqueued or delivered. The batch is flagged E."""

    def __init__(self, batch_id: int, reason: str):
        super().__init__(f"batch {batch_id} failed: {reason}")
        self.batch_id = batch_id


class ContactStage:
    """Contact staging table with process flags: N (new), P (processing), C (complete), E (error).

    Batches complete in order, so a single journal entry tracks the flags of all batches and
    updating a flag does not rewrite any rows.
    """

    def __init__(self, run: Run):
        columns_ddl = ", ".join(f"{name} string" for name in CONTACT.columns)
        self._run = run
        self._table = run.table(
            "contact_stage", f"stg_id bigint, batch_id bigint, {columns_ddl}"
        )
        self._flags = run.journal("contact_stage_flags")

    def reload(self, updates: DataFrame, batch_size: int) -> int:
        """Overwrite the staging table with `updates`, all flagged N, and return the batch count."""
        numbered, row_count = add_row_numbers(updates, CONTACT_ORDER, "stg_id")
        self._table.replace(
            numbered.withColumn("batch_id", batch_number(F.col("stg_id"), batch_size))
        )
        num_batches = batch_count(row_count, batch_size)
        self._flags.add(self._all_new(num_batches), after=self._flags.latest())
        return num_batches

    def read(self) -> DataFrame:
        """Return the staged rows with their current process flags."""
        progress = self._progress()
        batch_id = F.col("batch_id")
        process_flag = (
            F.when(batch_id <= progress["complete_through"], COMPLETE)
            .when(batch_id == progress["complete_through"] + 1, progress["next_flag"])
            .otherwise(NEW)
        )
        return self._table.read().select(
            "stg_id", "batch_id", process_flag.alias("process_flag"), *CONTACT.columns
        )

    def move_batches(
        self, deliver_batch: Callable[[Batch], object], batch_pause: float = 0
    ) -> None:
        """Enqueue and deliver incomplete batches sequentially, stopping at the first error.

        A single Spark job writes the queue rows for all batches, but each batch is only committed
        to the queue when it is processed. A restart resumes from the interrupted batch without
        enqueuing it twice.
        """
        progress, enqueue_batch = self._progress(), None
        first_batch_id = progress["complete_through"] + 1
        for batch_id in range(first_batch_id, progress["batch_count"] + 1):
            if batch_id > first_batch_id:
                pause(batch_pause)
            progress = self._record(progress, next_flag=PROCESSING, error=None)
            try:
                enqueue_batch = enqueue_batch or self._prepare_queueing(first_batch_id)
                deliver_batch(enqueue_batch(batch_id))
            except Exception as error:
                self._record(progress, next_flag=ERROR, error=str(error))
                raise BatchFailedError(batch_id, str(error)) from error
            progress = self._record(progress, complete_through=batch_id, next_flag=NEW)
            log.info("batch %d of %d is complete", batch_id, progress["batch_count"])

    def _prepare_queueing(self, first_batch_id: int) -> Callable[[int], Batch]:
        pending_rows = self._table.read().filter(F.col("batch_id") >= first_batch_id)
        name = f"stage-{self._table.generation}"
        return enqueue_in_batches(
            self._run, CONTACT, pending_rows, "stg_id", first_batch_id, name
        )

    def _progress(self) -> Entry:
        """Return the current flags. If a reload stopped before resetting them, all are new."""
        entry = self._flags.latest()
        if entry and entry["generation"] == self._table.generation:
            return entry
        num_batches = self._table.read().agg(F.max("batch_id")).first()[0] or 0
        return self._all_new(num_batches) | {
            "entry_nbr": entry["entry_nbr"] if entry else 0
        }

    def _all_new(self, num_batches: int) -> Entry:
        return {
            "generation": self._table.generation,
            "batch_count": num_batches,
            "complete_through": 0,
            "next_flag": NEW,
            "error": None,
        }

    def _record(self, progress: Entry, **changes) -> Entry:
        return self._flags.add(progress | changes, after=progress)


def stage_contact_changes(
    run: Run, batch_size: int = BATCH_SIZE, fields: Sequence[str] = CONTACT.fields
) -> int:
    """Reload the staging table with contacts whose `fields` changed and return the batch count."""
    return ContactStage(run).reload(
        get_changed_matches(*get_contact_sources(run), fields), batch_size
    )


def send_staged_contacts(
    run: Run,
    sender: Sender,
    url: str | None = None,
    max_parallel: int = 15,
    part_size: int = 2000,
    part_pause: float = COOLDOWN_SECONDS,
    batch_pause: float = COOLDOWN_SECONDS,
    on_progress: Callable[[Progress], object] | None = None,
) -> None:
    """Enqueue the incomplete staged batches and send each as a separate load, split into parts.

    Each load is closed before the next batch is enqueued, regardless of the responses. A restart
    resumes an open load after its last recorded part; use `get_open_load_progress` to check
    whether a restart is needed.
    """
    delivery = DeliverySettings(
        sender, url, max_parallel, batch_pause=part_pause, step_size=part_size
    )
    feed, is_caught_up = (
        RecordFeed(run, CONTACT, delivery, on_progress=on_progress),
        False,
    )

    def deliver_batch(batch: Batch) -> None:
        nonlocal is_caught_up
        if is_caught_up:
            feed.send_newest(batch)
            return
        covered_through = timestamp_literal(feed.ledger.covered_through())
        if not batch.rows.filter(F.col("row_cre_dt") > covered_through).isEmpty():
            feed.send()
            is_caught_up = True
        elif feed.ledger.open_load():
            feed.send(resume=True)

    ContactStage(run).move_batches(deliver_batch, batch_pause)
