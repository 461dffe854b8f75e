"""Jobs that send the contact queue, as ledger-tracked incremental loads or as ad hoc sends.

Incremental loads accept `resume` to complete a load left open by an interrupted run.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.dispatch import DeliverySettings, Sender
from tidewharf.operators.numbering import batch_count
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.audit import get_or_create_send_state, audit_log, send_and_log
from tidewharf.plans.feed.feeds import BatchedFeed, ChunkFeed, RecordFeed
from tidewharf.plans.feed.ledger import Ledger, Load
from tidewharf.plans.feed.queue import queue_table
from tidewharf.plans.feed.requests import build_page_requests, build_record_requests
from tidewharf.plans.feed.settings import build_delivery
from tidewharf.run import Run
from tidewharf.sources.journal import Entry

log = logging.getLogger(__name__)


class PageSendResult(NamedTuple):
    pending_rows: int
    page_count: int
    logged: DataFrame


def send_contact_updates(
    run: Run,
    app: str,
    sender: Sender,
    max_parallel: int = 15,
    as_of: datetime | None = None,
    resume: bool = False,
) -> Load:
    """Send new contact queue rows to the application's URL, one request per row.

    If `as_of` is set, only rows committed before that time are included.
    """
    delivery = build_delivery(run, CONTACT, app, sender, max_parallel)
    return RecordFeed(run, CONTACT, delivery).send(resume, as_of)


def send_contact_batches(
    run: Run,
    sender: Sender,
    url: str | None = None,
    batch_size: int = 2000,
    max_parallel: int = 15,
    retry_pauses: Sequence[float] = (1, 3),
    batch_pause: float = 120,
    resume: bool = False,
) -> Load:
    """Send new rows in throttled batches, using `retry_pauses` as the retry backoff schedule."""
    delivery = DeliverySettings(
        sender, url, max_parallel, tuple(retry_pauses), batch_pause
    )
    return BatchedFeed(run, CONTACT, delivery, batch_size).send(resume)


def send_contact_chunks(
    run: Run,
    sender: Sender,
    url: str | None = None,
    chunk_size: int = 200,
    max_parallel: int = 15,
    resume: bool = False,
) -> Load:
    """Send new rows as JSON arrays of `chunk_size` records."""
    return ChunkFeed(
        run, CONTACT, DeliverySettings(sender, url, max_parallel), chunk_size
    ).send(resume)


def send_contact_pages(
    run: Run,
    sender: Sender,
    url: str | None = None,
    page_size: int = 50,
    page_nbr: int | None = None,
    max_parallel: int = 15,
    step_size: int = DeliverySettings.step_size,
) -> PageSendResult:
    """Send the rows after the watermark as one nested request per page and account.

    If `page_nbr` is set, only that page is sent. The watermark is not advanced, so page numbers
    remain stable. A restart resumes with the rows that were pending when the send first started.
    """
    label = run.label(f"pages-of-{page_size}-{'all' if page_nbr is None else page_nbr}")
    pending_df, _ = _get_initial_queue_snapshot(run, label, Ledger(run, CONTACT).mark())
    pages_df, pending_count = build_page_requests(pending_df, page_size)
    page_count = batch_count(pending_count, page_size)
    log.info("%d pending rows make %d pages", pending_count, page_count)
    if page_nbr is not None:
        pages_df = pages_df.filter(F.col("page_nbr") == page_nbr)
    delivery = DeliverySettings(sender, url, max_parallel, step_size=step_size)
    audit_df = send_and_log(run, CONTACT, pages_df, delivery, label, pending_count)
    return PageSendResult(pending_count, page_count, audit_df)


def resend_contact_queue(
    run: Run,
    sender: Sender,
    url: str | None = None,
    max_parallel: int = 10,
    step_size: int = DeliverySettings.step_size,
) -> DataFrame:
    """Resend the entire contact queue, each record as a single-element array, ignoring the ledger.

    A restart resumes with the rows that were in the queue when the send first started.
    """
    label = run.label("resend")
    delivery = DeliverySettings(sender, url, max_parallel, step_size=step_size)
    queue_df, row_count = _get_initial_queue_snapshot(run, label)
    requests_df = build_record_requests(queue_df, CONTACT, as_array=True)
    return send_and_log(run, CONTACT, requests_df, delivery, label, row_count)


def send_skipped_contacts(
    run: Run, app: str, sender: Sender, max_parallel: int = 15
) -> DataFrame:
    """Backfill late-arriving rows: those at or before the watermark but missing from the audit log.

    Use only for queues sent record by record, since other modes do not log every update ID.
    """
    delivery = build_delivery(run, CONTACT, app, sender, max_parallel)
    watermark = Ledger(run, CONTACT).mark()
    candidates_df = (
        queue_table(run, CONTACT)
        .read()
        .filter(F.col("row_cre_dt") <= timestamp_literal(watermark))
    )
    logged_ids_df = audit_log(run, CONTACT).read().select("update_id").distinct()
    requests_df = build_record_requests(
        candidates_df.join(logged_ids_df, "update_id", "left_anti"), CONTACT
    )
    return send_and_log(run, CONTACT, requests_df, delivery, run.label("skipped"))


def _get_initial_queue_snapshot(
    run: Run, send_id: str, watermark: datetime = datetime.min
) -> tuple[DataFrame, int]:
    """Return the queue rows after `watermark` as of the send's initial start, and their count."""
    queue_df = queue_table(run, CONTACT).read()

    def compute_bounds() -> Entry:
        bounds_df = queue_df.filter(
            F.col("row_cre_dt") > timestamp_literal(watermark)
        ).selectExpr(
            "max(update_id) AS last_id",
            "max(committed_at) AS last_commit",
            "count(*) AS row_count",
        )
        return bounds_df.first().asDict() | {"mark": watermark}

    bounds = get_or_create_send_state(run, CONTACT, f"{send_id}-rows", compute_bounds)
    snapshot_df = queue_df.filter(
        (F.col("row_cre_dt") > F.lit(bounds["mark"]).cast("timestamp_ntz"))
        & (F.col("committed_at") <= F.lit(bounds["last_commit"]).cast("timestamp_ntz"))
        & (F.col("update_id") <= F.lit(bounds["last_id"]))
    )
    return snapshot_df, bounds["row_count"]
