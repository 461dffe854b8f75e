"""Streaming jobs that enqueue and send contact changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewharf.operators.dispatch import DeliverySettings, Sender
from tidewharf.plans.crm.changes import (
    get_consistent_mirror_values,
    get_company_relevance_flags,
    diff_contacts,
)
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.audit import send_and_log
from tidewharf.plans.feed.queue import enqueue, queue_table
from tidewharf.plans.feed.requests import build_record_requests
from tidewharf.run import Run
from tidewharf.sources.scratch import materialize
from tidewharf.streaming.batches import start_micro_batch_query
from tidewharf.streaming.keys import BatchKeys


def stream_contact_changes(
    run: Run, contacts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Detect changes in incoming contact matrix rows and enqueue each distinct change once.

    Changes are deduplicated against the queue table, so the stream is stateless. The CRM mirror and
    company data are aggregated once at startup, and each batch looks up only its own IDs.
    """
    mirror_df = materialize(
        get_consistent_mirror_values(run.inputs["crm_mirror"]).sortWithinPartitions(
            "contactid"
        )
    )
    relevance_df = materialize(
        get_company_relevance_flags(run.inputs["company_matrix"]).sortWithinPartitions(
            "accountid"
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        contact_ids, account_ids = BatchKeys.of(batch_df, "contactid", "accountid")
        update_col = F.struct(*CONTACT.columns).alias("update")
        changed_df = diff_contacts(
            batch_df, account_ids.narrow(relevance_df), contact_ids.narrow(mirror_df)
        )
        queued_df = (
            contact_ids.narrow(queue_table(run, CONTACT).read())
            .select(update_col)
            .distinct()
        )
        new_df = (
            changed_df.select(update_col)
            .join(queued_df, "update", "left_anti")
            .select("update.*")
        )
        enqueue(run, CONTACT, new_df.sortWithinPartitions("contactid"), label)

    stream_df = contacts.select(*CONTACT.columns)
    return start_micro_batch_query(
        run, "contact_changes", stream_df, process_batch, interval=interval
    )


def stream_contact_feed(
    run: Run,
    queue: DataFrame,
    sender: Sender,
    url: str | None = None,
    max_parallel: int = 15,
    interval: str | None = None,
) -> StreamingQuery:
    """Send each new queue row and log the response. The checkpoint replaces the high-water mark.

    An interrupted batch is resent with the same request keys and logged only once.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        send_and_log(
            run, CONTACT, batch_df, DeliverySettings(sender, url, max_parallel), label
        )

    requests_df = build_record_requests(queue, CONTACT)
    return start_micro_batch_query(
        run, "contact_feed", requests_df, process_batch, interval=interval
    )
