"""Find failed deliveries in the audit log and retry them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.dispatch import Sender
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.audit import audit_log, send_and_log
from tidewharf.plans.feed.queue import queue_table
from tidewharf.plans.feed.requests import build_record_requests
from tidewharf.plans.feed.responses import is_retryable
from tidewharf.plans.feed.settings import build_delivery
from tidewharf.run import Run
from tidewharf.sources.inputs import SCHEMAS
from tidewharf.sources.scratch import checkpoint
from tidewharf.sources.table import Table

MAX_ATTEMPTS = 3

_TABLES = {"requeue": "contact_retry_queue", "exhausted": "contact_exhausted_updates"}
_SCHEMA = f"""
    {SCHEMAS["update_queue"]}, tries int, last_status int, last_try_at timestamp_ntz,
    next_step string"""


def get_distinct_attempts(log_df: DataFrame) -> DataFrame:
    """Return each update's delivery attempts, deduplicating repeated log rows."""
    attempts_df = log_df.filter(F.col("update_id").isNotNull())
    return attempts_df.select("update_id", "row_cre_dt", "response_status").distinct()


def find_failed_updates(
    queue_df: DataFrame, log_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the queue rows whose latest attempt has a retryable status.

    `next_step` is 'exhausted' once `max_attempts` is reached, and 'requeue' otherwise.
    """
    latest_attempts_df = (
        get_distinct_attempts(log_df)
        .groupBy("update_id")
        .agg(
            F.count("*").cast("int").alias("tries"),
            F.max(F.struct("row_cre_dt", "response_status")).alias("last"),
        )
        .select(
            "update_id",
            "tries",
            F.col("last.response_status").alias("last_status"),
            F.col("last.row_cre_dt").alias("last_try_at"),
            F.when(F.col("tries") < max_attempts, "requeue")
            .otherwise("exhausted")
            .alias("next_step"),
        )
    )
    return queue_df.join(
        latest_attempts_df.filter(is_retryable(F.col("last_status"))), "update_id"
    )


def retry_table(run: Run, next_step: str) -> Table:
    return run.table(_TABLES[next_step], _SCHEMA)


def requeue_failed_updates(run: Run, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Append failed updates to the retry queue or dead-letter table and return the new rows.

    Idempotent per update and attempt count: a rerun adds nothing, but a new failure adds a row.
    """
    queue_df = queue_table(run, CONTACT).read()
    log_df = audit_log(run, CONTACT).read()
    failed_df = checkpoint(find_failed_updates(queue_df, log_df, max_attempts))

    def append_new_failures(next_step: str) -> DataFrame:
        table = retry_table(run, next_step)
        updates_df = failed_df.filter(F.col("next_step") == next_step)
        return table.append(
            updates_df.join(table.read(), ["update_id", "tries"], "left_anti")
        )

    return append_new_failures("requeue").unionByName(append_new_failures("exhausted"))


def send_retry_queue(
    run: Run, app: str, sender: Sender, max_parallel: int = 15
) -> DataFrame:
    """Send the updates that have not been attempted since they were requeued."""
    delivery = build_delivery(run, CONTACT, app, sender, max_parallel)
    log_df = audit_log(run, CONTACT).read()
    latest_attempts_df = log_df.groupBy("update_id").agg(
        F.max("row_cre_dt").alias("last_try_at")
    )
    pending_df = (
        retry_table(run, "requeue")
        .read()
        .join(latest_attempts_df, latest_attempts_df.columns, "left_semi")
    )
    return send_and_log(
        run,
        CONTACT,
        build_record_requests(pending_df, CONTACT),
        delivery,
        run.label("retries"),
    )
