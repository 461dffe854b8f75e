"""Ad hoc runs of the feed jobs and reports. Requests are sent to mock receivers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.operators.dispatch import UNLIMITED, DeliverySettings
from tidewharf.plans.drills import expecting
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed import (
    bulk,
    feeds,
    monitoring,
    receivers,
    responses,
    retries,
    sending,
)
from tidewharf.plans.feed.audit import audit_log, bootstrap_feed_history
from tidewharf.plans.feed.ledger import Ledger, LoadInProgress
from tidewharf.plans.feed.queue import (
    filter_committed_before,
    queue_table,
    bootstrap_contact_queue,
)
from tidewharf.run import Run
from tidewharf.sources.inputs import Inputs

MONTHLY_RUNS = (
    datetime(2025, 10, 1),
    datetime(2025, 11, 1),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
)


def contact_feed_delta(
    spark: SparkSession,
    data_dir: str,
    app: str = "MARKETING",
    first_run: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Run incremental loads as of `first_run` and with no cutoff, and return the audit log."""
    run = _create_run_with_queue(spark, data_dir)
    sending.send_contact_updates(
        run.at_time(first_run), app, receivers.check_contact, as_of=first_run
    )
    sending.send_contact_updates(run, app, receivers.check_contact)
    return _read_audit_rows(
        run, "update_id", "load_nbr", "request_json", "response_status"
    )


def contact_feed_catch_up(
    spark: SparkSession,
    data_dir: str,
    app: str = "MARKETING",
    load_time: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Backfill late-arriving rows missed by a load at `load_time` and return their audit rows."""
    run = _create_run_with_queue(spark, data_dir)
    sending.send_contact_updates(
        run.at_time(load_time), app, receivers.check_contact, as_of=load_time
    )
    audit_df = sending.send_skipped_contacts(run, app, receivers.check_contact)
    return audit_df.select("update_id", "request_json", "response_status")


def contact_feed_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate delivery with up to three attempts per update by replaying logged CRM statuses."""
    run = _create_run_with_queue(spark, data_dir)
    delivery = DeliverySettings(
        receivers.replay_statuses, retry_pauses=(0,) * (retries.MAX_ATTEMPTS - 1)
    )
    history_df = receivers.get_logged_statuses(
        run.inputs["response_log"], retries.MAX_ATTEMPTS
    )
    feeds.BatchedFeed(run, CONTACT, delivery, contexts=history_df).send()
    return _read_audit_rows(
        run, "update_id", "batch_nbr", "wave_nbr", "tries", "response_status"
    )


def contact_feed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log after a load in chunks of 200 and a second load with no new rows."""
    run = _create_run_with_queue(spark, data_dir)
    for _ in range(2):
        sending.send_contact_chunks(
            run, receivers.accept_everything, max_parallel=UNLIMITED
        )
    columns = ("record_count", "request_json", "response_status", "response_json")
    return _read_audit_rows(run, "load_nbr", "chunk_nbr", *columns)


def contact_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the queue in pages of 50 and return the nested requests, one per page and account."""
    run = _create_run_with_queue(spark, data_dir)
    result = sending.send_contact_pages(
        run, receivers.accept_everything, max_parallel=UNLIMITED
    )
    return result.logged.selectExpr(
        "page_nbr",
        "first_update_id",
        "accountid",
        "record_count AS contact_count",
        "request_json",
    )


def contact_feed_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend the entire queue and return the audit log."""
    audit_df = sending.resend_contact_queue(
        _create_run_with_queue(spark, data_dir), receivers.check_contact
    )
    return audit_df.select("update_id", "request_json", "response_status")


def contact_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two bulk exports, the second with no new rows, and read back the exported files."""
    run = _create_run_with_queue(spark, data_dir)
    for _ in range(2):
        bulk.export_contact_updates(run)
    return bulk.read_exported_contacts(run)


def bulk_result_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows built from bulk job result files."""
    run = Run.scratch(spark, data_dir)
    audit_df = bulk.log_bulk_results(run, run.inputs["landed_files"])
    return audit_df.drop("row_cre_dt", "row_cre_usr_id")


def feed_ledger_restart(
    spark: SparkSession, data_dir: str, stopped_load: int = 3
) -> DataFrame:
    """Return the ledger after four monthly loads, one of which is left open and then resumed."""
    run = _create_run_with_queue(spark, data_dir)
    delivery = DeliverySettings(receivers.check_contact, max_parallel=UNLIMITED)
    for load_nbr, load_time in enumerate(MONTHLY_RUNS, 1):
        feed = feeds.RecordFeed(run.at_time(load_time), CONTACT, delivery)
        if load_nbr == stopped_load:
            queue_df = filter_committed_before(
                queue_table(run, CONTACT).read(), load_time
            )
            load = feed.ledger.open(queue_df)
            feed.deliver(load, load.rows(queue_df))
            with expecting(LoadInProgress):
                feed.send(as_of=load_time)
            feed.send(resume=True)
        else:
            feed.send(as_of=load_time)
    sent_counts_df = (
        _read_audit_rows(run, "load_nbr")
        .groupBy("load_nbr")
        .agg(F.count("*").alias("sent_rows"))
    )
    ledger_df = Ledger(run, CONTACT).read()
    return (
        ledger_df.select("load_nbr", "delta_start", "delta_end", "load_status")
        .join(sent_counts_df, "load_nbr", "left")
        .fillna(0, ["sent_rows"])
    )


def unauthorized_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts from requests rejected with HTTP 401."""
    return responses.extract_unauthorized_contacts(
        Inputs(spark, data_dir)["response_log"]
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as delivered, rejected, retryable or failed."""
    return responses.classify_responses(Inputs(spark, data_dir)["response_log"])


def retry_requeue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that were requeued, or marked as exhausted after three attempts."""
    run = Run.scratch(spark, data_dir)
    bootstrap_feed_history(run)
    return retries.requeue_failed_updates(run).select(
        "update_id", "contactid", "tries", "last_status", "last_try_at", "next_step"
    )


def feed_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery state of every queued or logged update."""
    inputs = Inputs(spark, data_dir)
    return monitoring.reconcile_deliveries(
        inputs["update_queue"], inputs["response_log"]
    )


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving queue rows that a nightly watermark-based feed never sends."""
    return monitoring.find_late_arriving_rows(Inputs(spark, data_dir)["update_queue"])


def auth_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time windows in which the CRM rejected the feed's auth token."""
    return monitoring.detect_token_outages(Inputs(spark, data_dir)["response_log"])


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of the latency to an update's first HTTP 200 response."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_daily_latency_quantiles(
        inputs["update_queue"], inputs["response_log"]
    )


def _create_run_with_queue(spark: SparkSession, data_dir: str) -> Run:
    run = Run.scratch(spark, data_dir)
    bootstrap_contact_queue(run)
    return run


def _read_audit_rows(run: Run, *columns: str) -> DataFrame:
    return audit_log(run, CONTACT).read().select(*columns)
