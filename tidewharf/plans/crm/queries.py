"""Ad hoc entry points for the CRM sync jobs and reports. Requests are sent to stub receivers."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.operators.dispatch import UNLIMITED
from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.plans.crm import audits, job_functions, mirror, queueing, staging, sync
from tidewharf.plans.crm.changes import CONTACT_ORDER
from tidewharf.plans.drills import PlannedStop, expecting
from tidewharf.plans.entities import ACCOUNT, CONTACT, Entity
from tidewharf.plans.feed import receivers
from tidewharf.plans.feed.audit import audit_log, bootstrap_feed_history
from tidewharf.plans.feed.feeds import LoadFailedError
from tidewharf.plans.feed.ledger import Ledger, LoadInProgress
from tidewharf.plans.feed.progress import Progress, ProgressLog, get_open_load_progress
from tidewharf.plans.feed.queue import queue_table, bootstrap_contact_queue
from tidewharf.plans.feed.responses import is_acknowledgement
from tidewharf.run import Run
from tidewharf.sources.inputs import Inputs

log = logging.getLogger(__name__)

SYNC_APP = "MARKETING"
SYNC_USER = "MARKETING_DEVELOPER"

_send_stage_unthrottled = partial(
    staging.send_staged_contacts,
    sender=receivers.check_contact,
    max_parallel=UNLIMITED,
    part_pause=0,
    batch_pause=0,
)


def account_change_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and return updates for changed and deactivated accounts."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    return queueing.queue_account_changes(run).drop("committed_at")


def contact_change_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append updates for changed contacts to the existing queue and return the new rows."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    bootstrap_contact_queue(run)
    return queueing.queue_contact_changes(run).drop("committed_at")


def contact_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2006-01",
    last_month: str = "2010-12",
) -> DataFrame:
    """Queue and return a backfill of the contacts created in a range of months."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    queued = queueing.queue_contact_backfill(run, first_month, last_month)
    return queued.select("update_id", *CONTACT.columns)


def contact_trial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and return a trial load of at most 1,000 contacts per relevance flag."""
    queued = queueing.queue_contact_trial(Run.scratch(spark, data_dir, SYNC_USER))
    return queued.select("mkt_relevant", "trial_nbr", *CONTACT_ORDER)


def contact_seed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and return a test queue with all matrix rows for 100 sampled contacts."""
    queued = queueing.queue_contact_sample(Run.scratch(spark, data_dir, SYNC_USER))
    return queued.select("update_id", *CONTACT.columns)


def unauthorized_requeue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue and return contacts that were rejected with HTTP 401 and not acknowledged since."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    bootstrap_feed_history(run)
    return queueing.queue_unauthorized_contacts(run).select(*CONTACT.columns)


def account_relevance_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that should be activated or deactivated in the CRM."""
    inputs = Inputs(spark, data_dir)
    return audits.find_relevance_mismatches(
        inputs["company_matrix"], inputs["crm_mirror"]
    )


def contact_stage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, queue and send contact changes in batches of 5,000, then return the staging table."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    staging.stage_contact_changes(run)
    _send_stage_unthrottled(run, part_size=staging.BATCH_SIZE)
    return staging.ContactStage(run).read()


def staged_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a staged load after its first part, resume it and return the progress log."""
    run = Run.scratch(spark, data_dir, SYNC_USER)

    def inject_failure(progress: Progress) -> None:
        raise PlannedStop(f"stopped after part {progress.part_nbr} for a restart drill")

    if staging.stage_contact_changes(run):
        with expecting(staging.BatchFailedError):
            _send_stage_unthrottled(run, on_progress=inject_failure)
        get_open_load_progress(run, CONTACT)
        _send_stage_unthrottled(run)
    return ProgressLog(run, CONTACT).read()


def email_stage_restart(
    spark: SparkSession, data_dir: str, batch_size: int = 2500
) -> DataFrame:
    """Fail the middle batch of email changes; report each batch's flag before and after restart."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    middle_batch_id = (
        staging.stage_contact_changes(run, batch_size, ["mkt_email"]) + 1
    ) // 2

    def fail_middle_batch(batch: staging.Batch) -> None:
        if batch.batch_id == middle_batch_id:
            raise PlannedStop("stopped for a restart drill")

    if middle_batch_id:
        with expecting(staging.BatchFailedError):
            staging.ContactStage(run).move_batches(fail_middle_batch)
    stage_after_failure = staging.ContactStage(run).read()
    staging.ContactStage(run).move_batches(lambda batch: None)
    stage_after_restart = staging.ContactStage(run).read()

    batches = stage_after_failure.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.min("contactid").alias("first_contactid"),
        F.max("contactid").alias("last_contactid"),
        F.max("process_flag").alias("flag_after_stop"),
    )
    final_flags = stage_after_restart.selectExpr(
        "batch_id", "process_flag AS final_flag"
    ).distinct()
    queue = queue_table(run, CONTACT).read()
    queued_counts = queue.groupBy("batch_id").agg(F.count("*").alias("queued_rows"))
    return batches.join(final_flags, "batch_id").join(queued_counts, "batch_id", "left")


def contact_sync_run(
    spark: SparkSession, data_dir: str, app: str = SYNC_APP
) -> DataFrame:
    """Run the contact sync end to end from an empty queue and return the audit log."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    sync.sync_contacts(run, app, receivers.check_contact, max_parallel=UNLIMITED)
    return _read_audit_with_status(run, CONTACT).select(
        "load_nbr",
        "update_id",
        "contactid",
        "request_json",
        "response_status",
        "load_status",
    )


def account_sync_strict(
    spark: SparkSession, data_dir: str, app: str = SYNC_APP
) -> DataFrame:
    """Attempt the strict account sync twice and return the audit log."""
    run = Run.scratch(spark, data_dir, SYNC_USER)
    for _ in range(2):
        try:
            sync.sync_accounts(
                run, app, receivers.check_account, max_parallel=UNLIMITED
            )
        except (LoadFailedError, LoadInProgress) as error:
            log.warning("the account sync failed: %s", error)
    failed = (~is_acknowledgement()).alias("failed")
    return _read_audit_with_status(run, ACCOUNT).select(
        "load_nbr",
        "accountid",
        "request_json",
        "response_status",
        failed,
        "load_status",
    )


def contact_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between the contact matrix and the CRM."""
    inputs = Inputs(spark, data_dir)
    return audits.find_field_differences(
        inputs["contact_matrix"], inputs["crm_mirror"], CONTACT
    )


def account_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between the company matrix and the CRM."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs["company_matrix"].withColumnRenamed("company_id", ACCOUNT.key)
    return audits.find_field_differences(accounts, inputs["crm_mirror"], ACCOUNT)


def crm_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts and contacts that the sync drops or duplicates."""
    inputs = Inputs(spark, data_dir)
    return audits.find_integrity_violations(
        inputs["company_matrix"], inputs["contact_matrix"], inputs["crm_mirror"]
    )


def contact_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's version history from the update queue."""
    return audits.build_contact_history(Inputs(spark, data_dir)["update_queue"])


def mirror_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirror's current contacts after upserting the acknowledged updates."""
    run = Run.scratch(spark, data_dir)
    bootstrap_feed_history(run)
    return mirror.apply_acknowledged_updates(run).drop("isdeleted")


def contact_merge_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surviving record for each merged contact."""
    return mirror.resolve_merge_survivors(Inputs(spark, data_dir)["crm_mirror"])


def contact_update_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued updates that target a merged contact, with the record to redirect them to."""
    inputs = Inputs(spark, data_dir)
    return mirror.resolve_update_redirects(inputs["update_queue"], inputs["crm_mirror"])


def contact_job_function_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a job function for every contact with a title."""
    return job_functions.predict_job_functions(
        Inputs(spark, data_dir)["contact_matrix"]
    ).rows


def _read_audit_with_status(run: Run, entity: Entity) -> DataFrame:
    ledger = Ledger(run, entity)
    load_count = latest_load.load_nbr if (latest_load := ledger.latest()) else 0
    statuses = broadcast_if_small(
        ledger.read().select("load_nbr", "load_status"), load_count
    )
    return join_dimension(audit_log(run, entity).read(), statuses, "load_nbr", "inner")
