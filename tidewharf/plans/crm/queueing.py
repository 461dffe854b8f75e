"""Jobs that enqueue updates. Each returns the rows it queued.

Jobs are idempotent: a rerun with the same run time and parameters queues no duplicates.
"""

from pyspark.sql import DataFrame

from tidewharf.operators.joins import join_dimension
from tidewharf.plans.crm import changes
from tidewharf.plans.crm.mirror import read_copy_as_mirror
from tidewharf.plans.crm.records import cast_fields_to_string
from tidewharf.plans.entities import ACCOUNT, CONTACT
from tidewharf.plans.feed.audit import audit_log
from tidewharf.plans.feed.queue import enqueue
from tidewharf.plans.feed.responses import find_unresolved_unauthorized_contacts
from tidewharf.run import Run


def get_contact_sources(run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the contacts, companies and mirror used for contact change detection."""
    inputs = run.inputs
    return inputs["contact_matrix"], inputs["company_matrix"], inputs["crm_mirror"]


def queue_account_changes(run: Run) -> DataFrame:
    """Queue the accounts that differ from the CRM, and those that must be deactivated."""
    updates = changes.detect_account_changes(
        run.inputs["company_matrix"], run.inputs["crm_mirror"]
    )
    return enqueue(run, ACCOUNT, updates, run.label("changes"))


def queue_contact_changes(run: Run, against_copy: bool = False) -> DataFrame:
    """Queue the contacts that differ from the CRM.

    If `against_copy` is set, compare against the stored mirror copy instead of all mirror
    versions, so that changes the CRM has already acknowledged are not detected again.
    """
    contacts, companies, mirror = get_contact_sources(run)
    if against_copy:
        mirror = read_copy_as_mirror(run)
    updates = changes.detect_contact_changes(contacts, companies, mirror)
    return enqueue(run, CONTACT, updates, run.label("changes"))


def queue_contact_backfill(run: Run, first_month: str, last_month: str) -> DataFrame:
    """Queue the contacts created from `first_month` to `last_month`, both given as YYYY-MM."""
    updates = changes.select_backfill_contacts(
        *get_contact_sources(run), first_month, last_month
    )
    return enqueue(
        run, CONTACT, updates, run.label(f"backfill-{first_month}-{last_month}")
    )


def queue_contact_trial(run: Run, limit: int = 1000) -> DataFrame:
    """Queue a deterministic trial load of at most `limit` contacts per relevance flag."""
    updates = changes.select_trial_contacts(*get_contact_sources(run), limit)
    return enqueue(run, CONTACT, updates, run.label(f"trial-{limit}"))


def queue_contact_sample(run: Run, sample_size: int = 100) -> DataFrame:
    """Queue all matrix rows for a deterministic sample of contacts, changed or not."""
    updates = changes.select_sample_contacts(run.inputs["contact_matrix"], sample_size)
    return enqueue(run, CONTACT, updates, run.label(f"sample-{sample_size}"))


def queue_unauthorized_contacts(run: Run) -> DataFrame:
    """Queue the current matrix values of contacts rejected because of an expired token."""
    unauthorized = find_unresolved_unauthorized_contacts(audit_log(run, CONTACT).read())
    contacts = join_dimension(
        run.inputs["contact_matrix"], unauthorized, "contactid", "left_semi"
    )
    return enqueue(
        run,
        CONTACT,
        cast_fields_to_string(contacts, CONTACT).distinct(),
        run.label("refused"),
    )
