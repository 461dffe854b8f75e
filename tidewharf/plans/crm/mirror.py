"""Track the current state of CRM contacts: apply acknowledged updates and resolve merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.text import null_if_empty
from tidewharf.operators.graphs import follow_pointers
from tidewharf.operators.groups import latest_per_key
from tidewharf.operators.joins import join_dimension
from tidewharf.plans.crm.records import mirror_rows, get_latest_mirror_records
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.audit import audit_log
from tidewharf.plans.feed.queue import queue_table
from tidewharf.plans.feed.responses import is_acknowledgement
from tidewharf.run import Run
from tidewharf.sources.table import Table


def get_acknowledged_updates(queue: DataFrame, audit_records: DataFrame) -> DataFrame:
    """Return the last acknowledged update per contact `id`; `systemmodstamp` is the ack time."""
    acknowledgements = (
        audit_records.filter(is_acknowledgement())
        .groupBy("update_id")
        .agg(F.max("row_cre_dt").alias("systemmodstamp"))
    )
    updates = (
        queue.filter(F.col("contactid").isNotNull())
        .selectExpr("contactid AS id", "update_id", *CONTACT.fields)
        .join(acknowledgements, "update_id")
    )
    return latest_per_key(updates, ["id"], ["systemmodstamp", "update_id"]).drop(
        "update_id"
    )


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `current`; both must be unique by id.

    Existing rows are left unchanged if they are deleted or at least as recent as the update.
    """
    row_action = F.expr("""
        CASE WHEN old.systemmodstamp IS NULL THEN 'inserted'
             WHEN NOT old.isdeleted AND old.systemmodstamp < new.systemmodstamp THEN 'updated'
             ELSE 'kept' END""")

    def build_merge_expr(name: str) -> str:
        return f"if(row_action = 'kept', old.{name}, new.{name}) AS {name}"

    return (
        current.alias("old")
        .join(updates.alias("new"), "id", "full")
        .withColumn("row_action", row_action)
        .selectExpr(
            "id",
            build_merge_expr("systemmodstamp"),
            "row_action",
            *(build_merge_expr(name) for name in CONTACT.fields),
            "coalesce(old.isdeleted, false) AS isdeleted",
        )
    )


def mirror_copy_table(run: Run) -> Table:
    """Return the table that stores a copy of the mirror's current contacts."""
    fields_ddl = ", ".join(f"{name} string" for name in CONTACT.fields)
    return run.table(
        "contact_mirror",
        f"id string, systemmodstamp timestamp_ntz, isdeleted boolean, {fields_ddl}",
    )


def apply_acknowledged_updates(run: Run) -> DataFrame:
    """Upsert acknowledged updates into the mirror copy and return its rows with `row_action`.

    Missing and stale contacts in the copy are first refreshed from the mirror.
    """
    copy_table = mirror_copy_table(run)
    stored_contacts = copy_table.read()
    mirror_contacts = mirror_rows(run.inputs["crm_mirror"], CONTACT).select(
        *stored_contacts.columns
    )
    versions = stored_contacts.withColumn("is_stored", F.lit(True)).unionByName(
        mirror_contacts.withColumn("is_stored", F.lit(False))
    )
    current = latest_per_key(versions, ["id"], ["systemmodstamp", "is_stored"])
    updates = get_acknowledged_updates(
        queue_table(run, CONTACT).read(), audit_log(run, CONTACT).read()
    )
    return copy_table.replace(merge_updates(current, updates))


def read_copy_as_mirror(run: Run) -> DataFrame:
    """Read the stored copy in the mirror's schema, for change detection."""
    return (
        mirror_copy_table(run)
        .read()
        .withColumnsRenamed({name: f"{name}__c" for name in CONTACT.fields})
        .withColumns(
            {"object_type": F.lit(CONTACT.name), "masterrecordid": F.lit(None)}
        )
    )


def resolve_merge_survivors(mirror: DataFrame) -> DataFrame:
    """Resolve each merged contact to its surviving record.

    The outcome is 'missing' if the merge chain ends in a dangling reference, or 'loop' for a cycle.
    """
    contacts = get_latest_mirror_records(mirror, CONTACT, ["masterrecordid"]).select(
        F.col("id").alias("node"), null_if_empty("masterrecordid").alias("target")
    )
    survivors = contacts.filter(F.col("target").isNull()).selectExpr(
        "node AS target", "node AS survivor_id"
    )
    chain_ends = follow_pointers(contacts.filter(F.col("target").isNotNull()))
    is_resolved = F.col("survivor_id").isNotNull()
    outcome = (
        F.when(is_resolved, "resolved")
        .when(F.col("hops").isNull(), "loop")
        .otherwise("missing")
    )
    return join_dimension(chain_ends, survivors, "target").select(
        F.col("node").alias("id"),
        outcome.alias("outcome"),
        "survivor_id",
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )


def resolve_update_redirects(queue: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return queued updates that target a merged contact, with the surviving record id, if any."""
    merged_contacts = resolve_merge_survivors(mirror).withColumnRenamed(
        "id", "contactid"
    )
    redirects = join_dimension(queue, merged_contacts, "contactid", "inner")
    return redirects.select("update_id", "contactid", "outcome", "survivor_id")
