"""Audit reports on the changes the sync makes and the records it silently skips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_counts
from tidewharf.functions.text import normalize_number
from tidewharf.operators.groups import replicate_rows
from tidewharf.operators.joins import join_dimension
from tidewharf.operators.runs import run_length_encode
from tidewharf.plans.crm.records import (
    IRRELEVANT,
    RELEVANT,
    to_comparison_array,
    cast_fields_to_string,
    mirror_rows,
    get_latest_mirror_records,
)
from tidewharf.plans.entities import ACCOUNT, CONTACT, ENTITIES, Entity
from tidewharf.plans.feed.requests import SEND_ORDER


def find_relevance_mismatches(companies: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return one row per company and mirror version whose relevance differs; null counts as '0'."""
    matrix = companies.selectExpr(
        "company_id AS accountid", "mkt_relevant AS matrix_relevant"
    )
    versions = (
        mirror_rows(mirror, ACCOUNT)
        .groupBy(
            F.col("id").alias("accountid"),
            F.col("mkt_relevant").alias("mirror_relevant"),
        )
        .agg(F.count("*").alias("copies"))
    )
    matrix_flag = F.coalesce("matrix_relevant", F.lit(IRRELEVANT))
    mirror_flag = F.coalesce("mirror_relevant", F.lit(IRRELEVANT))
    needed_change = F.when(
        (matrix_flag == IRRELEVANT) & (mirror_flag == RELEVANT), "deactivate"
    ).when((matrix_flag == RELEVANT) & (mirror_flag == IRRELEVANT), "activate")
    joined = join_dimension(matrix, versions, "accountid", "inner").withColumn(
        "needed_change", needed_change
    )
    return replicate_rows(joined.filter(F.col("needed_change").isNotNull()), "copies")


def find_field_differences(
    matrix: DataFrame, mirror: DataFrame, entity: Entity
) -> DataFrame:
    """Return distinct field-level diffs against the latest mirror version, with `change_kind`."""
    latest_records = get_latest_mirror_records(mirror, entity, entity.fields).select(
        F.col("id").alias(entity.key), F.struct(*entity.fields).alias("crm")
    )
    joined = join_dimension(
        cast_fields_to_string(matrix, entity), latest_records, entity.key, "inner"
    ).select(
        entity.key,
        F.lit(list(entity.fields)).alias("field_name"),
        to_comparison_array(entity.fields).alias("matrix_value"),
        to_comparison_array(f"crm.{name}" for name in entity.fields).alias(
            "mirror_value"
        ),
    )
    matrix_value = F.col("matrix_value")
    mirror_value = F.col("mirror_value")
    change_kind = (
        F.when(mirror_value == "", "filled")
        .when(matrix_value == "", "cleared")
        .when(
            normalize_number(matrix_value) == normalize_number(mirror_value),
            "number_format",
        )
        .otherwise("changed")
    )
    return (
        joined.filter(matrix_value != mirror_value)
        .select(
            entity.key,
            F.inline(F.arrays_zip("field_name", "matrix_value", "mirror_value")),
        )
        .filter(matrix_value != mirror_value)
        .distinct()
        .withColumn("change_kind", change_kind)
    )


def find_integrity_violations(
    companies: DataFrame, contacts: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return ids missing or duplicated in the matrix or mirror, and contacts with no company."""
    accounts = companies.filter(F.col("company_id").isNotNull())
    known_accounts = accounts.selectExpr(
        "company_id AS accountid", "true AS is_known"
    ).distinct()
    account_rows = accounts.select(
        F.lit(ACCOUNT.name).alias("object_type"), F.col("company_id").alias("id")
    )
    contacts_with_id = contacts.filter(F.col("contactid").isNotNull())
    contact_rows = join_dimension(contacts_with_id, known_accounts, "accountid").select(
        F.lit(CONTACT.name).alias("object_type"),
        F.col("contactid").alias("id"),
        F.col("is_known").isNull().cast("int").alias("orphan_rows"),
    )
    mirror_keys = mirror.filter(F.col("object_type").isin(*ENTITIES)).select(
        "object_type", "id"
    )
    count_columns = ("matrix_rows", "mirror_rows", "orphan_rows")
    return (
        account_rows.unionByName(contact_rows, allowMissingColumns=True)
        .withColumn("matrix_rows", F.lit(1))
        .unionByName(
            mirror_keys.withColumn("mirror_rows", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("object_type", "id")
        .agg(*(sum_counts(name).alias(name) for name in count_columns))
        .filter("matrix_rows != 1 OR mirror_rows != 1 OR orphan_rows > 0")
    )


def build_contact_history(queue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each contact from its queued updates."""
    state = to_comparison_array(("accountid", *CONTACT.fields))
    updates = queue.filter(F.col("contactid").isNotNull()).withColumn("state", state)
    return run_length_encode(updates, "contactid", SEND_ORDER, "state").selectExpr(
        "contactid",
        "CAST(run_nbr AS INT) AS version_nbr",
        "start.update_id",
        "start.row_cre_dt AS valid_from",
        "next_start.row_cre_dt AS valid_to",
        "row_count AS queued_rows",
    )
