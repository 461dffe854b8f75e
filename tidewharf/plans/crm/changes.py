"""Detect matrix rows that differ from the CRM mirror.

Join keys may be duplicated on both sides, so the mirror is pre-aggregated to avoid a many-to-many
join explosion. Cost scales with input and output size, not with the product of duplicate counts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.groups import COPIES_PER_BLOCK, top_n_per_group, replicate_rows
from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.plans.crm.records import (
    IRRELEVANT,
    RELEVANT,
    to_comparison_array,
    to_comparison_string,
    cast_fields_to_string,
    mirror_rows,
)
from tidewharf.plans.entities import ACCOUNT, CONTACT
from tidewharf.sources.scratch import checkpoint, write_and_count, materialize

CONTACT_ORDER = ("contactid", "accountid", *CONTACT.fields)


def detect_account_changes(companies: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return one update, with its `reason`, per out-of-sync pair of company and mirror version.

    A relevant company is 'changed' if any field differs. An irrelevant one is 'deactivated' if it
    is still flagged as relevant in the CRM.
    """
    accounts = cast_fields_to_string(_filter_classified_companies(companies), ACCOUNT)
    versions = (
        mirror_rows(mirror, ACCOUNT)
        .groupBy(
            F.col("id").alias("accountid"),
            F.col("mkt_relevant").alias("crm_relevant"),
            to_comparison_array(ACCOUNT.fields).alias("crm_values"),
        )
        .agg(F.count("*").alias("copies"))
    )
    is_changed = to_comparison_array(ACCOUNT.fields) != F.col("crm_values")
    reason = F.when(
        F.col("mkt_relevant") == RELEVANT, F.when(is_changed, "changed")
    ).when(F.col("crm_relevant") == RELEVANT, "deactivated")
    joined = join_dimension(accounts, versions, "accountid", "inner").select(
        "accountid", reason.alias("reason"), *ACCOUNT.fields, "copies"
    )
    return replicate_rows(joined.filter(F.col("reason").isNotNull()), "copies")


def detect_contact_changes(
    contacts: DataFrame, companies: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return distinct updates for classified companies' contacts that differ from any version."""
    return diff_contacts(
        contacts,
        get_company_relevance_flags(companies),
        get_consistent_mirror_values(mirror),
    )


def diff_contacts(
    contacts: DataFrame, relevance_flags: DataFrame, mirror_values: DataFrame
) -> DataFrame:
    """Detect contact changes using precomputed lookups, for callers that reuse them.

    Takes the results of `get_company_relevance_flags` and `get_consistent_mirror_values`.
    """
    flagged_contacts = _flag_changed_contacts(contacts, relevance_flags, mirror_values)
    return flagged_contacts.filter("changed").select(*CONTACT.columns).distinct()


def get_company_relevance_flags(companies: DataFrame) -> DataFrame:
    """Return the distinct (`accountid`, `mkt_relevant`) pairs of classified companies."""
    return (
        _filter_classified_companies(companies)
        .select("accountid", "mkt_relevant")
        .distinct()
    )


def get_consistent_mirror_values(mirror: DataFrame) -> DataFrame:
    """Return `crm_values` for each mirrored `contactid`, or null if its versions conflict.

    With conflicting versions, any matrix row is guaranteed to differ from at least one of them.
    """
    min_version = F.min("version")
    max_version = F.max("version")
    return (
        mirror_rows(mirror, CONTACT)
        .select(
            F.col("id").alias("contactid"),
            to_comparison_array(CONTACT.fields).alias("version"),
        )
        .groupBy("contactid")
        .agg(F.when(min_version == max_version, min_version).alias("crm_values"))
    )


def get_changed_matches(
    contacts: DataFrame,
    companies: DataFrame,
    mirror: DataFrame,
    fields: Sequence[str] = CONTACT.fields,
) -> DataFrame:
    """Return one update per (contact row, company row, mirror version) where `fields` differ."""
    versions = (
        mirror_rows(mirror, CONTACT)
        .groupBy(
            F.col("id").alias("contactid"),
            to_comparison_string(fields).alias("crm_values"),
        )
        .agg(F.count("*").alias("mirror_rows"))
    )
    company_counts = (
        _filter_classified_companies(companies)
        .groupBy("accountid")
        .agg(F.count("*").alias("company_rows"))
    )
    changed_contacts = join_dimension(
        cast_fields_to_string(contacts, CONTACT), versions, "contactid", "inner"
    ).filter(to_comparison_string(fields) != F.col("crm_values"))
    matches = join_dimension(
        changed_contacts, company_counts, "accountid", "inner"
    ).selectExpr(*CONTACT.columns, "mirror_rows * company_rows AS copies")
    return _replicate_matches(materialize(matches))


def select_backfill_contacts(
    contacts: DataFrame,
    companies: DataFrame,
    mirror: DataFrame,
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Return distinct updates for contacts created in an inclusive range of months (YYYY-MM)."""
    first, last = (
        datetime.strptime(month, "%Y-%m") for month in (first_month, last_month)
    )
    if first > last:
        raise ValueError(
            f"the first month, {first_month}, lies after the last, {last_month}"
        )
    end_exclusive = datetime(last.year + last.month // 12, last.month % 12 + 1, 1)
    create_date = F.col("create_date")
    contacts_in_range = contacts.filter(
        (create_date >= timestamp_literal(first))
        & (create_date < timestamp_literal(end_exclusive))
    )
    return (
        _select_initial_load_contacts(contacts_in_range, companies, mirror)
        .select(*CONTACT.columns)
        .distinct()
    )


def select_trial_contacts(
    contacts: DataFrame, companies: DataFrame, mirror: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` distinct updates per relevance, with a deterministic `trial_nbr`."""
    updates = _select_initial_load_contacts(contacts, companies, mirror).select(
        "mkt_relevant", *CONTACT_ORDER
    )
    top_updates = top_n_per_group(
        updates.distinct(), ["mkt_relevant"], CONTACT_ORDER, limit, "trial_nbr"
    )
    return top_updates.select("mkt_relevant", "trial_nbr", *CONTACT_ORDER)


def select_sample_contacts(contacts: DataFrame, sample_size: int) -> DataFrame:
    """Return all matrix rows for the `sample_size` smallest contact ids, as updates."""
    ids = (
        contacts.select("contactid")
        .dropna()
        .distinct()
        .orderBy("contactid")
        .limit(sample_size)
    )
    sample = contacts.join(
        broadcast_if_small(ids, sample_size), "contactid", "left_semi"
    )
    return cast_fields_to_string(sample, CONTACT)


def _filter_classified_companies(companies: DataFrame) -> DataFrame:
    """Return companies that marketing flagged as relevant or irrelevant, keyed by `accountid`."""
    classified = companies.filter(F.col("mkt_relevant").isin(RELEVANT, IRRELEVANT))
    return classified.withColumnRenamed("company_id", "accountid")


def _replicate_matches(matches: DataFrame) -> DataFrame:
    """Replicate each materialized match `copies` times, repartitioning only where needed.

    Matches with multiple copies are repartitioned, as are all matches for a hot contact key. The
    latter may be identical rows, which can only be numbered in parallel if they span partitions.
    """
    hot_keys = (
        matches.groupBy("contactid").count().filter(F.col("count") > COPIES_PER_BLOCK)
    )
    flagged_matches = matches.join(
        broadcast_if_small(*write_and_count(checkpoint, hot_keys)), "contactid", "left"
    )
    skip_shuffle = (F.col("copies") == 1) & F.col("count").isNull()
    replicated = replicate_rows(
        flagged_matches.filter(~skip_shuffle).drop("count"), "copies"
    )
    return (
        flagged_matches.filter(skip_shuffle)
        .drop("count", "copies")
        .unionByName(replicated)
    )


def _select_initial_load_contacts(
    contacts: DataFrame, companies: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Select changed contacts for an initial load, plus unchanged ones of irrelevant companies."""
    flagged_contacts = _flag_changed_contacts(
        contacts,
        get_company_relevance_flags(companies),
        get_consistent_mirror_values(mirror),
    )
    return flagged_contacts.filter(
        F.col("changed") | (F.col("mkt_relevant") == IRRELEVANT)
    )


def _flag_changed_contacts(
    contacts: DataFrame, relevance_flags: DataFrame, mirror_values: DataFrame
) -> DataFrame:
    """Return mirrored contacts with a `changed` flag, one row per company `mkt_relevant` value."""
    is_changed = ~to_comparison_array(CONTACT.fields).eqNullSafe(F.col("crm_values"))
    joined = join_dimension(
        cast_fields_to_string(contacts, CONTACT), mirror_values, "contactid", "inner"
    )
    flagged_contacts = joined.select(*CONTACT.columns, is_changed.alias("changed"))
    return join_dimension(flagged_contacts, relevance_flags, "accountid", "inner")
