"""Search claims by NPI or tax id.

Each search first selects the matching providers. This set is usually small enough to broadcast,
so claims are filtered during the scan and only matching rows are shuffled.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.joins import broadcast_if_small, decode, join_dimension
from tidewharf.plans.claims.enrich import (
    get_claim_sources,
    filter_known_providers,
    unpivot_roles,
    tin,
    with_transaction_date,
)
from tidewharf.run import Run


class SearchCriteria(NamedTuple):
    """Claim search filters. A None id matches nothing; `tax_id` must be cleaned to nine digits."""

    npi: str | None
    tax_id: str | None
    since: date


def search_billed_claims(
    claims: DataFrame,
    providers: DataFrame,
    codes: DataFrame,
    criteria: SearchCriteria,
    load_date: date,
) -> DataFrame:
    """Return distinct claims billed under the given ids, one row per role with a known provider."""
    billing_providers = _matching(providers, criteria).select(
        F.col("provider_id").alias("billing_provider_id"),
        "tin",
        F.when(F.col("registry").isNotNull(), F.col("npi")).alias("npi"),
        "registry.entity_type_code",
        "registry.provider_name",
    )
    recent_claims = _filter_claims_since(claims, codes, criteria, load_date)
    matches = join_dimension(
        recent_claims,
        broadcast_if_small(billing_providers),
        "billing_provider_id",
        "inner",
    )
    matches = decode(
        matches, codes, "source_system", "source_system_id", source_system_name="name"
    )
    matches = decode(
        matches, codes, "date_source", "date_source_id", date_source="name"
    )
    matches = decode(matches, codes, "payer", "payer_key", finance_parent="name")
    roles = filter_known_providers(unpivot_roles(matches), providers)
    return (
        decode(roles, codes, "npi_role", "role_id", npi_role="name")
        .select(
            "source_system_name",
            "src_claim_id",
            "transaction_date",
            "date_source",
            "finance_parent",
            *billing_providers.columns[1:],
            "npi_role",
        )
        .distinct()
    )


def search_claims_in_any_role(
    claims: DataFrame,
    providers: DataFrame,
    codes: DataFrame,
    criteria: SearchCriteria,
    load_date: date,
) -> DataFrame:
    """Return the distinct claims and roles whose provider matches the given NPI or tax id."""
    matched_providers = broadcast_if_small(
        _matching(providers, criteria).select("provider_id", "npi", "tin")
    )
    roles = unpivot_roles(_filter_claims_since(claims, codes, criteria, load_date))
    return (
        join_dimension(roles, matched_providers, "provider_id", "inner")
        .select(
            "claim_id",
            "role_id",
            *matched_providers.columns,
            "billing_provider_id",
            "transaction_date",
        )
        .distinct()
    )


def match_watchlist_claims(
    claims: DataFrame, providers: DataFrame, codes: DataFrame, load_date: date
) -> DataFrame:
    """Return the distinct claims matching each watchlist entry, with the id type that matched."""
    watchlist = codes.filter(F.col("code_set") == "watch").selectExpr(
        "code AS watch_code",
        "date_value AS since",
        "stack(2, 'npi', watch.npi, 'tax_id', watch.tax_id) AS (kind, value)",
    )
    # Unpivot to one row per id type, so the NPI-or-tax-id condition becomes a single equi-join.
    identifiers = providers.select("provider_id", "npi", tin()).selectExpr(
        "provider_id AS billing_provider_id",
        "stack(2, 'npi', npi, 'tax_id', tin) AS (kind, value)",
    )
    matched_providers = (
        identifiers.join(watchlist, ["kind", "value"])
        .groupBy("watch_code", "since", "billing_provider_id")
        .agg(F.expr("if(count(*) > 1, 'both', min(kind)) AS matched_on"))
    )
    dated_claims = with_transaction_date(claims, codes, load_date)
    return (
        join_dimension(
            dated_claims,
            broadcast_if_small(matched_providers),
            "billing_provider_id",
            "inner",
        )
        .filter(F.col("transaction_date") >= F.col("since"))
        .select(
            "watch_code",
            "claim_id",
            "billing_provider_id",
            "transaction_date",
            "matched_on",
        )
        .distinct()
    )


def find_claims(
    run: Run, since: date, npi: str | None = None, tax_id: str | None = None
) -> DataFrame:
    """Overwrite the results table with the claims billed under an NPI or tax id since a date."""
    matches = search_billed_claims(
        *get_claim_sources(run.inputs),
        SearchCriteria(npi, tax_id, since),
        run.at.date(),
    )
    return run.table("claim_search_results").replace(matches)


def find_watchlist_claims(run: Run) -> DataFrame:
    """Overwrite the watchlist hits table with the claims that match a watchlist entry."""
    matches = match_watchlist_claims(*get_claim_sources(run.inputs), run.at.date())
    return run.table("claim_watchlist_hits").replace(matches)


def _matching(providers: DataFrame, criteria: SearchCriteria) -> DataFrame:
    npi, tax_id = (
        F.lit(value).cast("string") for value in (criteria.npi, criteria.tax_id)
    )
    return providers.select("*", tin()).filter(
        (F.col("npi") == npi) | (F.col("tin") == tax_id)
    )


def _filter_claims_since(
    claims: DataFrame, codes: DataFrame, criteria: SearchCriteria, load_date: date
) -> DataFrame:
    dated_claims = with_transaction_date(claims, codes, load_date)
    return dated_claims.filter(F.col("transaction_date") >= criteria.since)
