"""Ad hoc entry points for the claim searches and summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.claims import enrich, search
from tidewharf.plans.claims.enrich import get_claim_sources
from tidewharf.run import QUERY_RUN_TIME, Run
from tidewharf.sources.inputs import Inputs

# Default criteria, used when neither an NPI nor a tax id is given.
DEFAULT_SEARCH = search.SearchCriteria(
    npi="9001234567", tax_id="070012119", since=date(2025, 3, 1)
)


def claim_finder(
    spark: SparkSession,
    data_dir: str,
    npi: str | None = None,
    tax_id: str | None = None,
    since: date = DEFAULT_SEARCH.since,
) -> DataFrame:
    """Return claims billed under an NPI or tax id since a date, one row per provider role."""
    return search.find_claims(
        Run.scratch(spark, data_dir),
        **_build_search_criteria(npi, tax_id, since)._asdict()
    )


def claim_finder_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that match a watchlist entry."""
    return search.find_watchlist_claims(Run.scratch(spark, data_dir))


def claim_finder_any_role(
    spark: SparkSession,
    data_dir: str,
    npi: str | None = None,
    tax_id: str | None = None,
    since: date = DEFAULT_SEARCH.since,
) -> DataFrame:
    """Return claims that match an NPI or tax id in any of the five provider roles."""
    sources = get_claim_sources(Inputs(spark, data_dir))
    criteria = _build_search_criteria(npi, tax_id, since)
    return search.search_claims_in_any_role(*sources, criteria, QUERY_RUN_TIME.date())


def claim_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims enriched with dates, payer and billing provider."""
    return enrich.enrich_claims(
        *get_claim_sources(Inputs(spark, data_dir)), QUERY_RUN_TIME.date()
    )


def claim_role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim activity by provider and role."""
    return enrich.aggregate_role_activity(
        *get_claim_sources(Inputs(spark, data_dir)), QUERY_RUN_TIME.date()
    )


def _build_search_criteria(
    npi: str | None, tax_id: str | None, since: date
) -> search.SearchCriteria:
    if npi is None and tax_id is None:
        return DEFAULT_SEARCH._replace(since=since)
    return search.SearchCriteria(npi, tax_id, since)
