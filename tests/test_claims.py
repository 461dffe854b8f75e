"""Tests for claim searches and provider reports. All provider identifiers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import values
from tidewharf.plans.claims import queries, search
from tidewharf.plans.providers.queries import provider_enrollment, provider_rings

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture
def run(sandbox):
    def make_claim(claim_id, billing_provider_id, **columns):
        ids = {"claim_id": claim_id, "src_claim_id": f"s{claim_id}"}
        return {
            **ids,
            "billing_provider_id": billing_provider_id,
            "billed_amount": Decimal(10),
            **columns,
        }

    def make_watchlist_entry(code, npi, tax_id):
        return {
            "code_set": "watch",
            "code": code,
            "date_value": NEW_YEAR,
            "watch": (npi, tax_id),
        }

    return sandbox.fill(
        providers=[
            {"provider_id": 1, "npi": "111", "tax_id": "4-2"},
            {"provider_id": 2, "tax_id": "42", "registry": {}},
            {"provider_id": 3},
        ],
        claims=[
            make_claim(1, 1, referring_provider_id=3, attending_provider_id=99),
            make_claim(1, 1, referring_provider_id=3, attending_provider_id=99),
            make_claim(1, 2, referring_provider_id=3),
            make_claim(
                2, 2, received_date_key=-1, service_date_key=1, referring_provider_id=3
            ),
            make_claim(3, 3),
            make_claim(None, 1),
        ],
        ref_codes=[
            {"code_set": "date", "code": 1, "date_value": date(2024, 12, 31)},
            {"code_set": "npi_role", "code": 5, "name": "Referring"},
            make_watchlist_entry(1, "111", "000000042"),
            make_watchlist_entry(2, None, None),
            make_watchlist_entry(3, "000000042", "111"),
        ],
    )


def test_npi_and_tax_id_are_optional_and_each_search_overwrites_results(run):
    npi_matches_df = search.find_claims(run, NEW_YEAR, npi="111")
    assert values(npi_matches_df, "src_claim_id", "npi", "npi_role") == [
        ("s1", None, None),
        ("s1", None, "Referring"),
    ]
    tax_id_matches_df = search.find_claims(run, date(2024, 12, 31), tax_id="000000042")
    assert set(values(tax_id_matches_df, "src_claim_id")) == {"s1", "s2"}
    search.find_claims(run, NEW_YEAR)
    assert values(run.table("claim_search_results").read()) == []


def test_watchlist_matches_only_identifiers_of_same_type(run):
    matches_df = search.find_watchlist_claims(run).drop("transaction_date")
    assert values(matches_df) == [(1, 1, 1, "both"), (1, 1, 2, "tax_id")]


def test_claim_with_multiple_rows_counts_once_per_role(spark, run):
    activity_df = queries.claim_role_activity(spark, run.data_dir).drop(
        "first_date", "last_date"
    )
    assert values(activity_df) == [
        (1, 1, 1, 1, 10),
        (2, 1, 2, 1, 20),
        (3, 1, 1, 1, 10),
        (3, 5, 2, 2, 30),
    ]


def test_role_activity_distinct_counts_avoid_expand_operator(spark, event_log, run):
    with event_log.plans(spark) as plans:
        queries.claim_role_activity(spark, run.data_dir).collect()
    assert plans and not any("Expand" in plan for plan in plans)


def test_role_activity_handles_nulls_and_duplicate_ids(spark, sandbox, run):
    received_date = date(2024, 12, 31)
    load_date = date(2026, 1, 1)
    duplicate_claim = {
        "claim_id": 1,
        "rendering_provider_id": 1,
        "attending_provider_id": 1,
    }
    billed_claim = {
        "rendering_provider_id": 1,
        "billing_provider_id": 99,
        "billed_amount": Decimal(5),
    }
    sandbox.fill(
        claims=[
            duplicate_claim,
            duplicate_claim,
            billed_claim | {"claim_id": 1, "received_date_key": 1},
            billed_claim | {"claim_id": 2, "payer_key": 1},
            billed_claim | {"claim_id": 2, "payer_key": 2},
            billed_claim | {"referring_provider_id": 2},
            {"claim_id": 3},
        ]
    )
    assert values(queries.claim_role_activity(spark, run.data_dir)) == [
        (1, 3, 2, 1, 15, received_date, load_date),
        (1, 4, 1, 0, 0, load_date, load_date),
    ]
    sandbox.fill(claims=[])
    assert values(queries.claim_role_activity(spark, run.data_dir)) == []


def test_providers_are_not_linked_by_placeholders_or_across_identifier_types(
    spark, sandbox
):
    identifiers = [
        {"npi": "1234567890", "tax_id": "0"},
        {"npi": "1234567890", "bank_accounts": [("Provider", "b")]},
        {"npi": "123", "bank_accounts": [("Provider", "b")]},
        {"npi": "123", "tax_id": "000", "bank_accounts": [("Payer", "b")]},
        {"bank_accounts": [("Provider", "1234567890")]},
    ]
    sandbox.fill(
        providers=[{"provider_id": i, **row} for i, row in enumerate(identifiers, 1)]
    )
    rings_df = provider_rings(spark, sandbox.data_dir)
    assert values(rings_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_enrollment_does_not_truncate_large_product_list(spark, sandbox):
    products = [{"product_line_id": i // 2} for i in range(60_000)]
    sandbox.fill(
        providers=[{"provider_id": 1, "products": products}],
        card_activity=[{"provider_id": 1}],
    )
    assert values(provider_enrollment(spark, sandbox.data_dir), "size(enrollment)") == [
        30_000
    ]
