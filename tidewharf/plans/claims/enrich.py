"""Enrich claims with dates, payer, billing provider and provider roles."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_counts, sum_money
from tidewharf.functions.text import clean_tax_id
from tidewharf.operators.joins import decode, join_dimension
from tidewharf.sources.inputs import Inputs
from tidewharf.sources.scratch import checkpoint

# Maps each role id to the claim column that holds the provider id for that role.
ROLE_COLUMNS = {
    1: "billing_provider_id",
    2: "service_location_id",
    3: "rendering_provider_id",
    4: "attending_provider_id",
    5: "referring_provider_id",
}
RECEIVED_DATE, SERVICE_DATE, LOAD_DATE = 1, 2, 3
MISSING_KEY = -1


def get_claim_sources(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the claims, providers and reference codes used by all claim jobs."""
    return inputs["claims"], inputs["providers"], inputs["ref_codes"]


def with_transaction_date(
    claims: DataFrame, codes: DataFrame, load_date: date
) -> DataFrame:
    """Drop null claim ids and add `transaction_date`: received, else service, else load date."""
    df = claims.filter(F.col("claim_id").isNotNull())
    df = decode(df, codes, "date", "received_date_key", received_date="date_value")
    df = decode(df, codes, "date", "service_date_key", service_date="date_value")
    date_source_id = (
        F.when(F.col("received_date").isNotNull(), RECEIVED_DATE)
        .when(F.col("service_date").isNotNull(), SERVICE_DATE)
        .otherwise(LOAD_DATE)
    )
    transaction_date = F.coalesce("received_date", "service_date", F.lit(load_date))
    return df.withColumns(
        {"transaction_date": transaction_date, "date_source_id": date_source_id}
    )


def unpivot_roles(claims: DataFrame) -> DataFrame:
    """Unpivot the non-null role columns into `role_id` and `provider_id` in a single pass."""
    stack_args = ", ".join(
        f"{role_id}, {name}" for role_id, name in ROLE_COLUMNS.items()
    )
    stack_expr = f"stack({len(ROLE_COLUMNS)}, {stack_args}) AS (role_id, provider_id)"
    return claims.selectExpr("*", stack_expr).filter(F.col("provider_id").isNotNull())


def filter_known_providers(roles: DataFrame, providers: DataFrame) -> DataFrame:
    return join_dimension(
        roles, providers.select("provider_id"), "provider_id", "left_semi"
    )


def tin() -> Column:
    return clean_tax_id("tax_id").alias("tin")


def enrich_claims(
    claims: DataFrame, providers: DataFrame, codes: DataFrame, load_date: date
) -> DataFrame:
    """Add dates, payer and billing provider to claims; unmatched dimension keys default to -1."""
    df = with_transaction_date(claims, codes, load_date)
    df = decode(
        df, codes, "payer", "payer_key", known_payer="code", finance_parent="name"
    )
    billing_providers = providers.select(
        F.col("provider_id").alias("billing_provider_id"), "provider_id", "npi", tin()
    )
    return join_dimension(df, billing_providers, "billing_provider_id").select(
        "claim_id",
        "src_claim_id",
        "received_date",
        "service_date",
        "transaction_date",
        "date_source_id",
        F.coalesce("known_payer", F.lit(MISSING_KEY)).alias("payer_key"),
        "finance_parent",
        F.coalesce("provider_id", F.lit(MISSING_KEY)).alias("provider_key"),
        F.coalesce("npi", F.lit(str(MISSING_KEY))).alias("npi"),
        "tin",
    )


def aggregate_role_activity(
    claims: DataFrame, providers: DataFrame, codes: DataFrame, load_date: date
) -> DataFrame:
    """Aggregate distinct claims, billers, billed amount and date range per known provider and role.

    Claims are scanned once, and a partial aggregation precedes every shuffle, so a hot provider or
    claim id does not cause skew. Claims and billers are counted separately: with two distinct
    counts in one aggregation, Spark expands every row into three wider rows and holds them in a
    single hash table.
    """
    dated_claims = with_transaction_date(claims.distinct(), codes, load_date).select(
        "claim_id", *ROLE_COLUMNS.values(), "billed_amount", "transaction_date"
    )
    roles = unpivot_roles(checkpoint(dated_claims))
    keys = ("provider_id", "role_id")
    claim_counts = roles.groupBy(*keys).agg(
        F.count_distinct("claim_id").alias("claim_count")
    )
    biller_totals = roles.groupBy(*keys, "billing_provider_id").agg(
        F.sum("billed_amount").alias("billed_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    summary = (
        biller_totals.unionByName(claim_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            sum_counts("claim_count").alias("claim_count"),
            F.count("billing_provider_id").alias("biller_count"),
            sum_money("billed_amount").alias("billed_amount"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return filter_known_providers(summary, providers)
