"""Graph analysis of providers linked by shared identifiers or claim referrals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_money
from tidewharf.functions.text import TAX_ID_DIGITS, clean_tax_id
from tidewharf.operators.graphs import breadth_first_search, connected_components
from tidewharf.operators.joins import join_dimension
from tidewharf.plans.cards.metrics import sum_settled_by_provider
from tidewharf.plans.providers.identity import own_bank_ids


def find_shared_bank_accounts(
    providers_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Return bank accounts shared by multiple providers, with their total card settlements."""
    accounts_df = providers_df.select(
        "provider_id",
        clean_tax_id("tax_id").alias("tin"),
        own_bank_ids().alias("bank_ids"),
    )
    return (
        accounts_df.join(sum_settled_by_provider(activity_df), "provider_id", "left")
        .withColumn("bank_id", F.explode("bank_ids"))
        .groupBy("bank_id")
        .agg(
            F.count("*").alias("provider_count"),
            F.count_distinct("tin").alias("tax_id_count"),
            F.min("provider_id").alias("first_provider_id"),
            sum_money("settled").alias("settlement_amount"),
        )
        .filter(F.col("provider_count") > 1)
    )


def build_identifier_edges(providers_df: DataFrame) -> DataFrame:
    """Build edges (`src`, `dst`) connecting providers that share a bank account, NPI or tax ID.

    Each provider links to the lowest provider ID with the same identifier, which produces n - 1
    edges instead of O(n^2) pairwise edges.
    """
    npi, tin = F.col("npi"), clean_tax_id("tax_id")
    bank_keys = F.transform(
        own_bank_ids(), lambda bank_id: F.concat(F.lit("bank:"), bank_id)
    )
    npi_tin_keys = F.array(
        F.when(npi.rlike(r"^[0-9]{10}\z"), F.concat(F.lit("npi:"), npi)),
        F.concat(F.lit("tin:"), F.nullif(tin, F.lit("0" * TAX_ID_DIGITS))),
    )
    match_keys = F.concat(
        F.coalesce(bank_keys, F.array()), F.array_compact(npi_tin_keys)
    )
    keys_df = providers_df.select(
        F.col("provider_id").alias("src"), F.explode(match_keys).alias("value")
    )
    shared_keys_df = (
        keys_df.groupBy("value")
        .agg(F.min("src").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return (
        join_dimension(keys_df, shared_keys_df, "value", "inner")
        .filter("src != dst")
        .select("src", "dst")
    )


def find_provider_rings(providers_df: DataFrame) -> DataFrame:
    """Assign each provider to a ring: its connected component in the shared-identifier graph.

    The ring ID is the lowest provider ID in the component.
    """
    components_df = connected_components(build_identifier_edges(providers_df))
    rings_df = components_df.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    members_df = join_dimension(
        components_df, rings_df, "component", "inner"
    ).withColumnRenamed("node", "provider_id")
    return providers_df.join(members_df, "provider_id", "left").selectExpr(
        "provider_id",
        "coalesce(ring_id, provider_id) AS ring_id",
        "coalesce(ring_size, 1) AS ring_size",
    )


def compute_referral_reach(
    claims_df: DataFrame, providers_df: DataFrame, tax_id: str
) -> DataFrame:
    """Find direct and transitive referrers to the providers with the given normalized tax ID."""
    referrals_df = (
        claims_df.filter(F.col("claim_id").isNotNull())
        .selectExpr("billing_provider_id AS src", "referring_provider_id AS dst")
        .filter("src != dst")
        .distinct()
    )
    # The BFS only expands from known providers, so only `dst` needs to be validated.
    valid_edges_df = join_dimension(
        referrals_df, providers_df.selectExpr("provider_id AS dst"), "dst", "left_semi"
    )
    start_nodes_df = providers_df.filter(clean_tax_id("tax_id") == tax_id).selectExpr(
        "provider_id AS node"
    )
    return breadth_first_search(valid_edges_df, start_nodes_df).toDF(
        "provider_id", "hops", "reached_from"
    )
