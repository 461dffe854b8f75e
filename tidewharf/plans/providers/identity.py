"""Extract provider identifiers from the array columns of provider records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.text import clean_tax_id
from tidewharf.functions.times import day_of
from tidewharf.operators.joins import decode, join_dimension

# Source system for virtual card case IDs and alerts.
CARD_SOURCE_SYSTEM = 6


def own_bank_ids() -> Column:
    """Return the distinct, non-null IDs of provider-owned bank accounts in ascending order."""
    return _distinct_values(
        "filter(bank_accounts, b -> b.entity_type = 'Provider').bank_id"
    )


def case_ids(source_system_id: int | None = None) -> Column:
    """Return the provider's sorted, distinct, non-null case IDs, optionally for one source system."""
    predicate = (
        "true"
        if source_system_id is None
        else f"m.source_system_id = {source_system_id:d}"
    )
    return _distinct_values(f"filter(monitor_ids, m -> {predicate}).case_provider_id")


def decode_enrollments(providers_df: DataFrame, ref_codes_df: DataFrame) -> DataFrame:
    """Build a decoded, sorted `enrollment` array for each provider that has products.

    Each array is rebuilt from a single provider row, so its size is bounded by the source array.
    Deduplication uses the hash-based `collect_set` because `array_distinct` compares structs
    pairwise.
    """
    products_df = providers_df.select(
        "provider_id", F.explode(F.array_compact("products")).alias("item")
    )
    products_df = decode(
        products_df, ref_codes_df, "product_status", "item.status_id", status="name"
    )
    products_df = decode(
        products_df,
        ref_codes_df,
        "product_line",
        "item.product_line_id",
        product="name",
    )
    enrollment = F.struct(
        "status", "product", day_of("item.last_modified").alias("lastmodified")
    )
    enrollments = F.collect_set(F.struct("item", enrollment.alias("entry")))["entry"]
    return products_df.groupBy("provider_id").agg(
        F.sort_array(enrollments).alias("enrollment")
    )


def count_providers_sharing_tax_id(providers_df: DataFrame) -> DataFrame:
    """Return each provider's normalized tax ID and the number of providers that share it."""
    tax_ids_df = providers_df.select(
        "provider_id", clean_tax_id("tax_id").alias("clean_tax_id")
    )
    counts_df = tax_ids_df.groupBy("clean_tax_id").agg(
        F.count("*").alias("sharing_providers")
    )
    return (
        join_dimension(tax_ids_df, counts_df, "clean_tax_id")
        .select(*tax_ids_df.columns, "sharing_providers")
        .fillna(0, ["sharing_providers"])
    )


def _distinct_values(array_expr: str) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(F.expr(array_expr))))
