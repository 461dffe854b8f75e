"""Card metrics per provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_money
from tidewharf.plans.providers.identity import (
    CARD_SOURCE_SYSTEM,
    case_ids,
    own_bank_ids,
)

# An HLL sketch with 2^13 registers has about 1.2% standard error and is exact at low cardinality.
SKETCH_BITS = 13


def is_declined() -> Column:
    return F.col("auth_status") == "Declined"


def is_settled() -> Column:
    return F.col("auth_status") == "Settled"


def acceptor_name() -> Column:
    """Return the card acceptor's merchant name, falling back to the terminal code if null."""
    return F.coalesce("merchant_name", "acceptor")


def sum_settled_by_provider(activity: DataFrame) -> DataFrame:
    settled = activity.filter(is_settled())
    return settled.groupBy("provider_id").agg(F.sum("pymt_amt").alias("settled"))


def compute_provider_metrics(activity: DataFrame) -> DataFrame:
    """Compute all metrics for each provider in a single pass over the activity.

    `legacy_declines` reproduces older reports, which counted nearly every row as a decline.
    """
    is_decline_without_id = is_declined() & F.col("txn_id").isNull()
    return (
        activity.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.concat("provider_id", F.lit("_"), F.max("yearmonth")).alias(
                "provider_group_id"
            ),
            F.count_distinct(acceptor_name()).alias("distinct_acceptors"),
            F.count_if(is_declined()).alias("total_declines"),
            (F.count("*") - F.count_if(is_decline_without_id)).alias("legacy_declines"),
            sum_money(F.when(is_settled(), F.col("pymt_amt"))).alias(
                "settlement_amount"
            ),
            F.max("yearmonth").alias("last_yearmonth"),
        )
    )


def with_card_identifiers(metrics: DataFrame, providers: DataFrame) -> DataFrame:
    """Add each provider's `case_ids` and `bank_ids`. Both are null for unknown providers."""
    identifiers = providers.select(
        "provider_id",
        case_ids(CARD_SOURCE_SYSTEM).alias("case_ids"),
        own_bank_ids().alias("bank_ids"),
    )
    return metrics.join(identifiers, "provider_id", "left")


def build_review_sheet(activity: DataFrame, providers: DataFrame) -> DataFrame:
    """Return provider metrics exploded to one row per provider, case ID and bank account."""
    metrics = compute_provider_metrics(activity)
    return (
        with_card_identifiers(metrics, providers)
        .withColumn("case_provider_id", F.explode_outer("case_ids"))
        .withColumn("bank_id", F.explode_outer("bank_ids"))
        .select("provider_id", "case_provider_id", "bank_id", *metrics.columns[1:])
    )


def estimate_distinct_acceptors(activity: DataFrame) -> DataFrame:
    """Estimate each provider's distinct acceptor count per month and overall (period 'all').

    The totals are unions of the monthly HLL sketches, so the activity is read and shuffled once.
    """
    # HLL sketches ignore empty strings, so add a prefix to count an empty name as a value.
    prefixed_name = F.concat(F.lit("="), acceptor_name())
    monthly_sketches = (
        activity.dropna(subset=["provider_id", "yearmonth"])
        .groupBy("provider_id", "yearmonth")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(prefixed_name, SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.array(F.col("yearmonth").cast("string"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("provider_id", "period_name")
        .agg(
            F.sum("rows").alias("activity_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "acceptors_estimate"
            ),
        )
    )
