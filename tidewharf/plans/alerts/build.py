"""Build one nested alert per provider from its virtual-card activity."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.json_text import compact_json
from tidewharf.plans.cards.metrics import (
    compute_provider_metrics,
    with_card_identifiers,
)
from tidewharf.plans.providers.identity import decode_enrollments


class AlertRule(NamedTuple):
    """A rule that raises alerts for each of its source systems (the card system by default)."""

    id: str
    name: str
    source_systems: Sequence[str | None] | None = None


CARD_RULE = AlertRule("EXT-PMT-0002", "Provider Reviews Based on VCC Activity")

# Maps the alert labels shown in the case system to their source columns, in display order.
INFO_LABELS = {
    "PRODUCT ENROLLMENT": "enrollment",
    "DISTINCT VCC ACCEPTORS": "distinct_acceptors",
    "TOTAL DECLINES": "total_declines",
    "PROVIDER TOTAL SETTLEMENT AMOUNT": "settlement_amount",
    "LAST EML REPORT DATE": "last_yearmonth",
}


def build_card_alerts(
    activity: DataFrame,
    providers: DataFrame,
    ref_codes: DataFrame,
    rule: AlertRule = CARD_RULE,
) -> DataFrame:
    """Build an alert for each provider's latest report month, including unknown providers."""
    metrics = compute_provider_metrics(activity).filter(
        F.col("last_yearmonth").isNotNull()
    )
    enrollment_schema = (
        "array<struct<STATUS: string, PRODUCT: string, LASTMODIFIED: date>>"
    )
    enrollments = decode_enrollments(providers, ref_codes).withColumn(
        "enrollment", compact_json(F.col("enrollment").cast(enrollment_schema))
    )
    # The case system requires a provider entry even if the provider has no case ID.
    provider_ids = F.expr("if(size(case_ids) > 0, case_ids, array(NULL))")
    refs = F.concat(
        _build_refs("PROVIDER", provider_ids),
        _build_refs("BANK_ACCOUNT", F.coalesce("bank_ids", F.array())),
    )
    other_info = F.array(
        *(
            F.struct(
                F.lit(label).alias("label"), F.col(column).cast("string").alias("value")
            )
            for label, column in INFO_LABELS.items()
        )
    )
    return (
        with_card_identifiers(metrics, providers)
        .join(enrollments, "provider_id", "left")
        .select(
            F.concat(F.lit(f"{rule.id}_"), "provider_group_id").alias("id"),
            "provider_id",
            F.lit(rule.name).alias("rule_name"),
            refs.alias("refs"),
            other_info.alias("other_info"),
        )
    )


def _build_refs(ref_type: str, ids: Column) -> Column:
    return F.transform(
        ids, lambda ref_id: F.struct(F.lit(ref_type).alias("type"), ref_id.alias("id"))
    )
