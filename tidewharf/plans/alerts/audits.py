"""Audit reports on the alert tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import to_money, sum_money
from tidewharf.functions.times import day_of
from tidewharf.operators.joins import broadcast_if_small, decode, join_dimension
from tidewharf.operators.numbering import add_preceding_max
from tidewharf.plans.alerts.stores import DOWNSTREAM, MONITORING, NATURAL_KEY
from tidewharf.plans.cards.metrics import sum_settled_by_provider
from tidewharf.plans.providers.identity import case_ids
from tidewharf.sources.scratch import materialize


def reconcile_alert_stores(alerts: DataFrame) -> DataFrame:
    """Reconcile the monitoring and downstream rows of `alerts` (by `store`) per natural key."""
    store, monitoring_count, downstream_count = (
        F.col(name) for name in ("store", "monitoring_rows", "downstream_rows")
    )
    copy_state = (
        F.when((monitoring_count > 1) | (downstream_count > 1), "duplicated")
        .when(downstream_count == 0, "not_copied")
        .when(monitoring_count == 0, "downstream_only")
        .when(F.col("ids_differ"), "other_id")
        .otherwise("in_step")
    )
    return (
        alerts.filter(
            store.isin(MONITORING, DOWNSTREAM) & F.col(NATURAL_KEY).isNotNull()
        )
        .groupBy(NATURAL_KEY)
        .agg(
            F.count_if(store == MONITORING).alias("monitoring_rows"),
            F.count_if(store == DOWNSTREAM).alias("downstream_rows"),
            (F.min("alert_id") != F.max("alert_id")).alias("ids_differ"),
            F.min("row_cre_dt").alias("first_created"),
        )
        .select(
            NATURAL_KEY,
            monitoring_count,
            downstream_count,
            copy_state.alias("copy_state"),
            "first_created",
        )
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the keys added, removed, excluded or included between consecutive snapshots.

    Each row is used in two comparisons: as the current state for its own date and as the previous
    state for the next. A single aggregation by date pair and key then covers both sides.
    """
    valid_snapshots = snapshots.dropna(subset=["snap_cre_dt", NATURAL_KEY])
    dates = valid_snapshots.select("snap_cre_dt").distinct()
    dates, date_count = add_preceding_max(
        dates, ["snap_cre_dt"], "snap_cre_dt", "previous_dt"
    )
    both_dates = F.explode(F.array("snap_cre_dt", "previous_dt"))
    comparisons = broadcast_if_small(
        dates.dropna().withColumn("day", both_dates), 2 * date_count
    )
    states = valid_snapshots.selectExpr(
        "snap_cre_dt AS day", NATURAL_KEY, "exclusion_flag <=> 'Y' AS excluded"
    )
    is_excluded = F.col("now")
    was_excluded = F.col("before")
    change_kind = (
        F.when(was_excluded.isNull(), "added")
        .when(is_excluded.isNull(), "removed")
        .when(is_excluded, "excluded")
        .otherwise("included")
    )
    group_cols = ("snap_cre_dt", NATURAL_KEY, "previous_dt")
    return (
        join_dimension(states, comparisons, "day", "inner")
        .groupBy(*group_cols)
        .agg(
            F.expr("max(excluded) FILTER (WHERE day = snap_cre_dt) AS now"),
            F.expr("max(excluded) FILTER (WHERE day = previous_dt) AS before"),
        )
        .filter(~is_excluded.eqNullSafe(was_excluded))
        .select(*group_cols, change_kind.alias("change_kind"))
    )


def alerted_providers(alerts: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the providers referenced by open alerts, with `alert_count` and `first_alert_date`.

    Many providers and alerts may share a case id, so this avoids a many-to-many join. A provider's
    cases are ranked by alert count, and each contributes only the alerts that reference no
    higher-ranked case. The overlap is computed once for all providers sharing a ranking prefix.
    """
    is_open = (F.col("exclusion_flag") == "N") & F.col(NATURAL_KEY).isNotNull()
    case_alerts = materialize(
        alerts.filter(is_open)
        .select(NATURAL_KEY, "row_cre_dt", F.inline("refs").alias("type", "case_id"))
        .filter((F.col("type") == "PROVIDER") & F.col("case_id").isNotNull())
        .groupBy("case_id", NATURAL_KEY)
        .agg(F.min("row_cre_dt").alias("created"))
    )
    case_stats = case_alerts.groupBy("case_id").agg(
        F.count("*").alias("alerts"), F.min("created").alias("created")
    )
    cases = providers.select("provider_id", F.explode(case_ids()).alias("case_id"))
    window = Window.partitionBy("provider_id").orderBy(F.desc("alerts"), "case_id")
    preceding_cases = F.collect_list("case_id").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_cases = materialize(
        join_dimension(cases, case_stats, "case_id", "inner").withColumn(
            "busier", preceding_cases
        )
    )
    return (
        join_dimension(
            ranked_cases,
            _count_overlapping_alerts(ranked_cases, case_alerts),
            ["case_id", "busier"],
        )
        .groupBy("provider_id")
        .agg(
            F.sum(F.col("alerts") - F.zeroifnull("counted_before")).alias(
                "alert_count"
            ),
            day_of(F.min("created")).alias("first_alert_date"),
        )
    )


def add_claims_since_first_alert(
    provider_alerts: DataFrame, claims: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add each alerted provider's `claim_count` and `billed_amount` since its first alert."""
    dated_claims = decode(
        claims.filter(F.col("claim_id").isNotNull()),
        codes,
        "date",
        "received_date_key",
        received_date="date_value",
    )
    first_alert_dates = provider_alerts.selectExpr(
        "provider_id AS billing_provider_id", "first_alert_date"
    )
    claim_totals = (
        join_dimension(dated_claims, first_alert_dates, "billing_provider_id", "inner")
        .filter(F.col("received_date") >= F.col("first_alert_date"))
        .select(*claims.columns)
        .distinct()
        .groupBy(F.col("billing_provider_id").alias("provider_id"))
        .agg(
            F.count_distinct("claim_id").alias("claim_count"),
            sum_money("billed_amount").alias("billed_amount"),
        )
    )
    return (
        provider_alerts.join(claim_totals, "provider_id", "left")
        .fillna(0, ["claim_count"])
        .withColumn("billed_amount", to_money("billed_amount"))
    )


def compute_ring_exposure(
    rings: DataFrame, provider_alerts: DataFrame, card_activity: DataFrame
) -> DataFrame:
    """Count alerted providers and sum card settlements for each multi-provider ring.

    `unalerted_amount` is the amount paid to providers that have no alerts.
    """
    is_alerted = F.col("alert_count").isNotNull()
    return (
        rings.filter(F.col("ring_size") > 1)
        .join(provider_alerts, "provider_id", "left")
        .join(sum_settled_by_provider(card_activity), "provider_id", "left")
        .groupBy("ring_id", "ring_size")
        .agg(
            F.count_if(is_alerted).alias("alerted_providers"),
            F.min("first_alert_date").alias("first_alert_date"),
            sum_money("settled").alias("settlement_amount"),
            sum_money(F.when(~is_alerted, F.col("settled"))).alias("unalerted_amount"),
        )
    )


def _count_overlapping_alerts(
    ranked_cases: DataFrame, case_alerts: DataFrame
) -> DataFrame:
    """Count the alerts shared with higher-ranked cases, per `case_id` and `busier` case list."""
    ranking_prefixes = (
        ranked_cases.filter(F.size("busier") > 0).select("case_id", "busier").distinct()
    )
    return (
        join_dimension(case_alerts, ranking_prefixes, "case_id", "inner")
        .withColumn("other", F.explode("busier"))
        .join(
            case_alerts.withColumnRenamed("case_id", "other"),
            ["other", NATURAL_KEY],
            "left_semi",
        )
        .groupBy("case_id", "busier")
        .agg(F.count_distinct(NATURAL_KEY).alias("counted_before"))
    )
