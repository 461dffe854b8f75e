"""The monitoring, downstream and snapshot tables, and the jobs that maintain them.

Alerts are always matched on their natural key, `src_uniq_cd`. The surrogate key `alert_id` differs
across runs and tables, so it must not be used as a join key.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.joins import join_dimension
from tidewharf.operators.surrogates import generate_surrogate_ids
from tidewharf.plans.alerts.build import CARD_RULE, AlertRule, build_card_alerts
from tidewharf.plans.chain import Jobs, run_chain
from tidewharf.plans.providers.identity import CARD_SOURCE_SYSTEM
from tidewharf.run import Run
from tidewharf.sources.inputs import ALERT_SCHEMA
from tidewharf.sources.scratch import staged
from tidewharf.sources.table import Table

MONITORING, DOWNSTREAM, SNAPSHOT = STORES = ("monitoring", "downstream", "snapshot")
NATURAL_KEY = "src_uniq_cd"
PAYABLE_RULE_NAME = "Common Accounts Payable ACH"
SNAPSHOT_DAYS = 7
NIGHTLY_CHAIN = "alerts_nightly"


def alert_table(run: Run, store: str) -> Table:
    """Return the alert table for `store`. A table that does not exist yet reads as empty."""
    if store == SNAPSHOT:
        return run.table(
            "alerts_snapshot", f"{ALERT_SCHEMA}, snap_cre_dt date", ("snap_cre_dt",)
        )
    return run.table(f"alerts_{store}", ALERT_SCHEMA)


def keyless_alerts_table(run: Run) -> Table:
    """Return the table of alerts that each rule's last refresh skipped for a null natural key."""
    return run.table("alerts_without_key", ALERT_SCHEMA, ("rule_name",))


def bootstrap_alert_tables(run: Run, stores: Sequence[str] = STORES) -> None:
    """Seed any missing alert tables from the stored_alerts input."""
    for store in stores:
        table = alert_table(run, store)
        if not table.exists():
            seed_alerts = run.inputs["stored_alerts"].filter(F.col("store") == store)
            table.replace(seed_alerts.select(*table.read().columns))


def alert_staging_table(run: Run) -> Table:
    """Return the table of the last staged rule's candidate alerts, flagged as new or existing."""
    return run.table("alerts_stage", f"{ALERT_SCHEMA}, is_new boolean")


def get_source_system_ids(ref_codes: DataFrame, rule: AlertRule) -> list[int]:
    """Look up all codes for the rule's source systems by exact name, ignoring unmatched names."""
    if rule.source_systems is None:
        return [CARD_SOURCE_SYSTEM]
    systems = ref_codes.filter(F.col("code_set") == "source_system")
    matched_codes = systems.filter(
        F.col("name").isin(list(rule.source_systems))
    ).select("code")
    return sorted({row.code for row in matched_codes.collect()})


def build_candidate_alerts(run: Run, rule: AlertRule) -> DataFrame:
    """Build the rule's alert records, treating all as new. Surrogate keys are not assigned."""
    inputs = run.inputs
    now = timestamp_literal(run.at)
    alerts = build_card_alerts(
        inputs["card_activity"], inputs["providers"], inputs["ref_codes"], rule
    )
    system_ids = F.lit(get_source_system_ids(inputs["ref_codes"], rule)).cast(
        "array<bigint>"
    )
    alerts_per_system = alerts.drop("provider_id").withColumn(
        "source_system_id", F.explode(system_ids)
    )
    return alerts_per_system.withColumns(
        {
            "triggered_at": now,
            NATURAL_KEY: F.concat_ws("_", "source_system_id", "id"),
            "row_cre_dt": now,
            "row_mod_dt": now,
            "exclusion_flag": F.lit("N"),
        }
    )


def stage_alerts(
    run: Run,
    rule_id: str = CARD_RULE.id,
    rule_name: str = CARD_RULE.name,
    source_systems: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the staging table with a rule's alerts for the given source system names.

    `is_new` is true if the alert's key is not in the monitoring table. Existing alerts keep their
    earliest creation time.
    """
    existing = alert_table(run, MONITORING).read()
    existing_by_key = existing.groupBy(NATURAL_KEY).agg(
        F.min("row_cre_dt").alias("earlier_creation"), F.lit(False).alias("is_new")
    )
    candidates = build_candidate_alerts(
        run, AlertRule(rule_id, rule_name, source_systems)
    )
    created_at = F.coalesce("earlier_creation", "row_cre_dt")
    return alert_staging_table(run).replace(
        candidates.join(existing_by_key, NATURAL_KEY, "left")
        .withColumns({"triggered_at": created_at, "row_cre_dt": created_at})
        .fillna({"is_new": True})
        .drop("earlier_creation")
    )


def insert_staged_alerts(run: Run) -> DataFrame:
    """Insert and return the staged alerts whose key is not yet in the monitoring table."""
    table = alert_table(run, MONITORING)
    existing = table.read()
    new_alerts = (
        alert_staging_table(run)
        .read()
        .filter("is_new")
        .join(_select_distinct_keys(existing), NATURAL_KEY, "left_anti")
    )
    new_alerts = new_alerts.withColumn(
        "alert_id", generate_surrogate_ids(existing, "alert_id")
    )
    return table.append(new_alerts.select(*existing.columns))


def insert_new_alerts(
    run: Run,
    rule_id: str = CARD_RULE.id,
    rule_name: str = CARD_RULE.name,
    source_systems: Sequence[str] | None = None,
) -> DataFrame:
    """Stage a rule's alerts, then insert the new ones into the monitoring table and return them."""
    stage_alerts(run, rule_id, rule_name, source_systems)
    return insert_staged_alerts(run)


def upsert_alerts(
    run: Run,
    rule_id: str = CARD_RULE.id,
    rule_name: str = CARD_RULE.name,
    source_systems: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert card alerts into the monitoring table and return it with a `row_action` column.

    A retriggered alert keeps the lowest ID and earliest creation time of the rows it replaces.
    """
    table = alert_table(run, MONITORING)
    existing = table.read()
    existing_by_key = existing.groupBy(NATURAL_KEY).agg(
        F.min("alert_id").alias("earlier_id"),
        F.min("row_cre_dt").alias("earlier_creation"),
    )
    created_at = F.coalesce("earlier_creation", "row_cre_dt")
    with staged(
        build_candidate_alerts(run, AlertRule(rule_id, rule_name, source_systems))
    ) as candidates:
        unchanged = join_dimension(
            existing, candidates.select(NATURAL_KEY), NATURAL_KEY, "left_anti"
        )
        upserts = candidates.join(existing_by_key, NATURAL_KEY, "left").withColumns(
            {
                "alert_id": F.coalesce(
                    "earlier_id", generate_surrogate_ids(existing, "alert_id")
                ),
                "triggered_at": created_at,
                "row_cre_dt": created_at,
                "row_action": F.nvl2(
                    "earlier_id", F.lit("replaced"), F.lit("inserted")
                ),
            }
        )
        columns = [*existing.columns, "row_action"]
        unchanged = unchanged.withColumn("row_action", F.lit("kept"))
        return table.replace(upserts.select(*columns).unionByName(unchanged))


def refresh_downstream(
    run: Run, rule_names: Sequence[str] = (PAYABLE_RULE_NAME,)
) -> DataFrame:
    """Copy and return the rules' alerts whose key is not yet in the downstream case system."""
    downstream = alert_table(run, DOWNSTREAM)
    alerts = (
        alert_table(run, MONITORING).read().filter(F.col("rule_name").isin(*rule_names))
    )
    has_key = F.col(NATURAL_KEY).isNotNull()
    keyless_alerts_table(run).replace_partitions(
        alerts.filter(~has_key), also_drop=lambda rule_name: rule_name in rule_names
    )
    new_alerts = join_dimension(
        alerts.filter(has_key),
        _select_distinct_keys(downstream.read()),
        NATURAL_KEY,
        "left_anti",
    )
    return downstream.append(new_alerts.select(*alerts.columns))


def take_snapshot(run: Run, keep_days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Snapshot the downstream alerts for the run date and drop expired partitions in one step.

    Retained partitions are not read or rewritten. Returns the new snapshot.
    """
    run_date = run.at.date()
    retention_cutoff = run_date - timedelta(days=keep_days)

    def is_replaced_or_expired(day: str | None) -> bool:
        return day is not None and (
            day == run_date.isoformat() or day < retention_cutoff.isoformat()
        )

    snapshot = (
        alert_table(run, DOWNSTREAM).read().withColumn("snap_cre_dt", F.lit(run_date))
    )
    return alert_table(run, SNAPSHOT).replace_partitions(
        snapshot, also_drop=is_replaced_or_expired
    )


NIGHTLY_JOBS: Jobs = {
    "insert": insert_new_alerts,
    "refresh": partial(
        refresh_downstream, rule_names=(PAYABLE_RULE_NAME, CARD_RULE.name)
    ),
    "snapshot": take_snapshot,
}


def run_nightly_alerts(run: Run) -> None:
    """Insert new alerts, copy them downstream and take a snapshot. Restarts skip completed jobs."""
    run_chain(run, NIGHTLY_CHAIN, NIGHTLY_JOBS)


def _select_distinct_keys(alerts: DataFrame) -> DataFrame:
    return alerts.select(NATURAL_KEY).distinct()
