"""Ad hoc runs of the alert jobs and reports. Tables are seeded from the stored_alerts input."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.plans.alerts import audits, stores
from tidewharf.plans.alerts.build import CARD_RULE, AlertRule, build_card_alerts
from tidewharf.plans.alerts.stores import (
    DOWNSTREAM,
    MONITORING,
    SNAPSHOT,
    STORES,
    alert_table,
)
from tidewharf.plans.chain import run_chain
from tidewharf.plans.drills import PlannedStop, expecting
from tidewharf.plans.providers.networks import find_provider_rings
from tidewharf.run import Run
from tidewharf.sources.inputs import Inputs
from tidewharf.sources.scratch import materialize


def card_alert_build(
    spark: SparkSession,
    data_dir: str,
    rule_id: str = CARD_RULE.id,
    rule_name: str = CARD_RULE.name,
) -> DataFrame:
    """Return one nested alert per provider with card activity."""
    inputs = Inputs(spark, data_dir)
    rule = AlertRule(rule_id, rule_name)
    return build_card_alerts(
        inputs["card_activity"], inputs["providers"], inputs["ref_codes"], rule
    )


def alert_source_stage(
    spark: SparkSession, data_dir: str, source_systems: Sequence[str] | None = None
) -> DataFrame:
    """Stage and return the card rule's alerts for the given source systems.

    Defaults to the systems with codes 3 and 6, plus one retired system.
    """
    run = _create_run_with_stores(spark, data_dir, MONITORING)
    if source_systems is None:
        default_systems = run.inputs["ref_codes"].filter(
            "code_set = 'source_system' AND code IN (3, 6)"
        )
        source_systems = [
            *(row.name for row in default_systems.collect()),
            "Retired System",
        ]
    return stores.stage_alerts(run, source_systems=source_systems).select(
        "src_uniq_cd",
        "source_system_id",
        "id",
        "rule_name",
        "refs",
        "other_info",
        "is_new",
        "row_cre_dt",
    )


def alert_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring table after inserting newly triggered card alerts."""
    run = _create_run_with_stores(spark, data_dir, MONITORING)
    existing = alert_table(run, MONITORING).read()
    return _union_with_labels(
        "row_action", kept=existing, inserted=stores.insert_new_alerts(run)
    )


def alert_replace_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring table after upserting retriggered and new card alerts."""
    return stores.upsert_alerts(_create_run_with_stores(spark, data_dir, MONITORING))


def alert_downstream_refresh(
    spark: SparkSession, data_dir: str, rule_name: str = stores.PAYABLE_RULE_NAME
) -> DataFrame:
    """Return the downstream table after copying one rule's new alerts into it."""
    run = _create_run_with_stores(spark, data_dir, MONITORING, DOWNSTREAM)
    existing = alert_table(run, DOWNSTREAM).read()
    return _union_with_labels(
        "row_action", kept=existing, copied=stores.refresh_downstream(run, [rule_name])
    )


def alert_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table after taking the daily snapshot."""
    run = _create_run_with_stores(spark, data_dir, DOWNSTREAM, SNAPSHOT)
    stores.take_snapshot(run)
    return alert_table(run, SNAPSHOT).read()


def alert_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for all three tables after the nightly chain fails once and is restarted."""
    run = _create_run_with_stores(spark, data_dir, *STORES)

    def inject_failure(run: Run) -> None:
        raise PlannedStop("stopped before the snapshot for a restart drill")

    with expecting(PlannedStop):
        run_chain(
            run,
            stores.NIGHTLY_CHAIN,
            {**stores.NIGHTLY_JOBS, "snapshot": inject_failure},
        )
    stores.run_nightly_alerts(run)
    return (
        _union_with_labels(
            "store", **{store: alert_table(run, store).read() for store in STORES}
        )
        .groupBy("store", "rule_name", "snap_cre_dt")
        .agg(
            F.count("*").alias("alert_rows"),
            F.count_distinct(stores.NATURAL_KEY).alias("alert_keys"),
        )
    )


def alert_copy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing rows, duplicates and ID mismatches between monitoring and downstream."""
    return audits.reconcile_alert_stores(Inputs(spark, data_dir)["stored_alerts"])


def alert_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive snapshots."""
    return audits.diff_snapshots(
        _filter_stored_alerts(Inputs(spark, data_dir), SNAPSHOT)
    )


def alerted_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the claims billed by providers with an open alert since their first alert."""
    inputs = Inputs(spark, data_dir)
    alerted = materialize(
        audits.alerted_providers(
            _filter_stored_alerts(inputs, MONITORING), inputs["providers"]
        )
    )
    return audits.add_claims_since_first_alert(
        alerted, inputs["claims"], inputs["ref_codes"]
    )


def ring_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider ring's alerted members and the card payments to its other members."""
    inputs = Inputs(spark, data_dir)
    alerted = audits.alerted_providers(
        _filter_stored_alerts(inputs, MONITORING), inputs["providers"]
    )
    return audits.compute_ring_exposure(
        find_provider_rings(inputs["providers"]), alerted, inputs["card_activity"]
    )


def _filter_stored_alerts(inputs: Inputs, store: str) -> DataFrame:
    return inputs["stored_alerts"].filter(F.col("store") == store)


def _create_run_with_stores(
    spark: SparkSession, data_dir: str, *store_names: str
) -> Run:
    run = Run.scratch(spark, data_dir)
    stores.bootstrap_alert_tables(run, store_names)
    return run


def _union_with_labels(label_column: str, **dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, labeling each with its keyword name in `label_column`."""
    labeled_dfs = (
        df.withColumn(label_column, F.lit(label)) for label, df in dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )
