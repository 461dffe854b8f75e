"""The vulnerability mart: current findings by asset, team, group and policy.

The `scans` parameter accepts either the landed files or the keyed table loaded from them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_counts
from tidewharf.functions.text import normalize_code
from tidewharf.operators.joins import join_dimension
from tidewharf.operators.quantiles import compute_discrete_quantiles
from tidewharf.plans.scanner.feeds import (
    RECENCY_COLUMNS,
    get_latest_elements,
    get_latest_elements_by_feed,
    elements,
)
from tidewharf.plans.scanner.loads import keyed_table
from tidewharf.run import Run
from tidewharf.sources.scratch import materialize

SEVERITIES = ("critical", "high", "medium", "low", "informational")
UNKNOWN = "unknown"

# Join keys between team assignments and findings.
_ASSIGNMENT_KEY_COLUMNS = ["host_id", "finding_number", "scan_type"]
_EXPOSURE_FIELDS = {
    "findings": ["host_id", "finding_number", "severity", "status"],
    "justifications": ["finding_key"],
    "externalIssues": ["finding_key", "issue_status"],
    "asset": ["asset_name", "asset_criticality"],
}


def normalise_severity() -> Column:
    severity = normalize_code("severity")
    return (
        F.when(severity.isin(*SEVERITIES), severity)
        .otherwise(UNKNOWN)
        .alias("severity")
    )


def is_active() -> Column:
    return normalize_code("status").eqNullSafe("active").alias("is_active")


def get_current_findings(scans: DataFrame, *fields: str) -> DataFrame:
    """Return each current finding's key, `fields`, normalised `severity` and `is_active` flag."""
    findings = get_latest_elements(scans, "findings", [*fields, "severity", "status"])
    return findings.select("finding_key", *fields, normalise_severity(), is_active())


def compute_exposure(scans: DataFrame) -> DataFrame:
    """Enrich each current finding with its asset, justification flag and open issue count."""
    latest = materialize(get_latest_elements_by_feed(scans, _EXPOSURE_FIELDS))
    is_finding, is_justification, is_issue, is_asset = (
        F.col("feed") == name for name in _EXPOSURE_FIELDS
    )
    key = F.col("key").alias("finding_key")
    findings = latest.filter(is_finding).select(
        key, "host_id", "finding_number", normalise_severity(), is_active()
    )
    triage_status = (
        latest.filter(is_justification | is_issue)
        .groupBy("finding_key")
        .agg(
            F.bool_or(is_justification).alias("is_justified"),
            F.count_if(is_issue & ~F.col("issue_status").eqNullSafe("Done")).alias(
                "open_issues"
            ),
        )
    )
    hosts = latest.filter(is_asset).selectExpr(
        "key AS host_id", "asset_name", "asset_criticality"
    )
    return (
        join_dimension(
            findings.join(triage_status, "finding_key", "left"), hosts, "host_id"
        )
        .fillna({"is_justified": False, "open_issues": 0})
        .select(
            *findings.columns,
            "asset_name",
            "asset_criticality",
            "is_justified",
            "open_issues",
        )
    )


def write_exposure(run: Run, scans: DataFrame) -> DataFrame:
    """Overwrite the curated findings table."""
    return run.table("vulnerability_exposure").replace(compute_exposure(scans))


def build_exposure_mart(run: Run) -> DataFrame:
    """Rebuild the curated findings table from the keyed table."""
    return write_exposure(run, keyed_table(run).read())


def compute_team_backlog(scans: DataFrame) -> DataFrame:
    """Count each team's assigned, active and critical findings, and hosts with active findings.

    Findings are pre-aggregated by assignment key to avoid a many-to-many join with teams.
    """
    active = F.col("is_active")
    finding_counts = (
        get_current_findings(scans, *_ASSIGNMENT_KEY_COLUMNS)
        .groupBy(*_ASSIGNMENT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("assigned_findings"),
            F.count_if(active).alias("active_findings"),
            F.count_if(active & (F.col("severity") == "critical")).alias(
                "critical_findings"
            ),
        )
    )
    assignments = (
        get_latest_elements(
            scans, "teams", ["team_id", "team_name", *_ASSIGNMENT_KEY_COLUMNS]
        )
        .filter(F.col("team_id").isNotNull())
        .groupBy("team_id", *_ASSIGNMENT_KEY_COLUMNS)
        .agg(F.max(F.struct(*RECENCY_COLUMNS, "team_name")).alias("latest"))
    )
    count_cols = ("assigned_findings", "active_findings", "critical_findings")
    active_host = F.when(F.col("active_findings") > 0, F.col("host_id"))
    return (
        join_dimension(assignments, finding_counts, _ASSIGNMENT_KEY_COLUMNS)
        .groupBy("team_id")
        .agg(
            F.max("latest")["team_name"].alias("team_name"),
            *(sum_counts(name).alias(name) for name in count_cols),
            F.count_distinct(active_host).alias("active_hosts"),
        )
    )


def compute_group_exposure(scans: DataFrame) -> DataFrame:
    """Roll up distinct hosts and active findings to every level of the asset group hierarchy."""
    path_prefixes_sql = "transform(levels, (level, nbr) -> '/' || array_join(slice(levels, 1, nbr + 1), '/'))"
    memberships = (
        elements(scans, ["assetGroups"], ["host_id", "asset_group_name"])
        .filter(F.col("host_id").isNotNull())
        .withColumn("levels", F.array_remove(F.split("asset_group_name", "/"), ""))
        .select(F.explode(F.expr(path_prefixes_sql)).alias("group_path"), "host_id")
        .distinct()
    )
    active_findings = get_current_findings(scans, "host_id").filter("is_active")
    counts_by_host = active_findings.groupBy("host_id").agg(
        F.count("*").alias("findings")
    )
    return (
        join_dimension(memberships, counts_by_host, "host_id")
        .groupBy("group_path")
        .agg(
            F.count("*").alias("hosts"),
            F.count("findings").alias("exposed_hosts"),
            sum_counts("findings").alias("active_findings"),
        )
    )


def compute_remediation_times(scans: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to resolution, by severity and month."""
    resolved_date = _parse_iso_date("resolved")
    instances = (
        get_latest_elements(
            scans, "instances-resolved", ["finding_key", "discovered", "resolved"]
        )
        .select(
            "finding_key",
            F.substring("resolved", 1, len("YYYY-MM")).alias("resolved_month"),
            F.datediff(resolved_date, _parse_iso_date("discovered")).alias("days"),
        )
        .filter(F.col("days") >= 0)
    )
    severities = get_current_findings(scans).select("finding_key", "severity")
    with_severity = join_dimension(instances, severities, "finding_key").fillna(
        UNKNOWN, ["severity"]
    )
    return compute_discrete_quantiles(
        with_severity,
        ["severity", "resolved_month"],
        "days",
        {"median_days": 50, "p90_days": 90},
    ).withColumnsRenamed({"row_count": "instances", "mean": "mean_days"})


def compute_pass_rates(scans: DataFrame) -> DataFrame:
    """Count passed and failed compliance checks and compute the pass rate per policy."""
    checks = get_latest_elements(
        scans, "compliance-instances", ["finding_key", "host_id", "result"]
    )
    policies = get_latest_elements(scans, "compliance-findings", ["policy"]).drop(
        *RECENCY_COLUMNS
    )
    passed, failed = (
        normalize_code("result") == result for result in ("passed", "failed")
    )
    return (
        join_dimension(checks, policies, "finding_key")
        .groupBy(F.coalesce("policy", F.lit(UNKNOWN)).alias("policy_name"))
        .agg(
            F.count("*").alias("checks"),
            F.count_if(passed).alias("passed"),
            F.count_if(failed).alias("failed"),
            F.count_distinct(F.when(failed, F.col("host_id"))).alias("failing_hosts"),
        )
        .withColumn(
            "pass_rate", F.try_divide("passed", F.col("passed") + F.col("failed"))
        )
    )


def _parse_iso_date(col_name: str) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for invalid dates or other formats."""
    text = F.col(col_name)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
