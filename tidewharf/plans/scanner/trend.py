"""Monthly backlog trend of active findings, recomputed from the full export history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_counts
from tidewharf.operators.groups import latest_per_key
from tidewharf.plans.scanner.feeds import RECENCY_COLUMNS, elements
from tidewharf.plans.scanner.loads import keyed_table
from tidewharf.plans.scanner.mart import (
    SEVERITIES,
    UNKNOWN,
    is_active,
    normalise_severity,
)
from tidewharf.run import Run

_MONTH_COLUMN = "report_month"


def compute_backlog_trend(scans_df: DataFrame) -> DataFrame:
    """Count active findings, exposed hosts, inflow and outflow per export month and severity.

    A finding keeps its state until a later export changes it. Totals are cumulative sums of those
    changes, which avoids forward-filling findings for the months in between. Every window
    partition has at most one row per month.
    """
    host_deltas_df = (
        _compute_state_changes(scans_df)
        .groupBy("severity", "host_id", _MONTH_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("gained", "entered", "left")))
    )
    active_count = F.sum("gained").over(
        Window.partitionBy("severity", "host_id").orderBy(_MONTH_COLUMN)
    )
    exposure_delta = (active_count > 0).cast("int") - (
        active_count > F.col("gained")
    ).cast("int")
    monthly_df = (
        host_deltas_df.withColumn(
            "exposed", F.when(F.col("host_id").isNotNull(), exposure_delta)
        )
        .groupBy(_MONTH_COLUMN)
        .agg(
            F.array(*map(_build_totals_struct, (*SEVERITIES, UNKNOWN))).alias(
                "severities"
            )
        )
        .select(_MONTH_COLUMN, F.inline("severities"))
    )
    cumulative_window = Window.partitionBy("severity").orderBy(_MONTH_COLUMN)
    return monthly_df.select(
        _MONTH_COLUMN,
        "severity",
        F.sum(F.col("entered") - F.col("left"))
        .over(cumulative_window)
        .alias("active_findings"),
        F.sum("exposed").over(cumulative_window).alias("exposed_hosts"),
        F.col("entered").alias("entered_findings"),
        F.col("left").alias("left_findings"),
    )


def write_backlog_trend(run: Run, scans_df: DataFrame) -> DataFrame:
    """Overwrite the curated trend table."""
    return run.table("vulnerability_backlog_trend").replace(
        compute_backlog_trend(scans_df)
    )


def build_backlog_trend(run: Run) -> DataFrame:
    """Rebuild the curated trend table from the current contents of the keyed table."""
    return write_backlog_trend(run, keyed_table(run).read())


def _compute_state_changes(scans_df: DataFrame) -> DataFrame:
    """Emit two deltas per finding and export month: +1 for its new state, -1 for its previous one.

    A state consists of `severity` (null unless the finding is active) and `host_id`.
    """
    findings_df = elements(
        scans_df, ["findings"], ["finding_key", "host_id", "severity", "status"]
    )
    states_df = findings_df.dropna(subset="finding_key").select(
        "finding_key",
        F.substring(F.col("load_timestamp").cast("string"), 1, len("YYYY-MM")).alias(
            _MONTH_COLUMN
        ),
        F.struct(
            F.when(is_active(), normalise_severity()).alias("severity"), "host_id"
        ).alias("now"),
        *RECENCY_COLUMNS,
    )
    previous_state = F.lag("now").over(
        Window.partitionBy("finding_key").orderBy(_MONTH_COLUMN)
    )
    severity_changed = (~F.equal_null("now.severity", "before.severity")).cast("int")
    stacked_deltas = F.stack(
        F.lit(2),
        *(
            F.col("now.severity"),
            F.col("now.host_id"),
            F.lit(1),
            severity_changed,
            F.lit(0),
        ),
        *(
            F.col("before.severity"),
            F.col("before.host_id"),
            F.lit(-1),
            F.lit(0),
            severity_changed,
        ),
    )
    return (
        latest_per_key(states_df, ["finding_key", _MONTH_COLUMN], RECENCY_COLUMNS)
        .withColumn("before", previous_state)
        .select(
            _MONTH_COLUMN,
            stacked_deltas.alias("severity", "host_id", "gained", "entered", "left"),
        )
    )


def _build_totals_struct(severity: str) -> Column:
    severity_totals = (
        sum_counts(F.when(F.col("severity") == severity, F.col(name))).alias(name)
        for name in ("entered", "left", "exposed")
    )
    return F.struct(F.lit(severity).alias("severity"), *severity_totals)
