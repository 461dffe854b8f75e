"""Ad hoc queries that run the scanner loads and reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.functions.times import timestamp_literal
from tidewharf.plans.scanner import assets, loads, mart, quality, trend
from tidewharf.run import Run
from tidewharf.sources.inputs import Inputs

_ELEMENT_ID_COLUMNS = ("file_path", "element_index")


def scan_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw load and return the outcome for each scanner file."""
    raw_df = loads.load_raw_scans(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    )
    return raw_df.select(
        "file_path", "file_name", "load_timestamp", "feed", "outcome", "element_count"
    )


def scan_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten feeds and return each element's keys and full payload."""
    keyed_df = loads.load_keyed_scans(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    )
    key_columns = ("element_key", "finding_key", "asset_group_name")
    return keyed_df.select(
        *_ELEMENT_ID_COLUMNS, "feed", "load_timestamp", *key_columns, "payload"
    )


def finding_team_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the table that maps findings to teams."""
    teams_df = loads.load_teams(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    )
    return teams_df.select(
        *_ELEMENT_ID_COLUMNS, "load_timestamp", *loads.TEAM_FIELDS, "payload"
    )


def asset_wide_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the wide, typed asset table."""
    return assets.load_wide_assets(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    ).rows


def justification_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the justifications with their repaired keys."""
    run = Run.scratch(spark, data_dir)
    repaired_df, _ = loads.repair_justification_keys(
        run, _read_landed_files(spark, data_dir)
    )
    return repaired_df.selectExpr(
        *_ELEMENT_ID_COLUMNS,
        "element_key AS justification_key",
        "key_member",
        "finding_key"
    )


def scan_old_root_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements under the legacy or current root for feeds whose root was renamed."""
    recovered_df = loads.recover_legacy_roots(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    )
    return recovered_df.select(
        *_ELEMENT_ID_COLUMNS, "feed", "root_used", "instance_key", "finding_key"
    )


def asset_current_merge(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Merge exports from `split_at` onward, then older ones, and return the current assets."""
    run = Run.scratch(spark, data_dir)
    files_df = _read_landed_files(spark, data_dir)
    is_recent = F.col("load_timestamp") >= timestamp_literal(split_at)
    assets.merge_assets(run, files_df.filter(is_recent))
    return assets.merge_assets(run, files_df.filter(~is_recent))


def vuln_exposure_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the curated table of current findings."""
    return mart.write_exposure(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    )


def vuln_backlog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the curated monthly trend table for the backlog of active findings."""
    return trend.write_backlog_trend(
        Run.scratch(spark, data_dir), _read_landed_files(spark, data_dir)
    )


def vuln_team_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of findings per remediation team."""
    return mart.compute_team_backlog(_read_landed_files(spark, data_dir))


def vuln_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active findings through the asset group hierarchy."""
    return mart.compute_group_exposure(_read_landed_files(spark, data_dir))


def vuln_remediation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to remediation for resolved vulnerabilities."""
    return mart.compute_remediation_times(_read_landed_files(spark, data_dir))


def compliance_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise passed and failed compliance checks per policy."""
    return mart.compute_pass_rates(_read_landed_files(spark, data_dir))


def scan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys and orphaned references per feed."""
    return quality.audit_key_integrity(_read_landed_files(spark, data_dir))


def scan_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the roots, fields and data types in the scanner files."""
    return quality.profile_fields(_read_landed_files(spark, data_dir))


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["landed_files"]
