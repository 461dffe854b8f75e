"""Load scanner assets into a wide typed table and a current-state table."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.json_text import (
    member_flag,
    member_json,
    string_members,
    whole_number,
)
from tidewharf.operators.joins import filter_new_rows
from tidewharf.plans.scanner.feeds import RECENCY_COLUMNS, elements, route_files
from tidewharf.run import Run
from tidewharf.sources.table import Table

log = logging.getLogger(__name__)

TEXT = "text"
NUMBER = "number"
FLAG = "flag"
JSON = "json"

# Asset fields extracted into the wide table, in column order, mapped to their types.
WIDE_COLUMNS = {
    "asset_id": TEXT,
    "asset_name": TEXT,
    "asset_type": TEXT,
    "asset_name_secondary": JSON,
    "ip_address": TEXT,
    "ip_address_secondary": JSON,
    "asset_groups": JSON,
    "scan_date": TEXT,
    "scan_date_timestamp": NUMBER,
    "operating_system_name": TEXT,
    "operating_system_version": TEXT,
    "operating_system_features": TEXT,
    "mac_address": TEXT,
    "finding_count_critical": NUMBER,
    "finding_count_high": NUMBER,
    "finding_count_medium": NUMBER,
    "finding_count_low": NUMBER,
    "finding_count_informational": NUMBER,
    "finding_count_pass": NUMBER,
    "finding_count_fail": NUMBER,
    "finding_vulnerability_score": NUMBER,
    "asset_base_risk_score": NUMBER,
    "asset_public": FLAG,
    "asset_criticality": TEXT,
    "asset_data_sensitivity_score": NUMBER,
    "asset_complianced_score": NUMBER,
    "asset_criticality_score": NUMBER,
    "image_config": TEXT,
    "image_config_digest": TEXT,
    "image_manifest": TEXT,
    "image_manifest_digest": TEXT,
    "image_secondary_registries": JSON,
    "image_tags": JSON,
    "image_registry": TEXT,
    "image_repo": TEXT,
    "image_distro": TEXT,
    "image_platform_os": TEXT,
    "image_platform_os_features": JSON,
    "image_platform_os_version": TEXT,
    "image_platform_arch": TEXT,
    "image_platform_arch_features": JSON,
    "image_platform_arch_variant": TEXT,
    "active": FLAG,
    "business_owners": JSON,
    "owner_team": JSON,
    "support_team": JSON,
    "branch": TEXT,
    "repo_url": TEXT,
    "asset_info": JSON,
}
CURRENT_FIELDS = ("asset_name", "ip_address", "asset_criticality", "scan_date")


class WideLoadResult(NamedTuple):
    rows: DataFrame
    unconverted: dict[str, int]


def parse_wide_assets(files: DataFrame) -> DataFrame:
    """Parse each asset element into a typed row. `unconverted` lists columns whose cast failed."""
    converters = {
        TEXT: F.expr,
        NUMBER: whole_number,
        FLAG: partial(member_flag, "strings"),
        JSON: partial(member_json, "strings"),
    }
    cast_cols = [
        name
        for name, field_type in WIDE_COLUMNS.items()
        if field_type in (NUMBER, FLAG)
    ]
    type_sensitive_cols = [
        name for name, field_type in WIDE_COLUMNS.items() if field_type in (FLAG, JSON)
    ]
    failed_cast_exprs = (
        f"if(given.{name} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in cast_cols
    )
    return (
        elements(files, ["asset"], WIDE_COLUMNS)
        .withColumn("strings", string_members("payload", type_sensitive_cols))
        .select(
            "file_path",
            "element_index",
            "file_name",
            "load_timestamp",
            *(
                converters[field_type](name).alias(name)
                for name, field_type in WIDE_COLUMNS.items()
            ),
            F.col("payload").alias("full_payload"),
            F.struct(*cast_cols).alias("given"),
        )
        .withColumn(
            "unconverted",
            F.expr(f"array_compact(array({', '.join(failed_cast_exprs)}))"),
        )
        .drop("given")
    )


def load_wide_assets(run: Run, files: DataFrame) -> WideLoadResult:
    """Overwrite the wide asset table and count cast failures per column."""
    stored = run.table("scan_assets_wide").replace(parse_wide_assets(files))
    counts = (
        stored.select(F.explode("unconverted").alias("name")).groupBy("name").count()
    )
    failures_by_column = dict(sorted(counts.collect()))
    log.info("values that could not be converted: %s", failures_by_column)
    return WideLoadResult(stored.drop("unconverted"), failures_by_column)


def merge_assets(run: Run, files: DataFrame) -> DataFrame:
    """Upsert asset exports into the current-state table and return the current assets.

    Each asset is stored with its recency columns, so exports may arrive out of order. Processed
    file paths are recorded in the same write, which makes the merge idempotent.
    """
    table = _current_assets_table(run)
    existing = table.read()
    processed_paths = existing.filter(F.col("kind") == "file").select(
        "kind", "file_path"
    )
    new_files = filter_new_rows(
        route_files(files, ["asset"]), processed_paths, "file_path"
    )
    updates = elements(new_files, ["asset"], ["asset_id", *CURRENT_FIELDS]).selectExpr(
        "'asset' AS kind",
        "asset_id",
        *CURRENT_FIELDS,
        *RECENCY_COLUMNS,
        "load_timestamp AS first_loaded",
        "1L AS sightings",
    )
    assets = (
        existing.filter(F.col("kind") == "asset")
        .unionByName(updates.filter(F.col("asset_id").isNotNull()))
        .groupBy("kind", "asset_id")
        .agg(
            F.max(F.struct(*RECENCY_COLUMNS, *CURRENT_FIELDS)).alias("current"),
            F.min("first_loaded").alias("first_loaded"),
            F.sum("sightings").alias("sightings"),
        )
        .select("kind", "asset_id", "current.*", "first_loaded", "sightings")
    )
    all_paths = processed_paths.union(
        new_files.selectExpr("'file' AS kind", "file_path")
    )
    table.replace(assets.unionByName(all_paths, allowMissingColumns=True))
    return read_current_assets(run)


def read_current_assets(run: Run) -> DataFrame:
    """Read the current assets with their first and last load times and occurrence counts."""
    return (
        _current_assets_table(run)
        .read()
        .filter(F.col("kind") == "asset")
        .selectExpr(
            "asset_id",
            "file_path",
            *CURRENT_FIELDS,
            "first_loaded",
            "load_timestamp AS last_loaded",
            "sightings",
        )
    )


def _current_assets_table(run: Run) -> Table:
    schema = f"""
        kind string, asset_id string, load_timestamp timestamp_ntz, file_path string,
        element_index int, {", ".join(f"{name} string" for name in CURRENT_FIELDS)},
        first_loaded timestamp_ntz, sightings bigint"""
    return run.table("scan_assets_current", schema, ("kind",))
