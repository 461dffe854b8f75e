"""Load scanner files into the raw, keyed and team tables.

The raw and keyed tables are partitioned by feed and then by outcome, which separates loaded rows
from quarantined files. All feeds and their quarantined files can therefore be written in one pass.
"""

import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.json_text import array_length
from tidewharf.operators.joins import filter_new_rows
from tidewharf.plans.scanner.feeds import (
    FEEDS,
    NO_ROOT,
    ROOTS,
    elements,
    get_feeds,
    classify_file_outcome,
    flatten_files,
    build_feed_case_expr,
    route_files,
    with_json_fields,
)
from tidewharf.run import Run
from tidewharf.sources.landing import LOADED, loaded
from tidewharf.sources.table import Table

log = logging.getLogger(__name__)

# Join keys between elements, extracted as columns of the keyed table for every feed.
LINK_FIELDS = ("finding_key", "instance_key", "asset_group_name")
TEAM_FIELDS = (
    "findings_teams_id",
    "team_id",
    "team_name",
    "host_id",
    "finding_number",
    "scan_type",
    "finding_justification_key",
    "instance_key",
)

_PARTITION_COLUMNS = ("feed", "outcome")
_FILE_SCHEMA = (
    "file_path string, file_name string, load_timestamp timestamp_ntz, feed string"
)


def raw_table(run: Run) -> Table:
    schema = f"{_FILE_SCHEMA}, outcome string, element_count bigint, content string"
    return run.table("scan_raw", schema, _PARTITION_COLUMNS)


def keyed_table(run: Run) -> Table:
    schema = f"""
        {_FILE_SCHEMA}, outcome string, element_index int, root_used string, element_key string,
        key_member string, {", ".join(f"{name} string" for name in LINK_FIELDS)}, payload string"""
    return run.table("scan_keyed", schema, _PARTITION_COLUMNS)


def load_raw_scans(run: Run, files: DataFrame) -> DataFrame:
    """Append files with new paths to the raw table, one row per file, and return the new rows."""
    table = raw_table(run)
    element_count = F.when(F.col("outcome") == LOADED, F.coalesce("length", F.lit(0)))
    return table.append(
        filter_new_rows(route_files(files), table.read(), "file_path")
        .withColumn("length", array_length("content", "root", ROOTS))
        .withColumn("outcome", classify_file_outcome("length", without_root=LOADED))
        .withColumn("element_count", element_count.cast("bigint"))
        .drop("root", "length")
    )


def build_keyed_rows(
    files: DataFrame, feeds: Sequence[str] | None = None, older_names: bool = False
) -> DataFrame:
    """Build rows for the keyed table. With `older_names`, fall back to legacy roots and keys."""
    key_fields = {
        feed.name: feed.key_members if older_names else [feed.key]
        for feed in get_feeds(feeds)
    }

    def coalesce_keys(template: str) -> Column:
        """Apply the SQL `template` to each of the feed's key fields and coalesce the results."""
        return build_feed_case_expr(
            {
                feed: f"coalesce({', '.join(map(template.format, names))})"
                for feed, names in key_fields.items()
            }
        )

    def null_unless_loaded(col_name: str) -> str:
        return f"if(outcome = '{LOADED}', {col_name}, NULL)"

    fields = [*chain.from_iterable(key_fields.values()), *LINK_FIELDS]
    df = with_json_fields(
        flatten_files(files, feeds, older_names), fields, null_unless_loaded("payload")
    )
    key_cols = {
        "element_key": coalesce_keys("{0}"),
        "key_member": coalesce_keys("nvl2({0}, '{0}', NULL)"),
    }
    return df.withColumns(key_cols).selectExpr(
        "file_path",
        "file_name",
        "load_timestamp",
        *_PARTITION_COLUMNS,
        f"{null_unless_loaded('element_index')} AS element_index",
        f"{null_unless_loaded('root_used')} AS root_used",
        *key_cols,
        *LINK_FIELDS,
        "payload",
    )


def load_keyed_scans(
    run: Run,
    files: DataFrame,
    feeds: Sequence[str] | None = None,
    older_names: bool = False,
) -> DataFrame:
    """Overwrite the keyed partitions of `feeds` (default: all) and return the loaded elements."""
    df = build_keyed_rows(files, feeds, older_names)
    stored = keyed_table(run).replace_partitions(
        df, also_drop=lambda feed: not feeds or feed in feeds
    )
    return loaded(stored)


def recover_legacy_roots(run: Run, files: DataFrame) -> DataFrame:
    """Reload feeds whose root was renamed. `find_files_without_root` lists unrecovered files."""
    legacy_root_feeds = [feed.name for feed in FEEDS.values() if feed.older_root]
    return load_keyed_scans(run, files, legacy_root_feeds, older_names=True)


def find_files_without_root(run: Run) -> DataFrame:
    """Return the well-formed files that had no root array in the last keyed load."""
    return (
        keyed_table(run)
        .read()
        .filter(F.col("outcome") == NO_ROOT)
        .select("feed", "file_path")
    )


def repair_justification_keys(run: Run, files: DataFrame) -> tuple[DataFrame, int]:
    """Reload justifications with the legacy key as a fallback; return rows and null-key count."""
    justifications = load_keyed_scans(run, files, ["justifications"], older_names=True)
    null_key_count = justifications.filter(F.col("element_key").isNull()).count()
    log.info("%d justifications still lack a key", null_key_count)
    return justifications, null_key_count


def load_teams(run: Run, files: DataFrame) -> DataFrame:
    """Overwrite the finding assignment and team tables, and return the assignments."""
    df = elements(files, ["teams"], TEAM_FIELDS).drop("feed")
    assignments = run.table("scan_finding_teams").replace(df)
    teams = assignments.select("file_name", "load_timestamp", "team_id", "payload")
    run.table("scan_teams").replace(teams)
    return assignments
