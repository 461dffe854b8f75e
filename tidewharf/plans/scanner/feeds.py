"""Scanner feed definitions and helpers that flatten feed files into one row per array element."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.functions.json_text import (
    array_entries,
    is_object,
    unwrap_floats_sql,
    wrap_floats_sql,
)
from tidewharf.functions.text import null_if_empty
from tidewharf.operators.groups import latest_per_key
from tidewharf.sources.landing import LOADED, file_name, filter_files_by_folder, loaded

UNROUTED = "unrouted"
MALFORMED = "malformed"
NO_ROOT = "no_root"

# Deduplication order: for each key, the element that sorts last by these columns is the latest.
RECENCY_COLUMNS = ("load_timestamp", "file_path", "element_index")


@dataclass(frozen=True)
class ScanFeed:
    """A scanner export type, with any legacy root and key names from earlier scanner versions."""

    name: str
    root: str
    key: str
    older_root: str | None = None
    older_key: str | None = None

    @property
    def key_members(self) -> list[str]:
        """The key field names: the current name, then the legacy name if there is one."""
        return [self.key, self.older_key] if self.older_key else [self.key]


# Each feed is defined by its file name prefix, root array and key field.
FEEDS = {
    feed.name: feed
    for feed in (
        ScanFeed("asset", "assets", "asset_id"),
        ScanFeed("assetGroups", "assetGroups", "host_id"),
        ScanFeed("assets", "assets", "host_id"),
        ScanFeed(
            "compliance-findings", "compliance-findings", "finding_key", "findings"
        ),
        ScanFeed(
            "compliance-instances", "compliance-instances", "instance_key", "instances"
        ),
        ScanFeed("externalIssues", "externalIssues", "issue_key"),
        ScanFeed("findings", "findings", "finding_key"),
        ScanFeed(
            "instances-resolved", "instances-resolved", "instance_key", "instances"
        ),
        ScanFeed(
            "justifications",
            "justifications",
            "finding_justification_key",
            older_key="justification_key",
        ),
        ScanFeed("teams", "teams", "findings_teams_id"),
    )
}
ROOTS = {feed.root for feed in FEEDS.values()}

_FEED_PREFIX_PATTERN = f"^({'|'.join(sorted(FEEDS, key=len, reverse=True))})-"
_FILE_COLUMNS = ("file_path", "file_name", "load_timestamp", "feed")


def get_feeds(names: Sequence[str] | None) -> list[ScanFeed]:
    """Return the named feeds, or all feeds if no names are given."""
    if unknown := set(names or ()) - set(FEEDS):
        raise JobError(
            f"no such feed: {', '.join(sorted(unknown))}; there are {', '.join(FEEDS)}"
        )
    return [FEEDS[name] for name in names or FEEDS]


def build_feed_case_expr(exprs_by_feed: Mapping[str, str]) -> Column:
    """Build a CASE expression that selects the SQL expression for each row's feed."""
    cases = " ".join(
        f"WHEN '{feed}' THEN {expr}" for feed, expr in exprs_by_feed.items()
    )
    return F.expr(f"CASE feed {cases} END")


def route_files(files: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Return scanner files with `file_name`, `feed` and `root`, optionally filtered to `feeds`."""
    roots = {feed.name: f"'{feed.root}'" for feed in get_feeds(feeds)}
    routed = (
        filter_files_by_folder(files, "scanner")
        .withColumn("file_name", file_name())
        .withColumn(
            "feed",
            null_if_empty(F.regexp_extract("file_name", _FEED_PREFIX_PATTERN, 1)),
        )
        .withColumn("root", build_feed_case_expr(roots))
    )
    return routed.filter(F.col("feed").isin(*feeds)) if feeds else routed


def classify_file_outcome(parsed_col: str, without_root: str) -> Column:
    """Classify a routed file's load outcome, reparsing its content only if `parsed_col` is null."""
    return (
        F.when(F.col(parsed_col).isNotNull(), LOADED)
        .when(F.col("feed").isNull(), UNROUTED)
        .when(is_object("content"), without_root)
        .otherwise(MALFORMED)
    )


def flatten_files(
    files: DataFrame,
    feeds: Sequence[str] | None = None,
    allow_legacy_roots: bool = False,
) -> DataFrame:
    """Explode files into one row per element, with `element_index`, `payload` and `root_used`.

    A file that is unrouted, malformed or missing its root array yields one row with that `outcome`
    and its full content as the payload, so a single pass produces both loaded and quarantined rows.
    """
    selected_feeds = get_feeds(feeds)
    entries = array_entries("content", "root", (feed.root for feed in selected_feeds))
    df = route_files(files, feeds).withColumn("entries", entries)

    legacy_roots = {
        feed.name: feed.older_root for feed in selected_feeds if feed.older_root
    }
    if allow_legacy_roots and legacy_roots:
        legacy_root = build_feed_case_expr(
            {feed: f"'{root}'" for feed, root in legacy_roots.items()}
        )
        legacy_entries = array_entries("content", "root", legacy_roots.values())
        df = df.withColumn("root", F.nvl2("entries", "root", legacy_root))
        df = df.withColumn("entries", F.coalesce("entries", legacy_entries))

    return df.withColumn(
        "outcome", classify_file_outcome("entries", without_root=NO_ROOT)
    ).select(
        *_FILE_COLUMNS,
        "outcome",
        F.col("root").alias("root_used"),
        F.posexplode(F.coalesce("entries", F.array("content"))).alias(
            "element_index", "payload"
        ),
    )


def elements(
    scans: DataFrame, feeds: Sequence[str], fields: Iterable[str]
) -> DataFrame:
    """Return the feeds' elements with `fields` as string columns, skipping files with no elements.

    `scans` is either the landed files or the keyed table; the latter avoids reparsing the files.
    """
    if "payload" in scans.columns:
        df = loaded(scans).filter(F.col("feed").isin(*feeds))
        return with_json_fields(
            df.select(*_FILE_COLUMNS, "element_index", "payload"), fields
        )
    entries = array_entries("content", "root", (feed.root for feed in get_feeds(feeds)))
    exploded = F.posexplode(entries).alias("element_index", "payload")
    return with_json_fields(
        route_files(scans, feeds).select(*_FILE_COLUMNS, exploded), fields
    )


def with_json_fields(
    df: DataFrame, fields: Iterable[str], json_expr: str = "payload"
) -> DataFrame:
    """Add JSON fields as string columns: strings unchanged, other values as compact JSON."""
    names = list(dict.fromkeys(fields))
    literals = ", ".join(f"'{name}'" for name in names)
    extract_expr = (
        f"json_tuple({wrap_floats_sql(json_expr)}, {literals}) AS ({', '.join(names)})"
    )
    unwrap_exprs = (f"{unwrap_floats_sql(name)} AS {name}" for name in names)
    return df.selectExpr("*", extract_expr).selectExpr(*df.columns, *unwrap_exprs)


def get_latest_elements(
    scans: DataFrame, feed_name: str, fields: Sequence[str]
) -> DataFrame:
    """Return the key, `fields` and recency columns of a feed's latest element per non-null key."""
    latest = get_latest_elements_by_feed(scans, {feed_name: fields})
    return latest.select(
        F.col("key").alias(FEEDS[feed_name].key), *fields, *RECENCY_COLUMNS
    )


def get_latest_elements_by_feed(
    scans: DataFrame, fields_by_feed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the latest element per feed and non-null key, in a single pass.

    The result contains `feed`, `key`, all requested fields and the recency columns.
    """
    feeds = get_feeds(list(fields_by_feed))
    key = build_feed_case_expr(
        {feed.name: f"coalesce({', '.join(feed.key_members)})" for feed in feeds}
    )
    fields = list(dict.fromkeys(chain(*fields_by_feed.values())))
    df = elements(
        scans,
        list(fields_by_feed),
        chain(*(feed.key_members for feed in feeds), fields),
    )
    keyed = df.select("feed", key.alias("key"), *fields, *RECENCY_COLUMNS).dropna(
        subset="key"
    )
    return latest_per_key(keyed, ["feed", "key"], RECENCY_COLUMNS)
