"""Data quality checks and schema profiling for scanner exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.functions.aggregates import sum_counts
from tidewharf.functions.json_text import (
    is_object,
    json_type,
    strip_string_prefix,
    prefix_strings_sql,
)
from tidewharf.plans.scanner.feeds import (
    FEEDS,
    elements,
    build_feed_case_expr,
    route_files,
)

_COMPLIANCE_FEEDS = ("compliance-findings", "compliance-instances")


def audit_key_integrity(scans: DataFrame) -> DataFrame:
    """Count missing keys, distinct keys, and orphaned finding and host references per feed.

    Each element's primary and foreign keys are unpivoted into rows. Grouping these rows by key
    checks all references at once, so the files are parsed only once and no join is needed.
    """
    primary_key = build_feed_case_expr({feed.name: feed.key for feed in FEEDS.values()})
    findings_feed = F.when(
        F.col("feed").isin(*_COMPLIANCE_FEEDS), "compliance-findings"
    )
    key_fields = [feed.key for feed in FEEDS.values()] + ["finding_key", "host_id"]
    unpivoted = elements(scans, list(FEEDS), key_fields).select(
        "feed",
        F.stack(
            F.lit(3),
            *(F.lit("own"), F.col("feed"), primary_key),
            *(
                F.lit("finding"),
                findings_feed.otherwise("findings"),
                F.col("finding_key"),
            ),
            *(F.lit("host"), F.lit("asset"), F.col("host_id")),
        ).alias("role", "key_feed", "key"),
    )
    role = F.col("role")
    row_count = F.col("count")
    has_key = F.col("key").isNotNull()
    is_primary = role == "own"
    # After aggregation, a key has at most one row per feed and role, so partitions stay small.
    is_known = F.max(is_primary).over(Window.partitionBy("key_feed", "key"))
    key_counts = (
        unpivoted.filter(is_primary | has_key).groupBy(*unpivoted.columns).count()
    )
    is_orphan = ~F.col("is_known")
    return (
        key_counts.withColumn("is_known", is_known)
        .groupBy("feed")
        .agg(
            sum_counts(F.when(is_primary, row_count)).alias("elements"),
            sum_counts(F.when(is_primary & ~has_key, row_count)).alias("missing_keys"),
            F.count_if(is_primary & has_key).alias("distinct_keys"),
            sum_counts(F.when((role == "finding") & is_orphan, row_count)).alias(
                "unknown_findings"
            ),
            sum_counts(F.when((role == "host") & is_orphan, row_count)).alias(
                "unknown_hosts"
            ),
        )
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count field occurrences by feed, root and JSON type, with first and last load times.

    Duplicate field names within an object are counted separately.
    """

    def explode_json(col_name: str, expected_type: str, schema: str) -> Column:
        return F.explode(
            F.when(json_type(col_name) == expected_type, F.from_json(col_name, schema))
        )

    document = F.when(is_object("content"), F.expr(prefix_strings_sql("content")))
    roots = F.explode(F.from_json(document, "map<string, string>"))
    entries = explode_json("root", "array", "array<string>")
    fields = explode_json("entry", "object", "map<string, string>")
    name_cols = [
        strip_string_prefix(name).alias(name) for name in ("root_name", "member_name")
    ]
    return (
        route_files(files, list(FEEDS))
        .select("feed", "load_timestamp", roots.alias("root_name", "root"))
        .select("feed", "load_timestamp", "root_name", entries.alias("entry"))
        .select(
            "feed", "load_timestamp", "root_name", fields.alias("member_name", "value")
        )
        .groupBy("feed", *name_cols, json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
    )
