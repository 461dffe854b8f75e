"""Gap-based sessionization across all rows of a table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.times import EPOCH, seconds_between, timestamp_literal
from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.operators.numbering import add_preceding_max


def with_session_start(
    df: DataFrame, time_col: str, gap: timedelta, output_col: str
) -> DataFrame:
    """Add each row's session start time. Inactivity longer than `gap` ends a session.

    There is no partition key, so rows are first aggregated into time buckets of width `gap`. All
    rows in a bucket belong to one session, which can only continue from the bucket directly before.
    """
    bucket = F.floor(
        seconds_between(timestamp_literal(EPOCH), F.col(time_col))
        / int(gap.total_seconds())
    )
    df = df.withColumn("_bucket", bucket.cast("bigint"))
    bucket_bounds = df.groupBy("_bucket").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    prev_ends = bucket_bounds.select(
        (F.col("_bucket") + 1).alias("_bucket"), F.col("last").alias("before")
    )
    is_new_session = F.col("before").isNull() | (
        F.col("first") > F.col("before") + F.lit(gap)
    )
    session_boundaries = bucket_bounds.join(prev_ends, "_bucket", "left").select(
        "_bucket", F.when(is_new_session, F.col("first")).alias("opened")
    )
    buckets, bucket_count = add_preceding_max(
        session_boundaries, ["_bucket"], "opened", "opened_before"
    )
    session_starts = buckets.select(
        "_bucket", F.coalesce("opened", "opened_before").alias(output_col)
    )
    session_starts = broadcast_if_small(session_starts, bucket_count)
    return join_dimension(df, session_starts, "_bucket", "inner").drop("_bucket")
