"""Feed health metrics computed from the queue and the response log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.times import day_of, seconds_between, timestamp_literal
from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.operators.numbering import add_preceding_max
from tidewharf.operators.sessions import with_session_start
from tidewharf.plans.feed.ledger import INITIAL_HIGH_WATER_MARK
from tidewharf.plans.feed.responses import (
    OK,
    UNAUTHORIZED,
    has_status,
    is_acknowledgement,
)

OUTAGE_GAP = timedelta(minutes=10)
LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def reconcile_deliveries(queue: DataFrame, response_log: DataFrame) -> DataFrame:
    """Return the delivery state of every update in either the queue or the response log."""
    acknowledged_at = F.when(is_acknowledgement(), F.col("row_cre_dt"))
    response_stats = (
        response_log.filter(F.col("update_id").isNotNull())
        .distinct()
        .select("update_id", acknowledged_at.alias("acknowledged_at"))
        .groupBy("update_id")
        .agg(
            F.count("*").alias("responses"),
            F.count("acknowledged_at").alias("acknowledgements"),
            F.min("acknowledged_at").alias("first_ack_at"),
        )
    )
    delivery_state = (
        F.when(F.col("is_queued").isNull(), "unknown_update")
        .when(F.col("responses") == 0, "never_sent")
        .when(F.col("acknowledgements") == 0, "unacknowledged")
        .when(F.col("acknowledgements") == 1, "delivered")
        .otherwise("delivered_again")
    )
    return (
        queue.select("update_id", "contactid", F.lit(True).alias("is_queued"))
        .join(response_stats, "update_id", "full")
        .fillna(0, ["responses", "acknowledgements"])
        .withColumn("delivery_state", delivery_state)
        .drop("is_queued")
    )


def find_late_arriving_rows(queue: DataFrame) -> DataFrame:
    """Return rows committed after a nightly feed's high-water mark reached their creation time."""
    rows = queue.select(
        "update_id",
        "contactid",
        "row_cre_dt",
        F.date_add(day_of("committed_at"), 1).alias("first_run"),
    )
    nightly_runs = rows.groupBy("first_run").agg(F.max("row_cre_dt").alias("newest"))
    high_water_marks, run_count = add_preceding_max(
        nightly_runs, ["first_run"], "newest", "mark"
    )
    high_water_marks = high_water_marks.withColumn(
        "mark_before", F.coalesce("mark", timestamp_literal(INITIAL_HIGH_WATER_MARK))
    )
    return (
        join_dimension(
            rows, broadcast_if_small(high_water_marks, run_count), "first_run", "inner"
        )
        .filter(F.col("row_cre_dt") <= F.col("mark_before"))
        .select(*rows.columns, "mark_before")
    )


def detect_token_outages(
    response_log: DataFrame, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Sessionize 401 responses into outages, counting responses and affected updates for each."""
    auth_failures = (
        response_log.filter(has_status(UNAUTHORIZED))
        .distinct()
        .select("update_id", "row_cre_dt")
    )
    return (
        with_session_start(auth_failures, "row_cre_dt", gap, "started_at")
        .groupBy("started_at")
        .agg(
            F.max("row_cre_dt").alias("ended_at"),
            F.count("*").alias("responses"),
            F.count_distinct("update_id").alias("updates_hit"),
        )
    )


def compute_daily_latency_quantiles(
    queue: DataFrame, response_log: DataFrame
) -> DataFrame:
    """Return approximate quantiles of the latency to the first 200 response, by enqueue date."""
    ok_responses = response_log.filter(has_status(OK)).selectExpr(
        "update_id", "row_cre_dt AS answered_at"
    )
    queued_updates = queue.selectExpr("update_id", "row_cre_dt AS queued_at")
    latency = seconds_between(F.col("queued_at"), F.min("answered_at")).cast("double")
    quantiles = F.percentile_approx(
        "latency", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_dimension(ok_responses, queued_updates, "update_id", "inner")
        .filter(F.col("answered_at") >= F.col("queued_at"))
        .groupBy("update_id", "queued_at")
        .agg(latency.alias("latency"))
        .groupBy(day_of("queued_at").alias("queue_date"))
        .agg(
            F.count("*").alias("answered"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
