"""Compare each query with its reference SQL, where available, and check its execution plans."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    FEED_SETTINGS,
    assert_same_rows,
    run_sql,
    count_column_scans,
    values,
)
from tidewharf.registry import QUERIES
from tidewharf.sql_text import has_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITH_NEW_UPDATE_IDS = {
    "account_change_queue",
    "contact_change_queue",
    "contact_month_backfill",
    "contact_seed_sample",
    "contact_sync_run",
}
QUERIES_WITH_NEW_ALERT_IDS = {"alert_insert_new", "alert_replace_upsert"}
QUERIES_WITH_CLOCK_TIMES = {"staged_load_progress"}

UNSCALABLE_PLAN_PATTERNS = {
    "join without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "window over the whole table": r"windowspecdefinition\(\S+ (ASC|DESC)",
    "row-by-row Python": r"BatchEvalPython",
}


def find_unscalable_operators(plans: list[str]) -> set[str]:
    plan_text = "\n".join(plans)
    return {
        label
        for label, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan_text)
    }


def check_and_drop_generated_values(name: str, result_df: DataFrame) -> DataFrame:
    """Validate generated IDs and timestamps, then drop or null them for the SQL comparison."""
    if name in QUERIES_WITH_NEW_UPDATE_IDS:
        ids = values(result_df, "update_id")
        assert len(set(ids)) == len(ids) and min(ids, default=1) > 0
        return result_df.drop("update_id")
    if name in QUERIES_WITH_NEW_ALERT_IDS:
        is_new = F.col("row_action") == "inserted"
        ids = values(result_df.filter(is_new), "alert_id")
        max_existing_id = max(values(result_df.filter(~is_new), "alert_id"), default=0)
        assert len(set(ids)) == len(ids) and all(
            new_id > max_existing_id for new_id in ids
        )
        return result_df.withColumn("alert_id", F.when(~is_new, F.col("alert_id")))
    if name in QUERIES_WITH_CLOCK_TIMES:
        assert all(values(result_df, "recorded_at"))
        return result_df.drop("recorded_at")
    return result_df


def check_against_sql(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(
        check_and_drop_generated_values(name, result_df), run_sql(data_dir, name)
    )


@pytest.fixture(scope="module")
def sample_run(request, spark, event_log, data_dir) -> SimpleNamespace:
    """Check the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_sample_tables"
    ]
    query_names = (
        dict.fromkeys(test.callspec.params["name"] for test in tests)
        or QUERIES_WITH_SQL
    )
    with event_log.plans(spark) as plans, ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(check_against_sql, spark, data_dir, name)
            for name in query_names
        }
    return SimpleNamespace(checks=futures, plans=plans)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(sample_run, name):
    sample_run.checks[name].result()


def test_plans_have_no_unscalable_operators(sample_run):
    assert sample_run.plans and not find_unscalable_operators(sample_run.plans)


@pytest.mark.parametrize(
    "name, column",
    [
        ("vuln_exposure_mart", "content"),
        ("vuln_backlog_trend", "content"),
        ("claim_role_activity", "claim_id"),
        ("parcel_tariff_costs", "weight_grams"),
    ],
)
def test_large_table_is_scanned_once(spark, event_log, data_dir, name, column):
    with event_log.plans(spark) as plans:
        QUERIES[name](spark, data_dir).toArrow()
    assert count_column_scans(column, plans) == 1


def test_unscalable_operators_are_detected(spark, event_log):
    with event_log.plans(spark) as plans:
        spark.range(3).crossJoin(spark.range(3)).count()
        spark.range(3).selectExpr("row_number() OVER (ORDER BY id)").collect()
    assert find_unscalable_operators(plans) == {
        "join without a key",
        "window over the whole table",
    }


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_empty_tables(spark, sandbox, name):
    sandbox.fill(ref_codes=FEED_SETTINGS)
    check_against_sql(spark, sandbox.data_dir, name)
