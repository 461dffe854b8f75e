"""Helpers for building small test inputs and comparing results."""

import json
import os
import re
import threading
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewharf.operators.dispatch import Request, Response, Sender
from tidewharf.plans.drills import PlannedStop
from tidewharf.run import Run
from tidewharf.sources.inputs import SCHEMAS
from tidewharf.sql_text import load_sql

RUN_TIME = datetime(2026, 1, 1)
FEED_SETTINGS = [
    {
        "code_set": "feed",
        "code": code,
        "name": name,
        "feed": {"app": "MARKETING", "url": url},
    }
    for code, name, url in [
        (1, "CONTACT", "https://crm.invalid/contact"),
        (2, "ACCOUNT", "https://crm.invalid/account"),
    ]
]


class Sandbox:
    """An isolated test environment with input tables to populate and an empty warehouse."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data_dir = str(base_dir / "data")
        self.run = Run(spark, self.data_dir, str(base_dir / "warehouse"), RUN_TIME)
        self._request_notes = base_dir / "requests.jsonl"
        self._request_notes.touch()
        Path(self.data_dir).mkdir()
        self.fill(**{name: [] for name in SCHEMAS})

    def fill(self, **tables: list[dict]) -> Run:
        """Overwrite input tables with the given rows; omitted columns are null."""
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            assert all(set(row) <= set(schema.names) for row in rows)
            pq.write_table(
                pa.Table.from_pylist(rows, schema), self.run.inputs.path(name)
            )
        return self.run

    def files(
        self, contents: dict[str, str], timestamp: datetime = datetime(2025, 6, 1)
    ) -> DataFrame:
        """Build a `landed_files` DataFrame from a mapping of paths to contents."""
        rows = [(path, timestamp, content) for path, content in contents.items()]
        return create_df(self.spark, SCHEMAS["landed_files"], rows)

    def recording(self, sender: Sender) -> Sender:
        """Wrap `sender` to record each request for `requests_sent`."""
        log_path = self._request_notes

        def send(request: Request) -> Response:
            with log_path.open("a") as file:
                file.write(json.dumps(request) + "\n")
            return sender(request)

        return send

    def requests_sent(self) -> list[Request]:
        return [
            Request(*json.loads(line))
            for line in self._request_notes.read_text().splitlines()
        ]

    def keys_sent(self) -> list[str]:
        return sorted(request.key for request in self.requests_sent())


class EventLog:
    """Reader for Spark's event log, which includes plans for a job's writes and checkpoints."""

    def __init__(self, log_dir: Path):
        self._folder = log_dir
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }

    def plans(self, spark: SparkSession):
        """Capture each action's physical plan in a list populated on context exit."""
        return self._events(spark, b"SQLExecutionStart", "physicalPlanDescription")

    def stage_attempts(self, spark: SparkSession):
        """Capture each task's zero-based stage attempt ID in a list populated on context exit."""
        return self._events(spark, b"TaskEnd", "Stage Attempt ID")

    @contextmanager
    def work(self, spark: SparkSession):
        """Yield a counter of rows `read`, `shuffled` and `written`, populated on context exit.

        `shuffled_bytes` is the size of the shuffled rows on disk.
        """
        totals = Counter()
        with self._events(spark, b"TaskEnd", "Task Metrics") as task_metrics:
            yield totals
        for metrics in filter(None, task_metrics):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals["written"] += metrics["Output Metrics"]["Records Written"]

    @contextmanager
    def _events(self, spark: SparkSession, event_type: bytes, field: str):
        [log_path] = self._folder.glob("*.inprogress")
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        captured = []
        listener_bus.waitUntilEmpty()
        with log_path.open("rb") as log_file:
            log_file.seek(0, os.SEEK_END)
            yield captured
            listener_bus.waitUntilEmpty()
            complete_lines = (
                line
                for line in log_file
                if event_type in line[:100] and line.endswith(b"\n")
            )
            captured += (json.loads(line).get(field) for line in complete_lines)


def count_column_scans(column: str, plans: list[str]) -> int:
    """Count the file scans in `plans` that read a column with the given name."""
    return sum(len(re.findall(rf"ReadSchema: .*[<,]{column}:", plan)) for plan in plans)


@contextmanager
def outage(owner: type, method: str, when=lambda *args, **kwargs: True):
    """Simulate a crash by injecting a failure into `method`; assert that the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise PlannedStop("planned outage")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned outage"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, pause: float):
    """Simulate executor loss by repeatedly dropping all shuffle output while the block runs.

    Losses are at least `pause` seconds apart. Each job is affected at most once, since Spark aborts
    a stage after repeated failures.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def drop_shuffle_output() -> None:
        affected_jobs = set()
        while not stop_event.wait(0.005):
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and active_jobs.isdisjoint(affected_jobs):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs |= active_jobs
                stop_event.wait(pause)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        dict(zip(schema.names, row if len(schema) > 1 else [row])) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as bare values for a single column, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run a stored SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    scalar_columns = [
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [actual[name].type for name in scalar_columns] == [
        expected[name].type for name in scalar_columns
    ]
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, t.to_pylist())) for t in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:2]}, missing {missing[:2]}"


def assert_survives_lost_shuffles(
    spark: SparkSession, event_log: EventLog, query
) -> None:
    """Assert that `query()` results are unchanged by shuffle loss.

    Drop shuffle output at increasing frequency until a stage is retried.
    """
    baseline = values(query())
    for pause in (0.4, 0.1, 0, 0, 0):
        with event_log.stage_attempts(spark) as attempts, losing_shuffles(spark, pause):
            assert values(query()) == baseline
        if any(attempts):
            return
    pytest.fail("no stage was hit by a loss")


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _nulls_first_key(value):
    if isinstance(value, tuple | list):
        return (True, [_nulls_first_key(item) for item in value])
    return (value is not None, value)
