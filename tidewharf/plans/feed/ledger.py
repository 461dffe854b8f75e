"""Load ledger that tracks the queue window and status of each incremental load."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.groups import latest_per_key
from tidewharf.plans.entities import Entity
from tidewharf.run import Run
from tidewharf.sources.journal import Entry

INITIAL_HIGH_WATER_MARK = datetime(1990, 1, 1)
OPEN, CLOSED = 0, 1
# Aggregate expressions that compute `QueueStats` over queue rows.
QUEUE_STATS_EXPRS = ("max(row_cre_dt)", "max(committed_at)", "count(*)")

_SCHEMA = """
    load_nbr bigint, delta_start timestamp_ntz, delta_end timestamp_ntz,
    seen_through timestamp_ntz, row_count bigint, load_start timestamp_ntz,
    load_end timestamp_ntz, load_status int, row_cre_usr_id string"""
_TIMESTAMP_FIELDS = (
    "delta_start",
    "delta_end",
    "seen_through",
    "load_start",
    "load_end",
)


class LoadInProgress(JobError):
    """Raised when an earlier load is still open and must be resumed or closed first."""


class QueueStats(NamedTuple):
    """Latest creation time, latest commit time and row count for a set of queue rows."""

    newest: datetime | None
    seen_through: datetime | None
    row_count: int


@dataclass(frozen=True)
class Load:
    """A ledger row. `seen_through` is the latest commit time visible when the load was opened."""

    load_nbr: int
    delta_start: datetime
    delta_end: datetime
    seen_through: datetime | None
    row_count: int
    load_start: datetime
    load_end: datetime | None
    load_status: int
    row_cre_usr_id: str

    def rows(self, queue: DataFrame) -> DataFrame:
        """Return this load's queue rows. Later commits do not change the result."""
        if not self.row_count:
            return queue.limit(0)
        created_at = F.col("row_cre_dt")
        return queue.filter(
            (created_at > timestamp_literal(self.delta_start))
            & (created_at <= timestamp_literal(self.delta_end))
            & (F.col("committed_at") <= timestamp_literal(self.seen_through))
        )


class Ledger:
    """Tracks an entity's loads. At most one can be open, even if runs start concurrently."""

    def __init__(self, run: Run, entity: Entity):
        self._run = run
        self._journal = run.journal(entity.table_name("load_ledger"))

    def read(self) -> DataFrame:
        """Return the latest ledger entry for each load."""
        entries = self._journal.read(_SCHEMA)
        return latest_per_key(entries, ["load_nbr"], ["entry_nbr"]).drop("entry_nbr")

    def latest(self) -> Load | None:
        return _parse_load(self._journal.latest())

    def open_load(self) -> Load | None:
        load = self.latest()
        return load if load and load.load_status == OPEN else None

    def mark(self) -> datetime:
        """Return the high-water mark: the maximum `delta_end` across closed loads."""
        return _get_high_water_mark(self.latest())

    def covered_through(self) -> datetime:
        """Return the high-water mark that will apply once any open load is closed."""
        load = self.latest()
        return (
            max(load.delta_start, load.delta_end) if load else INITIAL_HIGH_WATER_MARK
        )

    def open(self, queue: DataFrame, stats: QueueStats | None = None) -> Load:
        """Open a new load covering the rows of `queue` after the high-water mark.

        Pass precomputed `stats` for those rows to avoid scanning them.
        """
        entry = self._journal.latest()
        previous_load = _parse_load(entry)
        if previous_load and previous_load.load_status == OPEN:
            raise LoadInProgress(
                f"load {previous_load.load_nbr} has been open since {previous_load.load_start}; "
                "if its run has stopped, resume or close it"
            )
        high_water_mark = _get_high_water_mark(previous_load)
        if not (stats and stats.row_count and stats.newest > high_water_mark):
            stats = (
                queue.filter(F.col("row_cre_dt") > timestamp_literal(high_water_mark))
                .selectExpr(*QUEUE_STATS_EXPRS)
                .first()
            )
        max_created_at, max_committed_at, row_count = stats
        load = Load(
            load_nbr=previous_load.load_nbr + 1 if previous_load else 1,
            delta_start=high_water_mark,
            delta_end=max_created_at
            or queue.agg(F.max("row_cre_dt")).first()[0]
            or self._run.at,
            seen_through=max_committed_at,
            row_count=row_count,
            load_start=self._run.at,
            load_end=None,
            load_status=OPEN,
            row_cre_usr_id=self._run.user,
        )
        self._journal.add(asdict(load), after=entry)
        return load

    def close(self, load: Load) -> Load:
        """Close the open load, advancing the high-water mark to its `delta_end`."""
        entry = self._journal.latest()
        if load.load_status != OPEN or _parse_load(entry) != load:
            raise ValueError(f"load {load.load_nbr} is not the open load")
        closed_load = replace(load, load_status=CLOSED, load_end=self._run.at)
        self._journal.add(asdict(closed_load), after=entry)
        return closed_load


def close_open_load(run: Run, entity: Entity) -> Load | None:
    """Force-close any open load, skipping its undelivered rows to unblock later loads."""
    ledger = Ledger(run, entity)
    load = ledger.open_load()
    return ledger.close(load) if load else None


def _get_high_water_mark(load: Load | None) -> datetime:
    if load is None:
        return INITIAL_HIGH_WATER_MARK
    return (
        load.delta_start
        if load.load_status == OPEN
        else max(load.delta_start, load.delta_end)
    )


def _parse_load(entry: Entry | None) -> Load | None:
    if entry is None:
        return None
    values = {field.name: entry[field.name] for field in fields(Load)}
    timestamps = {
        name: datetime.fromisoformat(entry[name])
        for name in _TIMESTAMP_FIELDS
        if entry[name]
    }
    return Load(**values | timestamps)
