"""Track load progress so operators can tell whether an open load is running or has stalled."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidewharf.plans.entities import Entity
from tidewharf.plans.feed.audit import SendStep
from tidewharf.plans.feed.ledger import Ledger
from tidewharf.run import Run
from tidewharf.sources.journal import Entry

log = logging.getLogger(__name__)

_SCHEMA = """
    load_nbr bigint, part_nbr int, sent_rows bigint, failed_rows bigint, remaining_rows bigint,
    recorded_at timestamp_ntz"""


class Progress(NamedTuple):
    """A load's cumulative counts through a given part. `recorded_at` is wall-clock time in UTC."""

    load_nbr: int
    part_nbr: int
    sent_rows: int
    failed_rows: int
    remaining_rows: int
    recorded_at: datetime


class ProgressLog:
    """Stores one entry for each part of a load, after that part's audit rows are written."""

    def __init__(self, run: Run, entity: Entity):
        self._journal = run.journal(entity.table_name("load_progress"))

    def read(self) -> DataFrame:
        return self._journal.read(_SCHEMA).drop("entry_nbr")

    def latest(self) -> Progress | None:
        entry = self._journal.latest()
        return entry and _parse_progress(entry)

    def record(
        self, load_nbr: int, step: SendStep, rows_to_send: int
    ) -> Progress | None:
        """Record a logged step's progress toward `rows_to_send`; return None if already recorded."""
        latest_entry = self._journal.latest()
        previous = {"part_nbr": 0, "sent_rows": 0, "failed_rows": 0, "send_id": None}
        if latest_entry and latest_entry["load_nbr"] == load_nbr:
            previous = latest_entry
        if previous["send_id"] == step.send_id:
            if previous["step_nbr"] >= step.step_nbr:
                return None
            rows_to_send = previous["remaining_rows"]

        sent_count, accepted_count = step.record_counts()
        progress = Progress(
            load_nbr,
            part_nbr=previous["part_nbr"] + 1,
            sent_rows=previous["sent_rows"] + sent_count,
            failed_rows=previous["failed_rows"] + sent_count - accepted_count,
            remaining_rows=rows_to_send - sent_count,
            recorded_at=datetime.now(UTC).replace(tzinfo=None),
        )
        step_key = {"send_id": step.send_id, "step_nbr": step.step_nbr}
        self._journal.add(progress._asdict() | step_key, after=latest_entry)
        return progress


def get_open_load_progress(run: Run, entity: Entity) -> Progress | None:
    """Log and return the open load's latest progress, or None if no load is open.

    A load with no recorded progress is reported as part 0 at its start time.
    """
    load = Ledger(run, entity).open_load()
    progress = ProgressLog(run, entity).latest()
    if load is None:
        log.info("no %s load is open", entity.name)
        return None
    if progress is None or progress.load_nbr != load.load_nbr:
        progress = Progress(load.load_nbr, 0, 0, 0, load.row_count, load.load_start)
    log.info(
        "load %d, part %d: %d rows sent, %d failed, %d remaining, as of %s", *progress
    )
    return progress


def _parse_progress(entry: Entry) -> Progress:
    values = {name: entry[name] for name in Progress._fields}
    return Progress(
        **values | {"recorded_at": datetime.fromisoformat(entry["recorded_at"])}
    )
