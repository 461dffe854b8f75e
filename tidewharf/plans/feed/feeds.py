"""Strategies for delivering a load's queue rows to the CRM."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.operators.dispatch import DeliverySettings
from tidewharf.plans.entities import Entity
from tidewharf.plans.feed.audit import SendStep, audit_log, send_and_log
from tidewharf.plans.feed.ledger import Ledger, Load
from tidewharf.plans.feed.progress import Progress, ProgressLog
from tidewharf.plans.feed.queue import Batch, filter_committed_before, queue_table
from tidewharf.plans.feed.requests import (
    build_chunk_requests,
    build_record_requests,
    build_wave_requests,
)
from tidewharf.plans.feed.responses import body_as_json, is_acknowledgement
from tidewharf.run import Run

log = logging.getLogger(__name__)

# Placeholder audit row for a chunked load with no records to send.
EMPTY_LOAD_ROW = """
    0L AS chunk_nbr, 0 AS record_count, '[]' AS request_json, 204 AS response_status,
    'No records to update' AS response_json"""


class LoadFailedError(JobError):
    """Raised when a strict load has unacknowledged records. The load stays open."""


@dataclass(frozen=True)
class Feed(ABC):
    """Delivers the queue rows after the high-water mark as one load, tracked in the ledger."""

    run: Run
    entity: Entity

    @cached_property
    def ledger(self) -> Ledger:
        return Ledger(self.run, self.entity)

    def send(self, resume: bool = False, as_of: datetime | None = None) -> Load:
        """Open, deliver and close a load, limited to rows committed before `as_of` if given.

        Raises `LoadInProgress` if another load is open. If that load's run has stopped, pass
        `resume` to finish it instead, with the same load number and rows.
        """
        queue = queue_table(self.run, self.entity).read()
        load = self.ledger.open_load() if resume else None
        if load is None:
            load = self.ledger.open(filter_committed_before(queue, as_of))
        self.deliver(load, load.rows(queue))
        return self._close(load)

    @abstractmethod
    def deliver(self, load: Load, rows: DataFrame) -> None:
        """Deliver a load's rows. Implementations must skip work recorded by an earlier call."""

    def _close(self, load: Load) -> Load:
        log.info(
            "%s load %d passed on %d rows",
            self.entity.name,
            load.load_nbr,
            load.row_count,
        )
        return self.ledger.close(load)


@dataclass(frozen=True)
class RequestFeed(Feed):
    """Base class for feeds that send requests, logging requests and progress by load number."""

    delivery: DeliverySettings
    on_progress: Callable[[Progress], object] | None = field(default=None, kw_only=True)

    @cached_property
    def _progress_log(self) -> ProgressLog:
        return ProgressLog(self.run, self.entity)

    def _send(
        self,
        load: Load,
        requests: DataFrame,
        suffix: str = "",
        positions: Sequence[int] | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        def record_progress(step: SendStep) -> None:
            progress = self._progress_log.record(load.load_nbr, step, load.row_count)
            if progress and self.on_progress:
                self.on_progress(progress)

        return send_and_log(
            self.run,
            self.entity,
            requests,
            self.delivery,
            _send_id(load) + suffix,
            at_most=load.row_count,
            after_step=record_progress,
            positions=positions,
            load_nbr=_load_nbr(load),
            **extra_columns,
        )


class RecordFeed(RequestFeed):
    """Sends one request per record and closes the load regardless of the responses."""

    def send_newest(self, batch: Batch) -> Load:
        """Send `batch` without a queue scan. It must be exactly the rows past the high-water mark."""
        load = self.ledger.open(batch.rows, batch.extent)
        self.deliver(load, batch.rows, batch.update_ids)
        return self._close(load)

    def deliver(
        self, load: Load, rows: DataFrame, update_ids: range | None = None
    ) -> None:
        if load.row_count:
            self._send(
                load, build_record_requests(rows, self.entity), positions=update_ids
            )


class StrictFeed(RequestFeed):
    """Sends one request per record and closes the load only when all records are acknowledged.

    The open load blocks later loads. Resuming it sends only the unacknowledged records.
    """

    def deliver(self, load: Load, rows: DataFrame) -> None:
        if not load.row_count:
            return
        audit_table = audit_log(self.run, self.entity)
        acknowledged_rows = audit_table.read().filter(
            (F.col("load_nbr") == load.load_nbr) & is_acknowledgement()
        )
        pending_rows = rows.join(acknowledged_rows, "update_id", "left_anti")
        pending_load = replace(load, row_count=pending_rows.count())
        audit_rows = self._send(
            pending_load,
            build_record_requests(pending_rows, self.entity),
            f"-after-{audit_table.version}",
        )
        if failure_count := audit_rows.filter(~is_acknowledgement()).count():
            raise LoadFailedError(
                f"{failure_count} records of load {load.load_nbr} were not accepted"
            )


@dataclass(frozen=True)
class BatchedFeed(RequestFeed):
    """Sends one request per record, in batches split into waves of `delivery.max_parallel`.

    Each record is logged once, with its final response as JSON. The load closes even if records
    fail; failures are picked up from the audit log later. `contexts` (`update_id`, `context`)
    provides per-update values that the sender needs.
    """

    batch_size: int = 2000
    contexts: DataFrame | None = None

    def __post_init__(self) -> None:
        if min(self.batch_size, self.delivery.max_parallel) < 1:
            raise JobError(
                "batches need a size and a limit on parallel requests of at least 1"
            )

    def deliver(self, load: Load, rows: DataFrame) -> None:
        if not load.row_count:
            return
        requests = build_wave_requests(
            rows, self.entity, self.batch_size, self.delivery.max_parallel
        )
        if self.contexts is not None:
            requests = requests.join(self.contexts, "update_id", "left")
        self._send(load, requests, response_json=body_as_json())


@dataclass(frozen=True)
class ChunkFeed(RequestFeed):
    """Sends one request per chunk of records. An empty load writes a placeholder audit row."""

    chunk_size: int = 200

    def deliver(self, load: Load, rows: DataFrame) -> None:
        if load.row_count:
            self._send(load, build_chunk_requests(rows, self.entity, self.chunk_size))
        else:
            placeholder = self.run.spark.sql(f"SELECT {EMPTY_LOAD_ROW}")
            placeholder = self.run.stamp(
                placeholder.withColumn("load_nbr", _load_nbr(load))
            )
            audit_log(self.run, self.entity).append(placeholder, _send_id(load))


def _send_id(load: Load) -> str:
    return f"load-{load.load_nbr}"


def _load_nbr(load: Load) -> Column:
    return F.expr(f"{load.load_nbr}L")
