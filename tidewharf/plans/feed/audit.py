"""Audit log and request delivery with exactly-once logging."""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewharf.operators.dispatch import (
    DISPATCH_SPARK_CONF,
    DeliverySettings,
    dispatch,
    pause,
)
from tidewharf.operators.numbering import add_row_numbers
from tidewharf.plans.entities import CONTACT, Entity
from tidewharf.plans.feed.queue import bootstrap_contact_queue
from tidewharf.run import Run
from tidewharf.session import session_settings
from tidewharf.sources.journal import Entry
from tidewharf.sources.scratch import materialize
from tidewharf.sources.table import Table

_SCHEMA = """
    send_id string, load_nbr bigint, update_id bigint, accountid string, contactid string,
    batch_nbr bigint, wave_nbr int, chunk_nbr bigint, page_nbr bigint, first_update_id bigint,
    record_count int, request_key string, request_json string, tries int, response_status int,
    response_json string, row_cre_dt timestamp_ntz, row_cre_usr_id string"""
_RECORD_COUNTS = """
    struct(
        coalesce(sum(record_count), 0) AS sent,
        coalesce(sum(if(response_status BETWEEN 200 AND 299, record_count, 0)), 0) AS accepted
    ) AS records"""
# Each step's bounds trigger new whole-stage codegen, which takes longer than running a small step.
_SMALL_STEP_THRESHOLD = 20_000
_SMALL_STEP_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}


class SendStep(NamedTuple):
    """One step of a send and its audit rows. `observed` holds metrics only if newly sent."""

    send_id: str
    step_nbr: int
    logged: DataFrame
    observed: Observation | None = None

    def record_counts(self) -> tuple[int, int]:
        """Return the sent and accepted record counts."""
        if self.observed:
            return self.observed.get["records"]
        return self.logged.selectExpr(_RECORD_COUNTS).first()["records"]


def audit_log(run: Run, entity: Entity) -> Table:
    """Return the request/response audit table. Columns unused by a request type are null."""
    return run.table(entity.table_name("audit_log"), _SCHEMA)


def bootstrap_feed_history(run: Run) -> None:
    """Seed the contact queue from update_queue and its audit log from response_log."""
    bootstrap_contact_queue(run)
    audit_log(run, CONTACT).start_from(run.inputs.path("response_log"))


def send_and_log(
    run: Run,
    entity: Entity,
    requests: DataFrame,
    delivery: DeliverySettings,
    send_id: str,
    at_most: int | None = None,
    after_step: Callable[[SendStep], object] = lambda step: None,
    positions: Sequence[int] | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Send the requests not yet logged under `send_id`, and log them with `extra_columns` added.

    Requests are sent and logged in `position` order, in steps of `delivery.step_size`, so an
    interruption or a lost executor replays at most one step. Step boundaries are persisted on the
    first attempt and reused on restart.

    `at_most` is an upper bound on the number of requests and avoids a count. Pass `positions` if
    the source rows are stored in a known position order. This skips the row numbering and the
    sorted copy, leaving a single Spark job per step.
    """
    step_size = delivery.step_size

    def compute_boundaries() -> Entry:
        if positions is not None:
            return {"ends": list(positions[step_size - 1 : -1 : step_size])}
        max_count = requests.count() if at_most is None else at_most
        return {
            "ends": (
                _get_step_boundaries(requests, step_size)
                if max_count > step_size
                else []
            )
        }

    audit_table, labels = audit_log(run, entity), []
    audit_columns = {"send_id": F.lit(send_id), **extra_columns, **run.stamps}
    spark_conf = DISPATCH_SPARK_CONF | (
        _SMALL_STEP_SETTINGS if step_size <= _SMALL_STEP_THRESHOLD else {}
    )
    boundaries = get_or_create_send_state(
        run, entity, f"{send_id}-steps", compute_boundaries
    )["ends"]
    if boundaries and positions is None:
        requests = materialize(requests.repartitionByRange("position"))
    for step_nbr, (lower, upper) in enumerate(pairwise([None, *boundaries, None]), 1):
        step_rows = (
            requests if lower is None else requests.filter(f"position > {lower}")
        )
        step_rows = (
            step_rows if upper is None else step_rows.filter(f"position <= {upper}")
        )
        labels.append(label := f"{send_id}-step-{step_nbr}")
        if step_nbr > 1 and not audit_table.has(label):
            pause(delivery.batch_pause)
        responses = dispatch(step_rows, delivery).withColumns(audit_columns)
        with session_settings(requests.sparkSession, spark_conf):
            audit_rows, observation = _log_idempotently(audit_table, responses, label)
        after_step(SendStep(send_id, step_nbr, audit_rows, observation))
    return audit_table.rows_of_all(labels) if boundaries else audit_rows


def get_or_create_send_state(
    run: Run, entity: Entity, name: str, create_state: Callable[[], Entry]
) -> Entry:
    """Return a send's persisted state, calling `create_state` only on the first attempt."""
    journal = run.journal(
        f"{entity.table_name('sends')}/{re.sub(r'[^A-Za-z0-9]', '-', name)}"
    )
    return journal.latest() or journal.add(create_state(), after=None)


def _log_idempotently(
    audit_table: Table, responses: DataFrame, label: str
) -> tuple[DataFrame, Observation | None]:
    """Append once per label. Return its audit rows, plus their counts if this call wrote them."""
    observation, written_labels = Observation(), []
    observed_responses = responses.observe(observation, F.expr(_RECORD_COUNTS))
    audit_rows = audit_table.append(
        observed_responses, label, lambda: written_labels.append(label)
    )
    return audit_rows, observation if written_labels else None


def _get_step_boundaries(requests: DataFrame, size: int) -> list[int]:
    """Return the inclusive end position of each step, excluding the final step."""
    numbered, request_count = add_row_numbers(
        requests.select("position"), ["position"], "nbr"
    )
    is_boundary = (F.col("nbr") % size == 0) & (F.col("nbr") < request_count)
    return sorted(row.position for row in numbered.filter(is_boundary).collect())
