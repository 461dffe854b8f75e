"""Tests for streams with late data, duplicates across batches and mid-batch failures."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import outage, values
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed.audit import audit_log
from tidewharf.plans.feed.queue import queue_table
from tidewharf.plans.feed.receivers import accept_everything
from tidewharf.plans.scanner.loads import keyed_table
from tidewharf.sources.inputs import SCHEMAS
from tidewharf.sources.journal import Journal
from tidewharf.sources.landing import read_landing_folder
from tidewharf.streaming import cards, contacts, responses, scanner
from tidewharf.streaming.replay import deliver

SUNDAY_NIGHT = datetime(2025, 9, 7, 23)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def deliver_batch(sandbox, start, **tables: list[dict]) -> None:
    inputs = sandbox.fill(**tables).inputs
    deliver(sandbox.run, start, {name: inputs[name] for name in tables})


def deliver_batch_and_crash(sandbox, start, **tables: list[dict]) -> None:
    """Fail the stream after a table commits the batch, so Spark replays it on restart."""
    original_add = Journal.add

    def add_then_fail(*args, **kwargs):
        original_add(*args, **kwargs)
        raise OSError("stopped after storing")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "add", add_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped after storing"):
            deliver_batch(sandbox, start, **tables)


def test_landing_files_are_ingested_once(spark, sandbox, tmp_path):
    folder = tmp_path / "landing" / "scanner"
    folder.mkdir(parents=True)
    # The second file simulates an HTML error page.
    for name, content in (
        ("teams-1", '{"teams": [1, 2]}'),
        ("teams-2", "<html>"),
        (None, None),
    ):
        if name:
            (folder / name).write_text(content)
        files_df = read_landing_folder(spark, str(folder.parent), batch_bytes=1000)
        scanner.stream_scans(sandbox.run, files_df).awaitTermination()
    assert values(
        keyed_table(sandbox.run).read(), "file_path", "outcome", "payload"
    ) == [
        ("scanner/teams-1", "loaded", "1"),
        ("scanner/teams-1", "loaded", "2"),
        ("scanner/teams-2", "malformed", "<html>"),
    ]


def test_resent_batch_is_logged_once(sandbox):
    sender = sandbox.recording(accept_everything)
    start = partial(contacts.stream_contact_feed, sender=sender, max_parallel=1)
    with outage(Journal, "add", when=lambda *_, **__: sandbox.keys_sent()):
        deliver_batch(sandbox, start, update_queue=[{"update_id": 1}])
    deliver_batch(sandbox, start, update_queue=[{"update_id": 2}])
    assert sandbox.keys_sent() == ["1", "1", "2"]
    assert values(audit_log(sandbox.run, CONTACT).read(), "update_id") == [1, 2]


def test_contact_changes_are_deduplicated_across_batches(sandbox):
    sandbox.fill(
        company_matrix=[{"company_id": "A", "mkt_relevant": "1"}],
        crm_mirror=[{"id": "c", "object_type": "CONTACT", "mkt_title__c": "old"}],
    )
    change = {"contactid": "c", "accountid": "A"}
    deliver_batch_and_crash(
        sandbox, contacts.stream_contact_changes, contact_matrix=[change] * 2
    )
    deliver_batch(
        sandbox,
        contacts.stream_contact_changes,
        contact_matrix=[change, change | {"mkt_title": ""}],
    )
    queue_df = queue_table(sandbox.run, CONTACT).read()
    assert values(queue_df, "mkt_title") == [None, ""]
    assert len(set(values(queue_df, "update_id"))) == 2


def test_card_metrics_count_each_row_and_acceptor_once(sandbox):
    paid = {
        "provider_id": 1,
        "yearmonth": 202501,
        "acceptor": "t",
        "received_at": SUNDAY_NIGHT,
    }
    paid |= {"auth_status": "Settled", "pymt_amt": Decimal(5)}
    declined = {"provider_id": 1, "yearmonth": 202502, "auth_status": "Declined"}
    next_batch = [
        paid,
        paid | {"received_at": SUNDAY_NIGHT + TICK},
        paid | {"provider_id": None},
    ]
    deliver_batch_and_crash(
        sandbox, cards.stream_card_metrics, card_activity=[paid, paid, declined]
    )
    deliver_batch(sandbox, cards.stream_card_metrics, card_activity=next_batch)
    assert values(cards.card_metrics(sandbox.run)) == [
        (1, 202501, 2, 0, 10, 1),
        (1, 202502, 1, 1, 0, 0),
    ]


def test_late_responses_are_counted_by_event_hour(sandbox):
    def make_response(created_at, status):
        return {"row_cre_dt": created_at, "response_status": status}

    first_batch = [
        make_response(SUNDAY_NIGHT + HOUR - TICK, 204),
        make_response(SUNDAY_NIGHT + 900 * HOUR, None),
    ]
    late_batch = [
        make_response(SUNDAY_NIGHT, status) for status in (401, 401, 429, 599, 404)
    ]
    deliver_batch_and_crash(
        sandbox, responses.stream_response_health, response_log=first_batch
    )
    deliver_batch(sandbox, responses.stream_response_health, response_log=late_batch)
    assert values(responses.response_health_table(sandbox.run).read()) == [
        (SUNDAY_NIGHT, 6, 1, 2, 1, 1, 0),
        (SUNDAY_NIGHT + 900 * HOUR, 1, 0, 0, 0, 0, 1),
    ]


def test_updates_join_responses_regardless_of_arrival_order(sandbox):
    def make_update(update_id):
        return {"update_id": update_id, "row_cre_dt": SUNDAY_NIGHT}

    def make_response(update_id, delay, status=200):
        return {
            "update_id": update_id,
            "row_cre_dt": SUNDAY_NIGHT + delay,
            "response_status": status,
        }

    start, day = responses.stream_answers, 24 * HOUR
    early_batch = [
        make_response(1, 2 * HOUR),
        make_response(1, HOUR),
        make_response(3, -TICK),
        make_response(3, HOUR, 500),
    ]
    deliver_batch_and_crash(
        sandbox,
        start,
        update_queue=[make_update(2), make_update(3)],
        response_log=early_batch,
    )
    deliver_batch(sandbox, start, update_queue=[make_update(1)], response_log=[])
    late_batch = [
        make_response(2, day),
        make_response(3, day + TICK),
        make_response(9, day),
    ]
    deliver_batch(sandbox, start, update_queue=[], response_log=late_batch)
    answers_df = responses.update_answers(sandbox.run)
    assert values(answers_df, "update_id", "answered_at", "overdue") == [
        (1, SUNDAY_NIGHT + HOUR, False),
        (2, SUNDAY_NIGHT + day, False),
        (3, None, True),
    ]


def test_backlog_is_processed_in_bounded_batches(spark, sandbox, tmp_path):
    (tmp_path / "landing" / "scanner").mkdir(parents=True)
    for i in range(3):
        (tmp_path / "landing" / "scanner" / f"teams-{i}").write_text('{"teams": [1]}')
    files_df = read_landing_folder(spark, str(tmp_path / "landing"), batch_bytes=20)
    scanner.stream_scans(sandbox.run, files_df).awaitTermination()
    assert (
        keyed_table(sandbox.run).version == keyed_table(sandbox.run).read().count() == 3
    )


def numbered_rows(table: str, ids: range) -> list[dict]:
    def make_row(row_id: int) -> dict:
        ts = SUNDAY_NIGHT + row_id * TICK
        month = {"yearmonth": 202509}
        return {
            "card_activity": {
                "provider_id": row_id,
                "acceptor": "t",
                "received_at": ts,
                **month,
            },
            "contact_matrix": {
                "contactid": f"c{row_id}",
                "accountid": "A",
                "mkt_title": "new",
            },
            "crm_mirror": {"id": f"c{row_id}", "object_type": "CONTACT"},
            "update_queue": {"update_id": row_id, "row_cre_dt": ts},
            "response_log": {
                "update_id": row_id,
                "row_cre_dt": ts,
                "response_status": 200,
            },
        }[table]

    return list(map(make_row, ids))


@pytest.mark.parametrize(
    "stream, tables",
    [
        (cards.stream_card_metrics, ["card_activity"]),
        (contacts.stream_contact_changes, ["contact_matrix"]),
        (responses.stream_answers, ["update_queue", "response_log"]),
    ],
)
def test_single_row_batch_does_not_shuffle_or_rewrite_history(
    spark, sandbox, event_log, tmp_path, stream, tables
):
    def append_input_rows(ids: range) -> None:
        for name in tables:
            df = sandbox.fill(**{name: numbered_rows(name, ids)}).inputs[name]
            df.write.mode("append").parquet(str(tmp_path / name))

    companies = [{"company_id": "A", "mkt_relevant": "1"}]
    sandbox.fill(
        company_matrix=companies, crm_mirror=numbered_rows("crm_mirror", range(10_000))
    )
    append_input_rows(range(0, 10_000, 2))
    sources = (
        spark.readStream.load(str(tmp_path / name), schema=SCHEMAS[name])
        for name in tables
    )
    query = stream(sandbox.run, *sources, interval="0 seconds")
    try:
        query.processAllAvailable()
        with event_log.work(spark) as row_counts:
            append_input_rows(range(4321, 4322))
            query.processAllAvailable()
    finally:
        query.stop()
    assert row_counts["shuffled"] < 50 and len(tables) < row_counts["written"] < 10
