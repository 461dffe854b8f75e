"""Tests for the load ledger and feed delivery modes, using synthetic contacts."""

import json
import tracemalloc
from datetime import datetime
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from tests.support import FEED_SETTINGS, RUN_TIME, outage, values
from tidewharf.operators.dispatch import DeliverySettings, Request, Response
from tidewharf.plans.entities import CONTACT
from tidewharf.plans.feed import bulk, http, retries, sending
from tidewharf.plans.feed.audit import audit_log, bootstrap_feed_history
from tidewharf.plans.feed.feeds import RecordFeed
from tidewharf.plans.feed.ledger import (
    INITIAL_HIGH_WATER_MARK,
    Ledger,
    LoadInProgress,
    close_open_load,
)
from tidewharf.plans.feed.queue import bootstrap_contact_queue
from tidewharf.plans.feed.receivers import accept_everything
from tidewharf.plans.feed.responses import (
    classify_responses,
    extract_unauthorized_contacts,
)
from tidewharf.plans.feed.settings import FeedNotConfiguredError, get_feed_settings
from tidewharf.sources.journal import Journal
from tidewharf.sources.table import Table


def day(day_of_month: int) -> datetime:
    return datetime(2025, 9, day_of_month)


def update(
    update_id: int, created: int = 1, committed: int | None = None, **fields
) -> dict:
    timestamps = {"row_cre_dt": day(created), "committed_at": day(committed or created)}
    return {
        "update_id": update_id,
        "contactid": f"c{update_id}",
        **timestamps,
        **fields,
    }


def setup_queue(sandbox, *updates: dict):
    run = sandbox.fill(update_queue=list(updates), ref_codes=FEED_SETTINGS)
    bootstrap_contact_queue(run)
    return run


def send(sandbox, run, **options):
    sender = sandbox.recording(accept_everything)
    return sending.send_contact_updates(
        run, "MARKETING", sender, max_parallel=2, **options
    )


def test_settings_with_lowest_code_take_precedence_even_without_url(sandbox):
    without_url = FEED_SETTINGS[0] | {"code": 0, "feed": {"app": "MARKETING"}}
    ref_codes = sandbox.fill(ref_codes=[*FEED_SETTINGS, without_url]).inputs[
        "ref_codes"
    ]
    with pytest.raises(FeedNotConfiguredError, match="no url"):
        get_feed_settings(ref_codes, CONTACT, "MARKETING")


def test_load_windows_are_contiguous_and_late_rows_can_be_backfilled(sandbox):
    run = setup_queue(
        sandbox, update(1), update(2, 2), update(3, 2, committed=9), update(4, 8)
    )
    send(sandbox, run.at_time(day(5)), as_of=day(5))
    send(sandbox, run)
    send(sandbox, run)
    columns = (
        "load_nbr",
        "delta_start",
        "delta_end",
        "row_count",
        "load_end",
        "load_status",
    )
    assert values(Ledger(run, CONTACT).read(), *columns) == [
        (1, INITIAL_HIGH_WATER_MARK, day(2), 2, day(5), 1),
        (2, day(2), day(8), 1, RUN_TIME, 1),
        (3, day(8), day(8), 0, RUN_TIME, 1),
    ]
    assert sandbox.keys_sent() == ["1", "2", "4"]
    assert {request.url for request in sandbox.requests_sent()} == {
        "https://crm.invalid/contact"
    }

    for run_time in (day(20), day(21)):
        sending.send_skipped_contacts(
            run.at_time(run_time), "MARKETING", sandbox.recording(accept_everything)
        )
    assert sandbox.keys_sent() == ["1", "2", "3", "4"]


@pytest.mark.parametrize("stop_in", [(Table, "append"), (Ledger, "close")])
def test_interrupted_load_blocks_new_loads_and_resumes_with_same_rows(sandbox, stop_in):
    run = setup_queue(sandbox, update(1), update(2, 3))
    with outage(*stop_in):
        send(sandbox, run)
    assert values(Ledger(run, CONTACT).read(), "load_status", "load_end") == [(0, None)]
    setup_queue(
        sandbox, update(1), update(2, 3), update(3, 2, committed=9), update(4, 9)
    )
    with pytest.raises(LoadInProgress):
        send(sandbox, run)
    assert send(sandbox, run, resume=True).load_nbr == 1
    assert values(audit_log(run, CONTACT).read(), "load_nbr", "update_id") == [
        (1, 1),
        (1, 2),
    ]
    assert sandbox.keys_sent() == ["1", "2"]


def test_multi_step_load_resumes_at_interrupted_step(sandbox):
    run = setup_queue(sandbox, *(update(i) for i in range(5)))
    delivery = DeliverySettings(
        sandbox.recording(accept_everything), max_parallel=1, step_size=2
    )
    with outage(Journal, "add", when=lambda *_, **__: "2" in sandbox.keys_sent()):
        RecordFeed(run, CONTACT, delivery).send()
    RecordFeed(run, CONTACT, delivery).send(resume=True)
    assert (
        "".join(request.key for request in sandbox.requests_sent())
        == "01" + "23" + "23" + "4"
    )
    assert values(audit_log(run, CONTACT).read(), "update_id") == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("rows_at_first", [10, 11])
def test_resend_restart_is_idempotent_across_step_size_boundary(sandbox, rows_at_first):
    for row_count, step_size in ((rows_at_first, 10), (12, 10), (12, 4)):
        run = setup_queue(sandbox, *map(update, range(row_count)))
        sending.resend_contact_queue(
            run, sandbox.recording(accept_everything), step_size=step_size
        )
    assert values(audit_log(run, CONTACT).read(), "update_id") == list(
        range(rows_at_first)
    )
    assert len(sandbox.keys_sent()) == rows_at_first


def test_multi_step_send_does_not_scan_log_files_from_earlier_sends(sandbox):
    run = setup_queue(sandbox, *map(update, range(3)))
    first_log, second_log = (
        sending.resend_contact_queue(
            run.at_time(day(run_day)), accept_everything, step_size=2
        )
        for run_day in (5, 6)
    )
    assert values(second_log, "update_id", "row_cre_dt") == [
        (i, day(6)) for i in range(3)
    ]
    assert not set(first_log.inputFiles()) & set(second_log.inputFiles())


def test_pagination_is_stable_when_queue_grows_before_restart(sandbox):
    def send_pages(*updates):
        run = setup_queue(sandbox, *updates)
        sender = sandbox.recording(accept_everything)
        return sending.send_contact_pages(run, sender, page_size=2, step_size=2)

    pending = [update(i, created=5) for i in range(1, 6)]
    with outage(Table, "append", when=lambda *_: len(sandbox.keys_sent()) == 2):
        send_pages(*pending)
    sent = send_pages(update(0, created=1, committed=9), *pending, update(6, created=5))
    assert (
        sandbox.keys_sent()
        == values(sent.logged, "request_key")
        == ["1-2-2", "3-4-2", "5-5-1"]
    )


def test_task_memory_is_bounded_when_sending_large_chunks(sandbox):
    def report_memory(request):
        if request.key == "0-1-2":
            tracemalloc.start()
        _, peak = tracemalloc.get_traced_memory()
        if request.key == "898-899-2":
            tracemalloc.stop()
        return Response(200, str(peak))

    run = setup_queue(
        sandbox, *(update(i, mkt_title="x" * 100_000) for i in range(900))
    )
    sending.send_contact_chunks(run, report_memory, chunk_size=2, max_parallel=1)
    peaks = values(audit_log(run, CONTACT).read(), "bigint(response_json)")
    assert len(peaks) == 450 and 0 < max(peaks) < 8_000_000


def test_open_load_can_be_force_closed(sandbox):
    run = setup_queue(sandbox, update(1))
    with outage(Table, "append"):
        send(sandbox, run)
    assert close_open_load(run, CONTACT).load_nbr == 1
    assert close_open_load(run, CONTACT) is None
    assert send(sandbox, run).row_count == 0


def test_resend_bypasses_ledger_and_preserves_special_characters(sandbox):
    title = 'é "q" \\ \n\t\x01 😀/'
    run = setup_queue(sandbox, update(1, mkt_email="", mkt_title=title))
    [body] = values(
        sending.resend_contact_queue(run, accept_everything), "request_json"
    )
    expected = [{"CONTACTID": "c1", "MKT_EMAIL": "", "MKT_TITLE": title}]
    assert body == json.dumps(expected, separators=(",", ":"), ensure_ascii=False)
    assert Ledger(run, CONTACT).latest() is None


def test_batch_send_logs_last_response_as_json_and_closes_load_despite_failures(
    sandbox,
):
    def sender(request):
        if request.key == "1":
            raise TimeoutError("too slow")
        return {"2": Response(502, "<html>"), "3": Response(400, None)}.get(
            request.key, Response(200, "[]")
        )

    run = setup_queue(sandbox, *(update(i) for i in range(1, 5)))
    load = sending.send_contact_batches(
        run, sender, batch_size=3, max_parallel=2, retry_pauses=(0, 0), batch_pause=0
    )
    columns = (
        "update_id",
        "batch_nbr",
        "wave_nbr",
        "tries",
        "response_status",
        "response_json",
    )
    assert values(audit_log(run, CONTACT).read(), *columns) == [
        (1, 1, 1, 3, None, '{"exception": "too slow"}'),
        (2, 1, 1, 3, 502, '{"raw":"<html>"}'),
        (3, 1, 2, 1, 400, '{"raw":""}'),
        (4, 2, 1, 1, 200, "[]"),
    ]
    assert load.load_status == 1


def test_chunks_preserve_send_order_and_empty_load_is_logged(sandbox):
    run = setup_queue(sandbox, update(1, created=2), update(2), update(3))
    for _ in range(2):
        sending.send_contact_chunks(
            run, accept_everything, chunk_size=2, max_parallel=1
        )
    columns = ("load_nbr", "chunk_nbr", "update_id", "request_json", "response_status")
    assert values(audit_log(run, CONTACT).read(), *columns) == [
        (1, 1, None, '[{"CONTACTID":"c2"},{"CONTACTID":"c3"}]', 200),
        (1, 2, None, '[{"CONTACTID":"c1"}]', 200),
        (2, 0, None, "[]", 204),
    ]


def test_sends_only_requested_page(sandbox):
    account_ids = ["a", "a", "a", 'b"}', None, 'b"}', "c"]
    run = setup_queue(
        sandbox, *(update(i, accountid=key) for i, key in enumerate(account_ids))
    )
    sent = sending.send_contact_pages(run, accept_everything, page_size=3, page_nbr=2)
    assert (sent.pending_rows, sent.page_count) == (7, 3)
    assert [json.loads(body) for body in values(sent.logged, "request_json")] == [
        {
            "ACCOUNTID": 'b"}',
            "contactsInfo": [{"CONTACTID": "c3"}, {"CONTACTID": "c5"}],
        },
        {"contactsInfo": [{"CONTACTID": "c4"}]},
    ]


def test_bulk_export_writes_each_update_once_in_loader_csv_format(sandbox):
    run = setup_queue(
        sandbox,
        update(1, mkt_email=" a\\b ", mkt_title='x,"y"\nz', mkt_prediction_a=""),
    )
    assert [bulk.export_contact_updates(run).row_count for _ in range(2)] == [1, 0]
    assert [
        file.read_bytes()
        for file in Path(bulk.get_export_folder(run).path).glob("*/*.csv")
    ] == [
        b"Id,MKT_EMAIL,MKT_TITLE,MKT_SEGMENTATION_A,MKT_PREDICTION_A,MKT_PRIMARY_CONTACT\n"
        b'c1, a\\b ,"x,""y""\nz",,,\n'
    ]
    assert Ledger(run, CONTACT).mark() == day(1)


def test_update_is_requeued_once_per_failure(sandbox):
    def response(update_id, log_day, status):
        return {
            "update_id": update_id,
            "row_cre_dt": day(log_day),
            "response_status": status,
        }

    log = [
        response(1, 2, None),
        response(1, 2, None),
        response(2, 2, None),
        response(2, 2, 200),
    ]
    run = sandbox.fill(
        update_queue=[update(1, mkt_title="kept"), update(2)], response_log=log
    )
    bootstrap_feed_history(run)
    assert values(retries.requeue_failed_updates(run), "update_id") == [1]
    assert values(retries.requeue_failed_updates(run), "update_id") == []
    sandbox.fill(response_log=[*log, response(1, 3, 401), response(1, 4, 503)])
    retries.requeue_failed_updates(run)
    for step, attempts in (("requeue", 1), ("exhausted", 3)):
        assert values(retries.retry_table(run, step).read(), "tries", "mkt_title") == [
            (attempts, "kept")
        ]


def test_classifies_only_successful_responses_as_delivered(sandbox):
    cases = [
        (200, ' {"success": true}', "object", "delivered"),
        (200, "null", "other_json", "delivered"),
        (200, '{"success": "true"}', "object", "rejected"),
        (200, '{"success": {"success": true}}', "object", "rejected"),
        (200, '{"SUCCESS": true}', "object", "rejected"),
        (200, '{"success": true} and more', "raw", "rejected"),
        (201, '{"success": true}', "object", "failed"),
        (None, None, "raw", "retryable"),
    ]
    log = [
        {"update_id": i, "response_status": status, "response_json": body}
        for i, (status, body, _, _) in enumerate(cases)
    ]
    classified = classify_responses(
        sandbox.fill(response_log=log).inputs["response_log"]
    )
    expected = [
        (i, body_kind, outcome) for i, (_, _, body_kind, outcome) in enumerate(cases)
    ]
    assert values(classified, "update_id", "body_kind", "outcome") == expected


def test_extracts_first_valid_contact_id_from_unauthorized_request(sandbox):
    requests = [
        '[{"CONTACTID":""},{"CONTACTID"\n: "c1"},{"CONTACTID":"c2',
        '{"contactid":"c3"}',
    ]
    log = [{"request_json": request, "response_status": 401} for request in requests]
    contacts = extract_unauthorized_contacts(
        sandbox.fill(response_log=log).inputs["response_log"]
    )
    assert values(contacts, "contactid") == [None, "c1"]


def test_http_sender_reauthenticates_after_401(monkeypatch):
    # The tokens are fake, and urlopen is stubbed so no connection is opened.
    tokens, calls = iter(["expired", "fresh"]), []

    def fake_urlopen(request, timeout):
        calls.append(
            (request.method, request.data, request.get_header("Idempotency-key"))
        )
        if request.get_header("Authorization") == "expired":
            raise HTTPError(
                request.full_url, 401, "Unauthorized", {}, BytesIO(b"token expired")
            )
        return addinfourl(BytesIO("é".encode()), {}, request.full_url, 200)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    sender = http.HttpSender(sign_in=lambda: {"Authorization": next(tokens)})
    responses = [
        sender(Request("7", "{}", "https://crm.invalid/contact")) for _ in range(3)
    ]
    assert responses == [(401, "token expired"), (200, "é"), (200, "é")]
    assert calls == [("PUT", b"{}", "7")] * 3
