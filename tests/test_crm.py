"""Tests for CRM change detection, queueing, staging and sync, using synthetic data."""

import itertools
import json
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import FEED_SETTINGS, RUN_TIME, outage, values
from tidewharf.operators.dispatch import UNLIMITED, DeliverySettings, Response
from tidewharf.operators.groups import COPIES_PER_BLOCK
from tidewharf.operators.numbering import add_row_numbers
from tidewharf.plans.crm import changes, mirror, queries, queueing, staging, sync
from tidewharf.plans.entities import ACCOUNT, CONTACT
from tidewharf.plans.feed import audit, retries
from tidewharf.plans.feed.audit import audit_log, bootstrap_feed_history
from tidewharf.plans.feed.feeds import LoadFailedError, RecordFeed
from tidewharf.plans.feed.ledger import INITIAL_HIGH_WATER_MARK, Ledger, LoadInProgress
from tidewharf.plans.feed.progress import ProgressLog, get_open_load_progress
from tidewharf.plans.feed.queue import queue_table, bootstrap_contact_queue
from tidewharf.plans.feed.receivers import check_account, check_contact
from tidewharf.plans.feed.settings import FeedNotConfiguredError
from tidewharf.session import session_settings
from tidewharf.sources.journal import Journal

JUNE = datetime(2025, 6, 1)
# Two synthetic titles crafted to have the same XXH64 hash.
COLLIDING_VALUES = (
    "000P}ac0xxxxxxxxxxxxxxxxxxxxxxxx0000v1pGxxxxxxxxxxxxxxxxxxxxxxxx",
    "D2y0!601xxxxxxxxxxxxxxxxxxxxxxxx00000A00xxxxxxxxxxxxxxxxxxxxxxxx",
)
COMPANY = {"company_id": "A", "mkt_relevant": "1"}


def make_contact(contactid: str, **fields) -> dict:
    return {"contactid": contactid, "accountid": "A", **fields}


def version(record_id: str, **columns) -> dict:
    defaults = {"object_type": "CONTACT", "isdeleted": False, "systemmodstamp": JUNE}
    return {"id": record_id, **defaults, **columns}


def make_queued_update(update_id: int, contactid: str, **fields) -> dict:
    timestamps = {"row_cre_dt": JUNE, "committed_at": JUNE}
    return {"update_id": update_id, "contactid": contactid, **timestamps, **fields}


@pytest.fixture
def ten_changes(sandbox):
    ids = [f"c{i}" for i in range(10)]
    return sandbox.fill(
        company_matrix=[COMPANY],
        contact_matrix=[
            make_contact(key, mkt_email=f"{key}@corp.example") for key in ids
        ],
        crm_mirror=[version(key) for key in ids],
        ref_codes=FEED_SETTINGS,
    )


def flags(run) -> str:
    batches = (
        staging.ContactStage(run).read().select("batch_id", "process_flag").distinct()
    )
    return "".join(flag for _, flag in values(batches))


def test_detects_changed_contacts(sandbox):
    cases = {
        "same: null and empty": ({"mkt_title": ""}, [{"mkt_email__c": ""}]),
        "same: decimal": (
            {"mkt_prediction_a": Decimal("0.5")},
            [{"mkt_prediction_a__c": "0.50"}],
        ),
        "same: flag": (
            {"mkt_primary_contact": True},
            [{"mkt_primary_contact__c": "true"}] * 2,
        ),
        "same: not mirrored": ({"mkt_title": "x"}, []),
        "changed: number format": (
            {"mkt_prediction_c": 7},
            [{"mkt_prediction_c__c": "7.0"}],
        ),
        "changed: space": ({"mkt_title": "x"}, [{"mkt_title__c": "x "}]),
        "changed: same hash": (
            {"mkt_title": COLLIDING_VALUES[0]},
            [{"mkt_title__c": COLLIDING_VALUES[1]}],
        ),
        "changed: other field": ({"mkt_email": "x"}, [{"mkt_title__c": "x"}]),
        "changed: one version": ({}, [{}, {"mkt_title__c": "old", "isdeleted": True}]),
    }
    run = sandbox.fill(
        company_matrix=[COMPANY, COMPANY, COMPANY | {"mkt_relevant": "0"}],
        contact_matrix=[
            make_contact(name, **fields) for name, (fields, _) in cases.items()
        ]
        * 2,
        crm_mirror=[
            version(name, **row)
            for name, (_, crm_rows) in cases.items()
            for row in crm_rows
        ],
    )
    changed = changes.detect_contact_changes(*queueing.get_contact_sources(run))
    assert values(changed, "contactid") == sorted(
        name for name in cases if "changed" in name
    )


def test_duplicates_on_both_sides_do_not_cause_join_explosion(sandbox):
    num_copies = 100_000
    run = sandbox.fill(
        company_matrix=[COMPANY],
        contact_matrix=[make_contact("c")],
        crm_mirror=[
            version("c"),
            version("A", object_type="ACCOUNT", mkt_relevant__c="1"),
        ],
    )
    contacts, companies, crm = (
        df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies))))
        for df in queueing.get_contact_sources(run)
    )
    assert changes.detect_contact_changes(contacts, companies, crm).count() == 0
    assert changes.get_changed_matches(contacts, companies, crm).count() == 0
    assert changes.detect_account_changes(companies, crm).count() == 0


def test_changed_matches_agree_with_field_by_field_comparison(sandbox):
    field_values = [None, "", "a", "|", "a|", "|a", "||", "\\", "\\\\", "\\|", "|\\"]
    pairs = list(itertools.product(field_values, repeat=2))
    run = sandbox.fill(
        company_matrix=[COMPANY],
        contact_matrix=[
            make_contact("c", mkt_email=email, mkt_title=title)
            for email, title in pairs
        ],
        crm_mirror=[
            version("c", mkt_email__c=email, mkt_title__c=title)
            for email, title in pairs
        ],
    )
    expected = Counter(
        source_pair
        for source_pair, crm_pair in itertools.product(pairs, repeat=2)
        if [value or "" for value in source_pair] != [value or "" for value in crm_pair]
    )
    matches = changes.get_changed_matches(*queueing.get_contact_sources(run))
    assert Counter(values(matches, "mkt_email", "mkt_title")) == expected


def test_matches_are_compared_byte_for_byte(sandbox):
    run = sandbox.fill(
        company_matrix=[COMPANY],
        contact_matrix=[make_contact("c")],
        crm_mirror=[version("c")],
    )
    contacts, companies, crm = queueing.get_contact_sources(run)
    # Both synthetic titles are deliberately invalid UTF-8.
    source_title, other_title = (
        F.lit(title).cast("string") for title in (b"\xfc", b"\xe4")
    )
    contacts = contacts.withColumn("mkt_title", source_title)
    for crm_title, expected_count in ((source_title, 0), (other_title, 1)):
        versions = crm.withColumn("mkt_title__c", crm_title)
        assert (
            changes.get_changed_matches(contacts, companies, versions).count()
            == expected_count
        )


def test_shuffle_bytes_per_mirror_version_are_bounded(spark, event_log, sandbox):
    rng, row_count = random.Random(1), 4000
    versions = [
        version(
            f"c{i}", **{f"{name}__c": "x" * rng.randrange(4) for name in CONTACT.fields}
        )
        for i in range(row_count)
    ]
    run = sandbox.fill(
        company_matrix=[COMPANY],
        contact_matrix=[make_contact("c0")],
        crm_mirror=versions,
    )
    with event_log.work(spark) as metrics:
        assert staging.stage_contact_changes(run) == 1
    assert metrics["shuffled_bytes"] < 70 * row_count


def test_unique_matches_skip_replication_shuffle(spark, event_log, ten_changes):
    matches = changes.get_changed_matches(*queueing.get_contact_sources(ten_changes))
    with event_log.work(spark) as metrics:
        assert len(matches.collect()) == 10
    assert metrics["shuffled"] == 0


def test_row_numbering_spreads_skewed_contact_across_partitions(spark, sandbox):
    num_copies = 2 * COPIES_PER_BLOCK
    run = sandbox.fill(
        company_matrix=[COMPANY],
        contact_matrix=[make_contact("hot", mkt_title="x")] * num_copies
        + [make_contact("other", mkt_title="x")],
        crm_mirror=[version("hot"), version("other")],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        matches = changes.get_changed_matches(*queueing.get_contact_sources(run))
        numbered = add_row_numbers(matches, changes.CONTACT_ORDER, "stg_id").rows
        partition_sizes = values(
            numbered.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == num_copies + 1
    assert max(partition_sizes) < 0.3 * num_copies


def test_staging_keeps_duplicates_and_drops_null_ids(sandbox):
    run = sandbox.fill(
        company_matrix=[
            COMPANY,
            *[COMPANY | {"company_id": "B"}] * 2,
            {"mkt_relevant": "1"},
        ],
        contact_matrix=[
            make_contact("once", mkt_title="x"),
            *[make_contact("twice", mkt_title="x")] * 2,
            make_contact("six times", accountid="B", mkt_title="x"),
            make_contact("once", accountid=None, mkt_title="x"),
            make_contact(None, mkt_title="x"),
        ],
        crm_mirror=[
            version("once"),
            version("twice"),
            *[version("six times")] * 3,
            version(None),
        ],
    )
    assert staging.stage_contact_changes(run, batch_size=4) == 3
    expected = enumerate(["once", *["six times"] * 6, *["twice"] * 2], 1)
    assert values(staging.ContactStage(run).read(), "stg_id", "contactid") == list(
        expected
    )
    sandbox.fill(contact_matrix=[])
    assert staging.stage_contact_changes(run) == 0
    assert values(staging.ContactStage(run).read()) == []


def test_queueing_restart_is_idempotent_and_preserves_existing_rows(
    sandbox, ten_changes
):
    run = sandbox.fill(update_queue=[make_queued_update(500, "earlier")])
    bootstrap_contact_queue(run)
    with outage(Journal, "add"):
        queueing.queue_contact_changes(run)
    ids = values(queueing.queue_contact_changes(run), "update_id")
    assert values(queueing.queue_contact_changes(run), "update_id") == ids
    assert values(queue_table(run, CONTACT).read(), "update_id") == [500, *ids]
    assert len(set(ids)) == 10


def test_adjacent_backfills_cover_full_date_range(sandbox):
    new_year = datetime(2011, 1, 1)
    created_at = {
        "last": new_year - timedelta(microseconds=1),
        "first": new_year,
        "undated": None,
    }
    run = sandbox.fill(
        company_matrix=[COMPANY | {"mkt_relevant": "0"}],
        contact_matrix=[
            make_contact(key, create_date=ts) for key, ts in created_at.items()
        ],
        crm_mirror=[version(key) for key in created_at],
    )
    first_year = queueing.queue_contact_backfill(run, "2010-01", "2010-12")
    assert values(first_year, "contactid") == ["last"]
    queueing.queue_contact_backfill(run, "2011-01", "2011-01")
    assert values(queue_table(run, CONTACT).read(), "contactid") == ["first", "last"]
    with pytest.raises(ValueError):
        queueing.queue_contact_backfill(run, "2011-02", "2011-01")


def test_trial_and_sample_select_lowest_ids(ten_changes):
    trial = queueing.queue_contact_trial(ten_changes, limit=2)
    assert values(trial, "trial_nbr", "contactid") == [(1, "c0"), (2, "c1")]
    queueing.queue_contact_sample(ten_changes, sample_size=3)
    queue = values(queue_table(ten_changes, CONTACT).read(), "contactid", "update_id")
    assert [contact_id for contact_id, _ in queue] == ["c0", "c0", "c1", "c1", "c2"]
    assert len({update_id for _, update_id in queue}) == 5


def test_stage_flags_track_batch_status_across_failure_and_restart(ten_changes):
    run, calls = ten_changes, []
    assert staging.stage_contact_changes(run, batch_size=3) == 4
    assert flags(run) == "NNNN"

    def process_batch(batch):
        calls.append((flags(run), batch.rows.count()))
        if len(calls) == 3:
            raise ConnectionError("the feed is down")

    with pytest.raises(
        staging.BatchFailedError, match="batch 3 failed: the feed is down"
    ):
        staging.ContactStage(run).move_batches(process_batch)
    assert flags(run) == "CCEN"
    assert values(queue_table(run, CONTACT).read(), "batch_id") == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
    ]

    for table_name in ("contact_stage", "contact_queue"):
        run.table(table_name).compact()
    staging.ContactStage(run).move_batches(process_batch)
    assert calls == [("PNNN", 3), ("CPNN", 3), ("CCPN", 3), ("CCPN", 3), ("CCCP", 1)]
    assert flags(run) == "CCCC"
    queue = values(
        queue_table(run, CONTACT).read(), "update_id", "contactid", "batch_id"
    )
    assert [row[1:] for row in queue] == [(f"c{i}", i // 3 + 1) for i in range(10)]
    assert len({row[0] for row in queue}) == 10


def test_reload_interrupted_before_flag_reset_treats_batches_as_new(ten_changes):
    def is_flags_journal(journal, *_, **__):
        return journal.folder.path.endswith("flags")

    staging.stage_contact_changes(ten_changes, batch_size=3)
    staging.ContactStage(ten_changes).move_batches(lambda batch: None)
    with outage(Journal, "add", when=is_flags_journal):
        staging.stage_contact_changes(ten_changes, batch_size=5)
    assert flags(ten_changes) == "NN"


@pytest.mark.parametrize(
    "stop_in, parts_recorded",
    [((Ledger, "open"), None), ((ProgressLog, "record"), 0), ((Ledger, "close"), 2)],
)
def test_staged_send_restart_creates_one_load_per_batch_without_resending(
    sandbox, ten_changes, stop_in, parts_recorded
):
    run = ten_changes
    sender = sandbox.recording(check_contact)
    staging.stage_contact_changes(run, batch_size=7)
    with outage(*stop_in):
        staging.send_staged_contacts(
            run, sender, part_size=4, part_pause=0, batch_pause=0
        )
    progress = get_open_load_progress(run, CONTACT)
    assert (progress and progress.part_nbr) == parts_recorded

    staging.send_staged_contacts(run, sender, part_size=4, part_pause=0, batch_pause=0)
    assert len(sandbox.keys_sent()) == len(set(sandbox.keys_sent())) == 10
    assert values(ProgressLog(run, CONTACT).read().drop("recorded_at")) == [
        (1, 1, 4, 0, 3),
        (1, 2, 7, 0, 0),
        (2, 1, 3, 0, 0),
    ]
    assert get_open_load_progress(run, CONTACT) is None


def test_each_additional_batch_part_adds_one_spark_action(ten_changes, event_log):
    def count_actions(run, part_size):
        staging.stage_contact_changes(run, batch_size=5)
        feed = RecordFeed(
            run, CONTACT, DeliverySettings(check_contact, step_size=part_size)
        )
        with event_log.plans(run.spark) as plans:
            staging.ContactStage(run).move_batches(feed.send_newest)
        return len(plans)

    assert (
        count_actions(ten_changes, part_size=2)
        - count_actions(ten_changes, part_size=5)
        == 6 - 2
    )


def test_each_additional_staged_batch_adds_one_spark_action(ten_changes, event_log):
    def count_actions(run, batch_size):
        staging.stage_contact_changes(run, batch_size)
        with event_log.plans(run.spark) as plans:
            staging.send_staged_contacts(run, check_contact, batch_pause=0)
        return len(plans)

    assert (
        count_actions(ten_changes, batch_size=2)
        - count_actions(ten_changes, batch_size=5)
        == 5 - 2
    )


def test_progress_counts_are_consistent_for_sent_and_already_logged_parts(ten_changes):
    def send_with_failures(request):
        if '"c7"' in request.body:
            raise TimeoutError("no answer")
        return Response(400 if int(request.key) % 3 == 0 else 200, "")

    def send():
        staging.send_staged_contacts(
            ten_changes, send_with_failures, None, UNLIMITED, 2, 0, 0
        )

    staging.stage_contact_changes(ten_changes, batch_size=4)
    with outage(ProgressLog, "record", when=lambda log, load_nbr, *_: load_nbr == 3):
        send()
    send()
    assert values(ProgressLog(ten_changes, CONTACT).read().drop("recorded_at")) == [
        (1, 1, 2, 0, 2),
        (1, 2, 4, 1, 0),
        (2, 1, 2, 1, 2),
        (2, 2, 4, 2, 0),
        (3, 1, 2, 1, 0),
    ]


def test_staged_send_pauses_between_parts_and_batches(ten_changes, monkeypatch):
    pauses = []
    for module in (staging, audit):
        monkeypatch.setattr(module, "pause", pauses.append)
    staging.stage_contact_changes(ten_changes, batch_size=7)
    staging.send_staged_contacts(ten_changes, check_contact, part_size=4, part_pause=5)
    assert pauses == [5, 120]


def test_email_stage_restart_recovers_from_middle_batch_failure(
    spark, sandbox, ten_changes
):
    assert values(
        queries.email_stage_restart(spark, sandbox.data_dir, batch_size=4)
    ) == [
        (1, 4, "c0", "c3", "C", "C", 4),
        (2, 4, "c4", "c7", "E", "C", 4),
        (3, 2, "c8", "c9", "N", "C", 2),
    ]


def test_sync_without_settings_raises_before_writing(ten_changes):
    with pytest.raises(FeedNotConfiguredError):
        sync.sync_contacts(ten_changes, "SUPPORT", check_contact)
    assert not ten_changes.warehouse.exists()


def test_strict_load_stays_open_until_failed_records_succeed(sandbox):
    run = sandbox.fill(
        company_matrix=[
            COMPANY | {"mkt_website": "a.example"},
            COMPANY | {"company_id": "B"},
        ],
        crm_mirror=[version(account_id, object_type="ACCOUNT") for account_id in "AB"],
        ref_codes=FEED_SETTINGS,
    )
    with pytest.raises(LoadFailedError, match="1 records of load 1"):
        sync.sync_accounts(run, "MARKETING", check_account)
    next_run = run.at_time(RUN_TIME + timedelta(days=1))
    with pytest.raises(LoadInProgress):
        sync.sync_accounts(next_run, "MARKETING", check_account)
    assert Ledger(run, ACCOUNT).mark() == INITIAL_HIGH_WATER_MARK

    def accept(request):
        return Response(200, '{"success": true}')

    assert sync.sync_accounts(next_run, "MARKETING", accept, resume=True).load_nbr == 1
    assert values(audit_log(run, ACCOUNT).read(), "accountid") == ["A", "B", "B"]
    assert (Ledger(run, ACCOUNT).mark(), queue_table(run, ACCOUNT).read().count()) == (
        RUN_TIME,
        2,
    )


def test_lenient_account_sync_closes_load_despite_failures(sandbox):
    run = sandbox.fill(
        company_matrix=[COMPANY],
        crm_mirror=[version("A", object_type="ACCOUNT")],
        ref_codes=FEED_SETTINGS,
    )
    load = sync.sync_accounts(run, "MARKETING", check_account, lenient=True)
    assert (load.row_count, load.load_status) == (1, 1)


def test_upsert_of_acknowledged_updates_is_idempotent(sandbox):
    ids = ["absent", "deleted", "newer", "stale"]
    july = datetime(2025, 7, 1)
    response = {
        "response_status": 200,
        "response_json": '{"success":true}',
        "row_cre_dt": july,
    }
    run = sandbox.fill(
        crm_mirror=[
            version("deleted", isdeleted=True),
            version("newer", systemmodstamp=july),
            version("stale", mkt_email__c="cleared"),
        ],
        update_queue=[
            make_queued_update(i, key, mkt_title="new") for i, key in enumerate(ids)
        ],
        response_log=[{"update_id": i, **response} for i in range(4)],
    )
    bootstrap_feed_history(run)
    merged = mirror.apply_acknowledged_updates(run)
    assert values(merged, "id", "row_action", "mkt_title", "mkt_email") == [
        ("absent", "inserted", "new", None),
        ("deleted", "kept", None, None),
        ("newer", "kept", None, None),
        ("stale", "updated", "new", None),
    ]
    snapshot = values(run.table("contact_mirror").read())
    assert set(values(mirror.apply_acknowledged_updates(run), "row_action")) == {"kept"}
    assert values(run.table("contact_mirror").read()) == snapshot


def test_failed_change_is_retried_and_not_requeued_once_acknowledged(ten_changes):
    def fail_for_c7(request):
        return (
            Response(503, "busy") if '"c7"' in request.body else check_contact(request)
        )

    run_1, run_2, run_3 = (
        ten_changes.at_time(RUN_TIME + timedelta(days)) for days in range(3)
    )
    sync.sync_contacts(run_1, "MARKETING", fail_for_c7)
    for run, expected in ((run_2, ["c7"]), (run_3, [])):
        retries.requeue_failed_updates(run)
        sent = retries.send_retry_queue(run, "MARKETING", check_contact)
        assert values(sent, "contactid") == expected
    mirror.apply_acknowledged_updates(run_3)
    assert values(queueing.queue_contact_changes(run_3, against_copy=True)) == []


def test_contacts_rejected_with_401_are_requeued_unless_later_acknowledged(
    spark, sandbox
):
    def make_log_entry(day_offset, status, *ids):
        return {
            "request_json": json.dumps([{"CONTACTID": key} for key in ids]),
            "response_status": status,
            "response_json": json.dumps({"success": status == 200}),
            "row_cre_dt": JUNE + timedelta(day_offset),
        }

    contact_ids = ["before", "failed", "refused", "since"]
    sandbox.fill(
        contact_matrix=[make_contact(key, mkt_prediction_c=7) for key in contact_ids]
        * 2,
        response_log=[
            make_log_entry(1, 200, "before"),
            make_log_entry(2, 401, "before", "refused", "since", "unknown"),
            make_log_entry(2, 500, "failed"),
            make_log_entry(3, 200, "since"),
        ],
    )
    requeued = queries.unauthorized_requeue(spark, sandbox.data_dir)
    assert values(requeued, "contactid", "mkt_prediction_c") == [
        ("before", "7"),
        ("refused", "7"),
    ]


def test_account_fields_are_compared_with_latest_version(spark, sandbox):
    source_row = {"mkt_website": "a.example", "mkt_nps": 7, "mkt_account_vert": "Care"}
    crm_row = {
        "mkt_nps__c": "7.0",
        "mkt_account_vert__c": "care",
        "mkt_segmentation_1__c": "old",
    }
    sandbox.fill(
        company_matrix=[COMPANY | source_row] * 2
        + [COMPANY | {"company_id": "not mirrored"}],
        crm_mirror=[
            version("A", object_type="ACCOUNT", mkt_relevant__c="1", **crm_row),
            version("A", object_type="ACCOUNT", systemmodstamp=JUNE - timedelta(1)),
        ],
    )
    assert values(queries.account_field_changes(spark, sandbox.data_dir)) == [
        ("A", "mkt_account_vert", "Care", "care", "changed"),
        ("A", "mkt_nps", "7", "7.0", "number_format"),
        ("A", "mkt_segmentation_1", "", "old", "cleared"),
        ("A", "mkt_website", "a.example", "", "filled"),
    ]


def test_updates_to_merged_contacts_redirect_to_master_record(spark, sandbox):
    master_ids = {"a": "b", "b": "kept", "kept": None, "lost": "gone", "self": "self"}
    sandbox.fill(
        crm_mirror=[
            version(key, masterrecordid=master) for key, master in master_ids.items()
        ],
        update_queue=[
            make_queued_update(i, key)
            for i, key in enumerate(["a", "kept", "lost", "self"])
        ],
    )
    assert values(queries.contact_update_redirects(spark, sandbox.data_dir)) == [
        (0, "a", "resolved", "kept"),
        (2, "lost", "missing", None),
        (3, "self", "loop", None),
    ]
