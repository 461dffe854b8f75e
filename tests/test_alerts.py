"""Tests for building, storing and snapshotting alerts."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import RUN_TIME, outage, values
from tidewharf.plans.alerts import audits, queries, stores
from tidewharf.plans.alerts.stores import DOWNSTREAM, MONITORING, SNAPSHOT, alert_table
from tidewharf.plans.chain import read_chain_log, run_chain
from tidewharf.sources.journal import Journal
from tidewharf.sources.scratch import get_shared_folder

MARCH = datetime(2025, 3, 1)
MAY = datetime(2025, 5, 1)
FIRST_KEY = "6_EXT-PMT-0002_1_202511"
SECOND_KEY = "6_EXT-PMT-0002_2_202511"


def make_alert(
    alert_id: int, key: str | None, store: str = MONITORING, **columns
) -> dict:
    return {
        "alert_id": alert_id,
        "src_uniq_cd": key,
        "store": store,
        "row_cre_dt": MAY,
        **columns,
    }


@pytest.fixture
def run(sandbox):
    """Set up two providers with card activity; the first has two existing alerts."""
    run = sandbox.fill(
        card_activity=[
            {"provider_id": provider_id, "yearmonth": 202511} for provider_id in (1, 2)
        ],
        stored_alerts=[
            make_alert(3, FIRST_KEY),
            make_alert(8, FIRST_KEY, row_cre_dt=MARCH),
            make_alert(9, None),
        ],
    )
    stores.bootstrap_alert_tables(run, [MONITORING])
    return run


def test_alert_includes_provider_refs_enrollment_and_metrics(spark, sandbox):
    product = {"product_line_id": 1, "status_id": 99, "last_modified": MAY}
    bank_accounts = [
        ("Provider", "b2"),
        ("Provider", "b1"),
        ("Provider", "b2"),
        ("Payer", "b3"),
    ]
    sandbox.fill(
        card_activity=[
            {
                "provider_id": 1,
                "yearmonth": 202510,
                "auth_status": "Settled",
                "pymt_amt": Decimal(5),
            },
            {"provider_id": 1, "auth_status": "Declined", "acceptor": "t1"},
            {"provider_id": 2, "auth_status": "Declined"},
        ],
        providers=[
            {
                "provider_id": 1,
                "monitor_ids": [
                    None,
                    {"source_system_id": 5, "case_provider_id": "other"},
                ],
                "bank_accounts": [None, *bank_accounts],
                "products": [product, product, None, {}],
            }
        ],
        ref_codes=[{"code_set": "product_line", "code": 1, "name": "Card"}],
    )
    [alert] = queries.card_alert_build(spark, sandbox.data_dir, "R", "A rule").collect()
    assert (alert.id, alert.rule_name) == ("R_1_202510", "A rule")
    assert alert.refs == [
        ("PROVIDER", None),
        ("BANK_ACCOUNT", "b1"),
        ("BANK_ACCOUNT", "b2"),
    ]
    enrollment = '[{},{"PRODUCT":"Card","LASTMODIFIED":"2025-05-01"}]'
    assert [info.value for info in alert.other_info] == [
        enrollment,
        "1",
        "1",
        "5.00",
        "202510",
    ]


def test_new_alert_is_inserted_exactly_once_after_failure_and_rerun(run):
    with outage(Journal, "add"):
        stores.insert_new_alerts(run)
    assert values(stores.insert_new_alerts(run), "src_uniq_cd", "alert_id > 9") == [
        (SECOND_KEY, True)
    ]
    assert values(stores.insert_new_alerts(run)) == []
    assert alert_table(run, MONITORING).read().count() == 4


def test_stages_alerts_for_every_matching_source_system_code(sandbox, run):
    systems = {3: "Claims", 4: "Claims", 5: "cards", 6: "Cards", 7: None}
    sandbox.fill(
        ref_codes=[
            {"code_set": "source_system", "code": code, "name": name}
            for code, name in systems.items()
        ]
    )
    staged_df = stores.stage_alerts(
        run, source_systems=["Cards", "Claims", "Cards", "Gone", None]
    )
    assert values(staged_df, "source_system_id") == [3, 3, 4, 4, 6, 6]
    assert values(staged_df.filter("NOT is_new"), "src_uniq_cd", "row_cre_dt") == [
        (FIRST_KEY, MARCH)
    ]
    assert stores.insert_staged_alerts(run).count() == 5
    assert stores.insert_staged_alerts(run).count() == 0
    stores.stage_alerts(run, source_systems=["Gone"])
    assert stores.alert_staging_table(run).read().count() == 0


def test_upsert_is_atomic_and_idempotent_and_cleans_up_staging(spark, run):
    table = alert_table(run, MONITORING)
    staging_dirs_before = get_shared_folder(spark).names("tidewharf-stage-*")
    with outage(Journal, "add"):
        stores.upsert_alerts(run)
    assert values(table.read(), "alert_id") == [3, 8, 9]

    columns = (
        "row_action",
        "least(alert_id, 10)",
        "row_cre_dt",
        "triggered_at",
        "row_mod_dt",
    )
    assert values(stores.upsert_alerts(run), *columns) == [
        ("inserted", 10, RUN_TIME, RUN_TIME, RUN_TIME),
        ("kept", 9, MAY, None, None),
        ("replaced", 3, MARCH, MARCH, RUN_TIME),
    ]
    rows_after_first_upsert = values(table.read())
    stores.upsert_alerts(run)
    assert values(table.read()) == rows_after_first_upsert
    assert get_shared_folder(spark).names("tidewharf-stage-*") == staging_dirs_before


def test_refresh_copies_new_keys_and_quarantines_null_keys(sandbox):
    keys = ["new", "new", "known", None]
    monitoring_alerts = [
        make_alert(alert_id, key, rule_name="A rule")
        for alert_id, key in enumerate(keys)
    ]
    other_alerts = [
        make_alert(5, "other", rule_name="a rule"),
        make_alert(0, "known", DOWNSTREAM),
    ]
    run = sandbox.fill(stored_alerts=monitoring_alerts + other_alerts)
    stores.bootstrap_alert_tables(run)
    assert values(stores.refresh_downstream(run, ["A rule"]), "alert_id") == [0, 1]
    assert values(stores.refresh_downstream(run, ["A rule"])) == []
    assert values(stores.keyless_alerts_table(run).read(), "alert_id") == [3]


def test_snapshots_need_no_bootstrap_overwrite_same_day_and_expire(sandbox):
    run = sandbox.fill(stored_alerts=[make_alert(1, "key", DOWNSTREAM)])
    stores.bootstrap_alert_tables(run, [DOWNSTREAM])
    for days in (0, 1, 1, 8):
        stores.take_snapshot(run.at_time(RUN_TIME + timedelta(days=days)))
    snapshot_table = alert_table(run, SNAPSHOT)
    assert values(snapshot_table.read(), "snap_cre_dt") == [
        date(2026, 1, 2),
        date(2026, 1, 9),
    ]

    downstream_table = alert_table(run, DOWNSTREAM)
    downstream_table.replace(downstream_table.read().limit(0))
    stores.take_snapshot(run.at_time(datetime(2026, 1, 9)))
    assert values(snapshot_table.read(), "snap_cre_dt") == [date(2026, 1, 2)]


def test_chain_resumes_from_first_unfinished_job(sandbox):
    started_jobs = []
    next_day_run = sandbox.run.at_time(RUN_TIME + timedelta(days=1))

    def make_job(name):
        def run_job(run):
            started_jobs.append(name)
            if started_jobs == ["a", "b"]:
                raise OSError("disk full")

        return run_job

    jobs = {name: make_job(name) for name in "abc"}
    with pytest.raises(OSError):
        run_chain(sandbox.run, "letters", jobs)
    for run in (
        sandbox.run,
        sandbox.run,
        next_day_run,
        sandbox.run.at_time(MAY),
        next_day_run,
    ):
        run_chain(run, "letters", jobs)
    assert "".join(started_jobs) == "ab" + "bc" + "abc" + "abc"
    assert values(read_chain_log(sandbox.run, "letters"))[:3] == [
        (1, "a", "succeeded", None),
        (2, "b", "failed", "disk full"),
        (3, "b", "succeeded", None),
    ]


def test_alert_matching_multiple_cases_counts_once_per_provider(sandbox):
    def make_case_alert(key, *case_ids):
        return make_alert(
            1,
            key,
            exclusion_flag="N",
            refs=[("PROVIDER", case_id) for case_id in case_ids],
        )

    inputs = sandbox.fill(
        stored_alerts=[
            make_case_alert("k1", "x", "y"),
            make_case_alert("k2", "x"),
            make_case_alert("k2", "x"),
            make_case_alert("k3", "y"),
        ],
        providers=[
            {"provider_id": 1, "monitor_ids": [(6, "x"), (5, "x"), (6, "y")]},
            {"provider_id": 2, "monitor_ids": [(6, "x")]},
        ],
    ).inputs
    alerted_df = audits.alerted_providers(inputs["stored_alerts"], inputs["providers"])
    assert values(alerted_df, "provider_id", "alert_count") == [(1, 3), (2, 2)]


def alert_counts(
    sandbox, cases_per_alert: list[set], cases_per_provider: list[set]
) -> dict:
    inputs = sandbox.fill(
        stored_alerts=[
            make_alert(
                i,
                f"key-{i}",
                exclusion_flag="N",
                refs=[("PROVIDER", case_id) for case_id in case_ids],
            )
            for i, case_ids in enumerate(cases_per_alert)
        ],
        providers=[
            {"provider_id": i, "monitor_ids": [(6, case_id) for case_id in case_ids]}
            for i, case_ids in enumerate(cases_per_provider)
        ],
    ).inputs
    alerted_df = audits.alerted_providers(inputs["stored_alerts"], inputs["providers"])
    return dict(values(alerted_df, "provider_id", "alert_count"))


def test_alert_counts_over_overlapping_cases_match_brute_force(sandbox):
    rng = random.Random(1)
    cases_per_alert, cases_per_provider = (
        [set(rng.sample("abcdefghijkl", rng.randrange(6))) for _ in range(count)]
        for count in (80, 60)
    )
    expected = {
        provider_id: count
        for provider_id, provider_cases in enumerate(cases_per_provider)
        if (
            count := sum(
                bool(provider_cases & alert_cases) for alert_cases in cases_per_alert
            )
        )
    }
    assert alert_counts(sandbox, cases_per_alert, cases_per_provider) == expected


def test_skewed_case_ids_do_not_cause_join_explosion(spark, sandbox, event_log):
    size = 1000
    cases = [{"shared", "also shared", f"own-{i}"} for i in range(size)]
    with event_log.work(spark) as metrics:
        assert alert_counts(sandbox, cases, cases) == dict.fromkeys(range(size), size)
    assert metrics["shuffled"] < 50 * size


def test_ring_exposure_sums_payments_to_members_without_alerts(spark, sandbox):
    def make_provider(provider_id, tax_id):
        monitor_id = {"source_system_id": 6, "case_provider_id": f"case-{provider_id}"}
        return {
            "provider_id": provider_id,
            "tax_id": tax_id,
            "monitor_ids": [monitor_id],
        }

    def make_provider_alert(provider_id, exclusion_flag):
        refs = [{"type": "PROVIDER", "id": f"case-{provider_id}"}]
        return make_alert(
            provider_id, f"key-{provider_id}", refs=refs, exclusion_flag=exclusion_flag
        )

    payments = [
        (1, "Settled", 10),
        (2, "Settled", 5),
        (3, "Declined", 99),
        (4, "Settled", 70),
    ]
    sandbox.fill(
        providers=[
            make_provider(1, "12"),
            make_provider(2, "0012"),
            make_provider(3, "1-2"),
            make_provider(4, "34"),
        ],
        stored_alerts=[
            make_provider_alert(1, "N"),
            make_provider_alert(2, "Y"),
            make_provider_alert(4, "N"),
        ],
        card_activity=[
            {
                "provider_id": provider_id,
                "auth_status": status,
                "pymt_amt": Decimal(amount),
            }
            for provider_id, status, amount in payments
        ],
    )
    assert values(queries.ring_alert_exposure(spark, sandbox.data_dir)) == [
        (1, 3, 1, MAY.date(), 15, 5)
    ]
