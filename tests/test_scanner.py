"""Tests for scanner file ingestion and reporting. The malformed files are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support import values
from tidewharf.plans.scanner import assets, loads, mart, quality, trend
from tidewharf.sources.landing import loaded, get_quarantined_rows

MIXED_FILES = {
    "scanner/findings-1.json": '{"findings": [{"finding_key":7}, null, "x", {"finding_key":"7"}]}',
    "scanner/deep/asset-1.json": '{"assets": [{"asset_id": {"b": 1.0, "a": 2}}], "teams": "none"}',
    "scanner/assets-1.json": '{"assets": []}',
    "scanner/teams-no-root.json": '{"teams": "unavailable"}',
    "scanner/teams-cut-off.json": '{"teams": [{"team_id": 1}]',
    "scanner/teams-trailing.json": '{"teams": [{"team_id": 1}]} and more',
    "scanner/teams-list.json": '[{"teams": [{"team_id": 1}]}]',
    "scanner/teams-/TEAMS-1.json": '{"teams": [{"team_id": 1}]}',
    "elsewhere/teams-1.json": '{"teams": [{"team_id": 1}]}',
}


def export(root_key: str, *elements) -> str:
    return json.dumps({root_key: elements})


def test_raw_load_routes_files_and_skips_already_loaded_paths(sandbox):
    raw_df = loads.load_raw_scans(sandbox.run, sandbox.files(MIXED_FILES))
    assert values(raw_df, "file_name", "feed", "outcome", "element_count") == [
        ("TEAMS-1.json", None, "unrouted", None),
        ("asset-1.json", "asset", "loaded", 1),
        ("assets-1.json", "assets", "loaded", 0),
        ("findings-1.json", "findings", "loaded", 4),
        ("teams-cut-off.json", "teams", "malformed", None),
        ("teams-list.json", "teams", "malformed", None),
        ("teams-no-root.json", "teams", "loaded", 0),
        ("teams-trailing.json", "teams", "malformed", None),
    ]
    resent_files = MIXED_FILES | {"scanner/again/assets-1.json": '{"assets": []}'}
    inserted_df = loads.load_raw_scans(sandbox.run, sandbox.files(resent_files))
    assert values(inserted_df, "file_path") == ["scanner/again/assets-1.json"]
    assert dict(
        values(loads.raw_table(sandbox.run).read(), "file_path", "content")
    ) == {
        path: content
        for path, content in resent_files.items()
        if path.startswith("scanner/")
    }


def test_keyed_load_keeps_all_elements_quarantines_invalid_files_and_overwrites_on_rerun(
    sandbox,
):
    run = sandbox.run
    loads.load_keyed_scans(
        run, sandbox.files({"scanner/assetGroups-0": export("assetGroups", {})})
    )
    loads.load_keyed_scans(run, sandbox.files(MIXED_FILES))
    keyed_df = loads.keyed_table(run).read()
    assert values(
        loaded(keyed_df), "feed", "element_index", "element_key", "payload"
    ) == [
        ("asset", 0, '{"b":1.0,"a":2}', '{"asset_id":{"b":1.0,"a":2}}'),
        ("findings", 0, "7", '{"finding_key":7}'),
        ("findings", 1, None, "null"),
        ("findings", 2, None, '"x"'),
        ("findings", 3, "7", '{"finding_key":"7"}'),
    ]
    quarantined_rows = values(
        get_quarantined_rows(keyed_df), "outcome", "file_path", "payload"
    )
    assert [outcome for outcome, _, _ in quarantined_rows] == 3 * ["malformed"] + [
        "no_root",
        "unrouted",
    ]
    assert all(MIXED_FILES[path] == payload for _, path, payload in quarantined_rows)


def test_legacy_roots_are_recovered_without_affecting_other_feeds(sandbox):
    legacy_elements = [{"instance_key": "old"}]
    files_df = sandbox.files(
        {
            "scanner/instances-resolved-1": json.dumps({"instances": legacy_elements}),
            "scanner/instances-resolved-2": json.dumps(
                {"instances": legacy_elements, "instances-resolved": []}
            ),
            "scanner/instances-resolved-3": json.dumps(
                {"instances-resolved": "x", "instances": legacy_elements}
            ),
            "scanner/compliance-findings-1": json.dumps({"instances": legacy_elements}),
            "scanner/findings-1": export("findings", {}),
        }
    )
    assert values(loads.load_keyed_scans(sandbox.run, files_df), "feed") == ["findings"]
    loads.recover_legacy_roots(sandbox.run, files_df)
    assert values(
        loaded(loads.keyed_table(sandbox.run).read()), "file_name", "root_used"
    ) == [
        ("findings-1", "findings"),
        ("instances-resolved-1", "instances"),
        ("instances-resolved-3", "instances"),
    ]
    assert values(loads.find_files_without_root(sandbox.run), "feed") == [
        "compliance-findings"
    ]


def test_justification_keys_fall_back_to_legacy_field(sandbox):
    content = export(
        "justifications",
        {"finding_justification_key": "", "justification_key": "old"},
        {"finding_justification_key": None, "justification_key": 7},
        {"reason": "none"},
    )
    files_df = sandbox.files({"scanner/justifications-1": content})
    repaired_df, missing_key_count = loads.repair_justification_keys(
        sandbox.run, files_df
    )
    assert values(repaired_df, "element_index", "element_key", "key_member") == [
        (0, "", "finding_justification_key"),
        (1, "7", "justification_key"),
        (2, None, None),
    ]
    assert missing_key_count == 1


def test_team_load_writes_both_tables(sandbox):
    loads.load_teams(
        sandbox.run,
        sandbox.files({"scanner/teams-1": export("teams", {"team_id": 7}, 3)}),
    )
    for table_name in ("scan_finding_teams", "scan_teams"):
        teams_df = sandbox.run.table(table_name).read()
        assert values(teams_df, "team_id", "payload") == [
            (None, "3"),
            ("7", '{"team_id":7}'),
        ]


def test_wide_asset_load_casts_fields_and_counts_cast_failures(sandbox):
    fields = ("finding_count_low", "active", "owner_team", "branch")
    input_rows = [
        (-2.5, "TRUE", {"id": 1.0}, 22.0),
        ("7.5", 0, "text", {"z": 1, "a": 2}),
        ("n/a", "1", '{"id": 1}', True),
        (True, 0.5, {"owner_team": "nested"}, None),
        (None, [], None, ""),
    ]
    content = export("assets", *(dict(zip(fields, row)) for row in input_rows))
    result = assets.load_wide_assets(
        sandbox.run, sandbox.files({"scanner/asset-1": content})
    )
    assert values(result.rows, "element_index", *fields) == [
        (0, -3, True, '{"id":1.0}', "22.0"),
        (1, 8, False, '"text"', '{"z":1,"a":2}'),
        (2, None, None, '"{\\"id\\": 1}"', "true"),
        (3, None, True, '{"owner_team":"nested"}', None),
        (4, None, None, None, ""),
    ]
    assert result.unconverted == {"active": 2, "finding_count_low": 2}


def test_merge_assets_keeps_latest_export_and_is_idempotent(sandbox):
    march = datetime(2025, 3, 1)
    may = datetime(2025, 5, 1)
    newer_export = export(
        "assets", {"asset_id": 1, "asset_name": "first"}, {"asset_id": "1"}, {}
    )
    older_export = export(
        "assets", {"asset_id": 1, "asset_name": "old"}, {"asset_id": 2}
    )
    newer_export = sandbox.files({"scanner/asset-a": newer_export}, may)
    assets.merge_assets(sandbox.run, newer_export)
    all_files_df = newer_export.union(
        sandbox.files({"scanner/asset-b": older_export}, march)
    )
    columns = ("asset_id", "asset_name", "first_loaded", "last_loaded", "sightings")
    for _ in range(2):
        assert values(assets.merge_assets(sandbox.run, all_files_df), *columns) == [
            ("1", None, march, may, 3),
            ("2", None, march, march, 1),
        ]


def test_exposure_mart_from_files_matches_mart_from_keyed_table(sandbox):
    issues = [(1, "Open"), (2, None), (3, "Open"), (3, "Done")]
    issues = [
        {"issue_key": key, "finding_key": 7, "issue_status": state}
        for key, state in issues
    ]
    justifications_json = export(
        "justifications", {"justification_key": "old", "finding_key": "7"}
    )
    extra_files = {
        "scanner/externalIssues-1": export("externalIssues", *issues),
        "scanner/justifications-1": justifications_json,
    }
    files_df = sandbox.files(MIXED_FILES | extra_files)
    expected = [("7", None, None, "unknown", False, None, None, True, 2)]
    assert values(mart.write_exposure(sandbox.run, files_df)) == expected
    loads.load_keyed_scans(sandbox.run, files_df)
    mart.build_exposure_mart(sandbox.run)
    assert values(sandbox.run.table("vulnerability_exposure").read()) == expected


def test_group_exposure_counts_host_once_per_hierarchy_level(sandbox):
    groups = [
        (1, "/a/b"),
        ("1", "a//c/"),
        (2, "/a/ b"),
        (None, "/z"),
        (3, "/"),
        (3, None),
    ]
    groups = [{"host_id": host, "asset_group_name": name} for host, name in groups]
    findings = [
        ("f1", " Active\t"),
        ("f2", "active"),
        ("f3", "active"),
        ("f3", "fixed"),
    ]
    findings = [
        {"finding_key": key, "host_id": 1, "status": status} for key, status in findings
    ]
    files = {
        "scanner/assetGroups-1": export("assetGroups", *groups),
        "scanner/findings-1": export("findings", *findings),
    }
    assert values(mart.compute_group_exposure(sandbox.files(files))) == [
        ("/a", 2, 1, 2),
        ("/a/ b", 1, 0, 0),
        ("/a/b", 1, 1, 2),
        ("/a/c", 1, 1, 2),
    ]


def test_remediation_times_exclude_invalid_dates(sandbox):
    resolved_dates = [
        "2025-01-11",
        "2025-02-30",
        "2025-1-11",
        "2025-01-11 ",
        "2024-12-31",
        20250111,
        None,
    ]
    instances = [
        {"instance_key": key, "discovered": "2025-01-01", "resolved": resolved}
        for key, resolved in enumerate(resolved_dates)
    ]
    files_df = sandbox.files(
        {"scanner/instances-resolved-1": export("instances-resolved", *instances)}
    )
    assert values(mart.compute_remediation_times(files_df)) == [
        ("unknown", "2025-01", 1, 10.0, 10, 10)
    ]


def test_field_profile_detects_all_json_types(sandbox):
    samples_by_type = {
        "string": "7",
        "number": 1e300,
        "boolean": True,
        "null": None,
        "array": [],
        "object": {},
    }
    content = json.dumps(
        {
            "other": [samples_by_type, 7, [{"deep": 1}]],
            "text": '[{"no": 1}]',
            "page": {"a": [{}]},
        }
    )
    profile_df = quality.profile_fields(sandbox.files({"scanner/teams-1": content}))
    expected = [
        ("other", json_type, json_type) for json_type in sorted(samples_by_type)
    ]
    assert values(profile_df, "root_name", "member_name", "json_type") == expected


def test_field_profile_counts_duplicate_keys_and_payloads_remain_json(sandbox):
    files_df = sandbox.files(
        {"scanner/teams-1": '{"teams": [{"a": 1, "a": "~"}, "[x]"]}'}
    )
    profile_rows = values(
        quality.profile_fields(files_df), "member_name", "json_type", "occurrences"
    )
    assert profile_rows == [("a", "number", 1), ("a", "string", 1)]
    assert values(loads.load_teams(sandbox.run, files_df), "payload") == [
        '"[x]"',
        '{"a":1,"a":"~"}',
    ]


@pytest.mark.thorough
def test_field_profile_handles_140_mb_file(sandbox):
    content = export("teams", *[{"note": "x" * 1000}] * 140_000)
    run = sandbox.fill(
        landed_files=[{"file_path": "scanner/teams-1", "content": content}]
    )
    profile_df = quality.profile_fields(run.inputs["landed_files"])
    assert values(profile_df, "member_name", "occurrences") == [("note", 140_000)]


def test_load_preserves_numeric_precision(sandbox):
    element = (
        '{"asset_id":1.50,"scan_date_timestamp":12345678901234567890.5,"asset_public":1e-400,'
        '"finding_count_low":2.4999999999999999999,"asset_name":"v 1.10, \\"2.0]",'
        '"asset_info":{"at":[1735689600.123456789,-0.00010,1E+3]}}'
    )
    files_df = sandbox.files({"scanner/asset-1": f'{{"assets": [{element} , 0.10 ]}}'})
    keyed_df = loads.load_keyed_scans(sandbox.run, files_df)
    assert values(keyed_df, "element_key", "payload") == [
        (None, "0.10"),
        ("1.50", element),
    ]
    asset_row = assets.parse_wide_assets(files_df).filter("element_index = 0").first()
    assert (asset_row.scan_date_timestamp, asset_row.finding_count_low) == (
        12345678901234567891,
        2,
    )
    assert (asset_row.asset_public, asset_row.asset_name) == (True, 'v 1.10, "2.0]')
    assert asset_row.asset_info == '{"at":[1735689600.123456789,-0.00010,1E+3]}'


def test_backlog_trend_carries_findings_forward_across_months(sandbox):
    def create_monthly_export(month: int, *findings: tuple):
        fields = ("finding_key", "host_id", "severity", "status")
        content = export(
            "findings", *(dict(zip(fields, finding)) for finding in findings)
        )
        return sandbox.files(
            {f"scanner/findings-{month}": content}, datetime(2025, month, 1)
        )

    january_df = create_monthly_export(
        1, ("a", "h", "low", "active"), ("a", "h", "High", " Active")
    )
    february_df = create_monthly_export(
        2, ("b", "h", "high", "active"), ("c", None, "odd", "active")
    )
    april_df = create_monthly_export(
        4, ("a", "h", "low", "active"), ("b", "g", "high", "active")
    )
    june_df = create_monthly_export(6, ("b", "g", "high", "closed"))
    files_df = (
        january_df.union(february_df)
        .union(april_df)
        .union(june_df)
        .union(create_monthly_export(7, (None, "h")))
    )
    trend_df = trend.write_backlog_trend(sandbox.run, files_df)
    assert trend_df.count() == 4 * 6
    assert [row for row in values(trend_df) if any(row[2:])] == [
        ("2025-01", "high", 1, 1, 1, 0),
        ("2025-02", "high", 2, 1, 1, 0),
        ("2025-02", "unknown", 1, 0, 1, 0),
        ("2025-04", "high", 1, 1, 0, 1),
        ("2025-04", "low", 1, 1, 1, 0),
        ("2025-04", "unknown", 1, 0, 0, 0),
        ("2025-06", "high", 0, 0, 0, 1),
        ("2025-06", "low", 1, 1, 0, 0),
        ("2025-06", "unknown", 1, 0, 0, 0),
    ]
