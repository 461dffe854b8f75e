"""Tests for catalog descriptions and comment statements. Model responses are stubbed."""

import json
from datetime import datetime

import pytest

from tests.support import assert_same_rows, outage, run_sql, values
from tidewharf.operators.dispatch import Response
from tidewharf.plans.catalog import comments, descriptions, inventory
from tidewharf.run import Run
from tidewharf.sources.landing import get_quarantined_rows
from tidewharf.sources.table import Table


def make_inventory_and_live_rows(
    level: str, schema: str = "S", **columns
) -> list[dict]:
    base_row = {
        "object_level": level,
        "database_name": "D",
        "schema_name": schema,
        **columns,
    }
    return [{"origin": origin, **base_row} for origin in ("inventory", "live")]


def result(table_name: str, **extra_fields) -> str:
    entry = {
        "name": table_name,
        "database_name": "D",
        "schema_name": "S",
        "description": "A table",
    }
    return json.dumps({"TABLE": [entry, {"name": "ignored"}], **extra_fields})


@pytest.fixture
def model():
    def echo(request):
        prompt = json.loads(request.body)
        table = prompt | {"name": prompt["table_name"], "description": "A table"}
        columns = [
            {"name": name, "description": "A column"} for name in prompt["columns"]
        ]
        return Response(200, json.dumps({"TABLE": [table], "COLUMNS": columns}))

    return echo


@pytest.fixture
def run(sandbox):
    table_metadata = {
        "table_type": "BASE TABLE",
        "table_owner": "ME",
        "content_definition": "It's 100%s",
    }
    objects = make_inventory_and_live_rows("SCHEMA") + make_inventory_and_live_rows(
        "TABLE", table_name="T", **table_metadata
    )
    for i in range(30):
        objects += make_inventory_and_live_rows(
            "COLUMN", table_name="T", column_name=f"C{i}"
        )
    return sandbox.fill(catalog_objects=objects)


@pytest.mark.parametrize(
    "schemas, sizes", [(3, [3]), (25, [25]), (26, [13, 13]), (44, [15, 15, 14])]
)
def test_schemas_are_distributed_evenly_across_batches(sandbox, schemas, sizes):
    objects = [
        row
        for i in range(schemas)
        for row in make_inventory_and_live_rows("SCHEMA", f"S{i}")
    ]
    batches_df = inventory.assign_schema_batches(
        sandbox.fill(catalog_objects=objects).inputs["catalog_objects"]
    )
    assert values(batches_df.groupBy("batch_nbr").count()) == list(enumerate(sizes, 1))


def test_load_quarantines_invalid_results_and_is_idempotent(sandbox, run):
    files_df = sandbox.files(
        {
            "descriptions/columns": result("T", COLUMNS=[{"name": "C0"}, None]),
            "descriptions/odd-list": result("T", COLUMNS="none"),
            "descriptions/cut-off": result("T")[:-1],
            "descriptions/no-table": '{"TABLE": []}',
            "descriptions/unknown": result("t", COLUMNS=[{"name": "C0"}]),
        }
    )
    appended_df = descriptions.load_descriptions(run, files_df)
    assert values(appended_df, "file_path", "entry_nbr", "object_name") == [
        ("descriptions/columns", 0, "T"),
        ("descriptions/columns", 1, "C0"),
        ("descriptions/columns", 2, None),
        ("descriptions/odd-list", 0, "T"),
    ]
    assert values(descriptions.load_descriptions(run, files_df)) == []
    catalog_df = descriptions.description_catalog(run).read()
    assert values(get_quarantined_rows(catalog_df), "outcome") == [
        "malformed",
        "no_table",
        "unknown_table",
    ]
    assert len(set(values(catalog_df, "run_id", "row_cre_dt", "row_cre_usr_id"))) == 1


def test_every_live_inventoried_object_gets_one_description(spark, data_dir, model):
    descriptions_df = descriptions.generate_descriptions(
        Run.scratch(spark, data_dir), model
    )
    expected = run_sql(data_dir, "describable_objects")
    assert_same_rows(descriptions_df.select(*expected.column_names), expected)


def test_wide_table_without_schema_row_is_requested_in_chunks_and_described_once(
    sandbox, model
):
    column_names = sorted(f"C{i}" for i in range(450))
    objects = make_inventory_and_live_rows("TABLE", table_name="T")
    for name in column_names:
        objects += make_inventory_and_live_rows(
            "COLUMN", table_name="T", column_name=name
        )
    run = sandbox.fill(catalog_objects=objects)
    descriptions_df = descriptions.generate_descriptions(run, sandbox.recording(model))
    expected = [*(("COLUMN", name) for name in column_names), ("TABLE", "T")]
    assert values(descriptions_df, "object_domain", "object_name") == expected
    first_prompt, *other_prompts = (
        json.loads(request.body) for request in sorted(sandbox.requests_sent())
    )
    assert (
        first_prompt["columns"] + first_prompt["other_columns"] == column_names
        and len(other_prompts) == 2
    )
    assert values(descriptions.generate_descriptions(run, model)) == []


def test_restart_does_not_resend_model_requests(sandbox, run, model):
    with outage(
        Table, "append", when=lambda table, *_: table.folder.path.endswith("catalog")
    ):
        descriptions.generate_descriptions(run, sandbox.recording(model))
    assert (
        descriptions.generate_descriptions(run, sandbox.recording(model)).count() == 31
    )
    assert sandbox.keys_sent() == ["D/S/T/0"]


def test_reports_and_retries_only_the_rejected_request(sandbox, model):
    def reject_table_u(request):
        return Response(403, "forbidden") if "/U/" in request.key else model(request)

    objects = [
        row
        for name in "TU"
        for row in make_inventory_and_live_rows("TABLE", table_name=name)
    ]
    run = sandbox.fill(catalog_objects=objects)
    with pytest.raises(
        descriptions.MissingDescriptionsError, match="1 requests .* D/S/U/0 .* 403"
    ):
        descriptions.generate_descriptions(run, reject_table_u)
    descriptions.generate_descriptions(run, sandbox.recording(model))
    assert sandbox.keys_sent() == ["D/S/U/0"]
    assert values(descriptions.description_catalog(run).read(), "table_name") == [
        "T",
        "U",
    ]


def test_comment_statements_are_stored_for_the_given_owner(run):
    statements_df = comments.write_table_comments(run, "ME")
    assert values(statements_df, "comment_statement") == [
        "alter table D.S.T set comment = 'Its 100%s';"
    ]
    comments.write_table_comments(run, "me")
    assert values(run.table("table_comment_statements").read()) == []


def test_comments_use_latest_description_per_object(sandbox, run):
    def load_column_descriptions(day: int, *columns: tuple) -> None:
        column_entries = [{"name": name, "description": text} for name, text in columns]
        files_df = sandbox.files(
            {f"descriptions/{9 - day}": result("T", COLUMNS=column_entries)}
        )
        descriptions.load_descriptions(run.at_time(datetime(2026, 1, day)), files_df)

    load_column_descriptions(1, ("C0", "Old"), ("C1", "Kept"))
    load_column_descriptions(2, ("C0", "The payer's"), ("C1", None))
    assert values(comments.write_description_comments(run), "comment_statement") == [
        "alter table D.S.T MODIFY COLUMN C0 comment 'The payers';",
        "alter table D.S.T MODIFY COLUMN C1 comment 'Kept';",
        "alter table D.S.T set comment = 'A table';",
    ]
