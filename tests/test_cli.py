"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tests.support import FEED_SETTINGS, values
from tidewharf import cli
from tidewharf.plans.entities import ACCOUNT
from tidewharf.plans.feed.receivers import check_contact


def run_options(sandbox) -> list[str]:
    path_options = [
        "--data",
        sandbox.data_dir,
        "--warehouse",
        sandbox.run.warehouse_dir,
    ]
    return [*path_options, "--run-time", "2026-01-01T01:00+01:00"]


def test_job_parameters_are_parsed_as_typed_options(sandbox):
    def parse_job_args(job: str, options: str):
        return cli.build_parser().parse_args(
            ["job", job, *run_options(sandbox), *options.split()]
        )

    sender = "tidewharf.plans.feed.receivers:check_contact"
    args = parse_job_args(
        "send_contact_batches", f"--sender {sender} --retry-pauses 0.5 2 --resume"
    )
    assert (args.sender, args.retry_pauses, args.resume) == (
        check_contact,
        [0.5, 2],
        True,
    )
    assert (args.run_time, args.batch_size) == (datetime(2026, 1, 1), 2000)
    assert parse_job_args("close_open_load", "--entity account").entity == ACCOUNT
    for invalid_options in ("", "--sender no_such_module:send"):
        with pytest.raises(SystemExit):
            parse_job_args("send_contact_batches", invalid_options)


def test_query_command_writes_result(spark, sandbox, tmp_path):
    sandbox.fill(providers=[{"provider_id": 1, "tax_id": "4-2"}])
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "provider_tax_id_clean",
            "--data",
            sandbox.data_dir,
            "--output",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path)) == [(1, "000000042", 1)]


def test_job_command_ingests_landing_dir_and_show_prints_table(
    sandbox, tmp_path, capsys
):
    channels_dir = tmp_path / "landing" / "channels"
    channels_dir.mkdir(parents=True)
    (channels_dir / "a.csv").write_text("header\n1,Kiosk,3,4,5,6\n")
    cli.main(
        [
            "job",
            "land_channels",
            *run_options(sandbox),
            "--landing",
            str(channels_dir.parent),
        ]
    )
    for subcommand in ("compact", "show"):
        cli.main([subcommand, "channels", "--warehouse", sandbox.run.warehouse_dir])
    assert "Kiosk" in capsys.readouterr().out


def test_stream_command_reads_input_table(sandbox):
    sandbox.fill(
        response_log=[{"row_cre_dt": datetime(2025, 1, 1), "response_status": 200}]
    )
    cli.main(["stream", "stream_response_health", *run_options(sandbox)])
    assert values(sandbox.run.table("response_health").read(), "ok_count") == [1]


def test_missing_settings_give_one_line_error_and_show_prints_ledger(sandbox, capsys):
    sender = "tidewharf.plans.feed.receivers:check_contact"
    command = ["job", "send_contact_updates", *run_options(sandbox), "--sender", sender]
    with pytest.raises(
        SystemExit, match="^error: MARKETING has no CONTACT feed settings$"
    ):
        cli.main([*command, "--app", "MARKETING"])
    sandbox.fill(ref_codes=FEED_SETTINGS)
    cli.main([*command, "--app", "MARKETING"])
    cli.main(["show", "contact_load_ledger", "--warehouse", sandbox.run.warehouse_dir])
    assert "1990-01-01" in capsys.readouterr().out
