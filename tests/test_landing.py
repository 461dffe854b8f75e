"""Tests for channel files, bulk results, report grids and database extracts.

The malformed files are synthetic.
"""

import csv
import io
import json
import re
from collections import Counter
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import values
from tidewharf.plans.feed.bulk import log_bulk_results
from tidewharf.plans.feed.queries import bulk_result_log
from tidewharf.plans.landing.channels import (
    channel_table,
    land_channel_folder,
    land_channels,
)
from tidewharf.plans.landing.queries import channel_csv_to_parquet
from tidewharf.plans.reports.grids import normalise_grid
from tidewharf.plans.reports.queries import report_grid_normalise
from tidewharf.sources.landing import get_quarantined_rows


def read_landed_files(data_dir: str, folder: str) -> dict[str, str]:
    files = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    return {
        f["file_path"]: f["content"]
        for f in files
        if f["file_path"].startswith(f"{folder}/")
    }


def test_channel_parsing_matches_python_csv(spark, data_dir):
    expected = Counter()
    for path, content in read_landed_files(data_dir, "channels").items():
        reader = csv.reader(
            io.StringIO(content, newline=""), escapechar="\\", doublequote=False
        )
        for record in list(filter(None, reader))[1:]:
            if len(record) == 6:
                expected[(path, *(field or None for field in record))] += 1
    assert Counter(values(channel_csv_to_parquet(spark, data_dir))) == expected


def test_channel_load_from_folder_matches_load_from_table(
    spark, sandbox, data_dir, tmp_path
):
    contents = read_landed_files(data_dir, "channels") | {
        "channels/a+b 50%.csv": "header\n1,2,3,4,5,6"
    }
    for path, content in contents.items():
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode())

    def read_channel_rows() -> list:
        return values(channel_table(sandbox.run).read().drop("ragged_record"))

    land_channels(sandbox.run, sandbox.files(contents))
    rows_from_table = read_channel_rows()
    land_channel_folder(sandbox.run, str(tmp_path / "landing"))
    assert read_channel_rows() == rows_from_table


def test_channel_load_quarantines_ragged_records_and_overwrites_on_rerun(sandbox):
    content = (
        '\nA,B,C,D,E,F\n01, x ,"",NULL,a\\b,"q\\"\\\\,\r\n"\r\n\r\n1,2\n1,2,3,4,5,6,7'
    )
    files_df = sandbox.files(
        {"channels/k=v/a.csv": content, "channels/b.csv": "", "other/c.csv": content}
    )
    land_channels(sandbox.run, files_df)
    valid_df = land_channels(sandbox.run, files_df)
    assert values(valid_df) == [
        ("channels/k=v/a.csv", "01", " x ", None, "NULL", "a\\b", 'q"\\,\r\n')
    ]
    assert all(name.endswith(".snappy.parquet") for name in valid_df.inputFiles())
    quarantined_df = get_quarantined_rows(channel_table(sandbox.run).read())
    assert values(quarantined_df, "file_path", "ragged_record") == [
        ("channels/k=v/a.csv", "1,2"),
        ("channels/k=v/a.csv", "1,2,3,4,5,6,7"),
    ]


def test_bulk_result_parsing_matches_python_csv(spark, data_dir):
    files = read_landed_files(data_dir, "bulk")
    expected = Counter()
    for job_id in (path.split("/")[1] for path in files if path.endswith("/job.json")):
        try:
            state = json.loads(files[f"bulk/{job_id}/job.json"]).get("state")
        except ValueError:
            state = None
        if state != "JobComplete":
            expected[job_id, None, state, "Bulk job did not complete"] += 1
            continue
        for name, status in (("successful", "SUCCESS"), ("failed", "FAILED")):
            content = files.get(f"bulk/{job_id}/{name}.csv", "")
            for record in csv.DictReader(io.StringIO(content, newline="")):
                contact_id = record["sf__Id"] or record["Id"]
                expected[job_id, contact_id, status, record.get("sf__Error", "")] += 1
    assert Counter(values(bulk_result_log(spark, data_dir))) == expected


def test_each_bulk_job_is_logged_once(sandbox):
    contents = {
        "bulk/done/job.json": '{"state": "JobComplete"}',
        "bulk/done/failed.csv": 'Id,extra,sf__Error\n\nc1,x,"bad, ""very""\nbad"\nc2\n',
        "bulk/done/successful.csv": "sf__Error,sf__Id,Id\nignored,,\n",
        "bulk/done/old/failed.csv": "Id\nc3\n",
        "bulk/cut/job.json": '{"state": "JobComplete"',
        "bulk/cut/successful.csv": "Id\nc4\n",
        "bulk/orphan/successful.csv": "Id\nc5\n",
    }
    logged_df = log_bulk_results(sandbox.run, sandbox.files(contents))
    assert values(logged_df.drop("row_cre_dt", "row_cre_usr_id")) == [
        ("cut", None, None, "Bulk job did not complete"),
        ("done", "", "SUCCESS", ""),
        ("done", "c1", "FAILED", 'bad, "very"\nbad'),
        ("done", "c2", "FAILED", ""),
    ]
    contents["bulk/orphan/job.json"] = '{"state": "JobComplete"}'
    rerun_df = log_bulk_results(sandbox.run, sandbox.files(contents))
    assert values(rerun_df, "contact_id", "row_cre_dt") == [("c5", sandbox.run.at)]


def test_report_grid_parsing_matches_python_csv(spark, data_dir):
    expected = []
    for path, content in read_landed_files(data_dir, "reports").items():
        lines = re.split(r"\r?\n", content)
        for line_number, line in enumerate(lines if lines[-1] else lines[:-1], 1):
            cells = [cell.strip(" \t") for cell in next(csv.reader([line])) + [""] * 4][
                :4
            ]
            if line_number > 1 or cells != ["TABLE", "DATE", "RECORD_COUNT", "AMOUNT"]:
                expected.append((path, line_number, *cells))
    assert values(report_grid_normalise(spark, data_dir)) == sorted(expected)


def test_normalise_grid_drops_only_leading_header(sandbox):
    header = " TABLE ,DATE,RECORD_COUNT,\tAMOUNT,NOTE"
    grid_df = normalise_grid(
        sandbox.files({"a": f'{header}\r\n\n"x,""y""",1\n{header}\n', "b": ""})
    )
    assert values(grid_df.drop("file_path")) == [
        (2, "", "", "", ""),
        (3, 'x,"y"', "1", "", ""),
        (4, "TABLE", "DATE", "RECORD_COUNT", "AMOUNT"),
    ]


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"
