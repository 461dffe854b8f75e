"""Tests for warehouse tables, journals, scratch storage and file formats."""

import os
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import SparkFiles
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import RUN_TIME, create_df, values
from tidewharf.errors import JobError
from tidewharf.run import Run
from tidewharf.sources import scratch
from tidewharf.sources.csv_files import export_csv, read_csv
from tidewharf.sources.folders import Folder
from tidewharf.sources.journal import ConcurrentRunError, Journal
from tidewharf.sources.landing import read_landing_folder


def test_unwritten_table_is_empty_with_schema_and_raises_without(sandbox):
    assert values(sandbox.run.table("numbers", "id bigint").read()) == []
    with pytest.raises(JobError, match="nothing has been written"):
        sandbox.run.table("numbers").read()


def test_append_is_idempotent_per_label(spark, sandbox):
    table = sandbox.run.table("numbers")
    table.append(spark.range(2), "first")
    table.append(spark.range(5, 6), "second")
    assert values(table.append(spark.range(100), "first")) == [0, 1]
    assert values(sandbox.run.table("numbers").read()) == [0, 1, 5]


def test_replace_can_read_from_target_table(spark, sandbox):
    table = sandbox.run.table("numbers")
    original_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 10 AS id"))
    assert (values(original_df), values(table.read())) == ([0, 1, 2], [0, 10, 20])
    assert len(table.unused_folders()) == 1


def test_failed_append_leaves_table_unchanged(spark, sandbox):
    table = sandbox.run.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "broken")
    assert values(table.read()) == [0, 1, 2]
    assert not table.has("broken")


def test_append_after_stale_read_is_rejected(spark, sandbox):
    slow_writer = sandbox.run.table("numbers", "id bigint")
    fast_writer = sandbox.run.table("numbers")
    missing_df = spark.range(3).join(slow_writer.read(), "id", "left_anti")
    fast_writer.append(spark.range(3))
    with pytest.raises(ConcurrentRunError):
        slow_writer.append(missing_df)


def test_compaction_preserves_rows_partitions_and_labels(spark, sandbox):
    df = spark.range(4).selectExpr("id", "id < 2 AS is_small")
    table = sandbox.run.table("numbers", partition_by=("is_small",))
    table.append(df, "first")
    table.append(df, "second")
    sandbox.run.table("numbers").compact()
    assert values(table.append(df.limit(1), "first")) == values(df)
    assert values(table.read()) == values(df.union(df))
    assert len(table.read().inputFiles()) == len(table.unused_folders()) == 2


def test_appends_write_incremental_entries_and_all_labels_survive_compaction(
    spark, sandbox
):
    table = sandbox.run.table("numbers")
    labels = [f"batch-{i}" for i in range(70)]
    append = table.prepare_appends(spark.range(71), F.concat(F.lit("batch-"), "id"))
    for label in labels:
        append(label)
    sizes = [
        path.stat().st_size for path in Path(table.folder.path).glob("versions/*.json")
    ]
    assert len(sizes) == 70 and max(sizes) < min(sizes) + 10

    table.compact()
    reopened = Run(spark, "", sandbox.run.warehouse_dir, RUN_TIME).table("numbers")
    assert all(map(reopened.has, labels)) and not reopened.has("batch-70")
    assert (values(reopened.rows_of("batch-0")), reopened.read().count()) == ([0], 70)


def test_compaction_moves_labels_from_journal_to_parquet(spark, sandbox):
    table = sandbox.run.table("numbers")
    for label, df in (("first", spark.range(2)), ("without-rows", spark.range(0))):
        table.append(df, label)
        table.compact()
    entry = sandbox.run.journal("numbers/versions").latest()
    assert entry["labels"] == [] and len(entry["folders"]) == 1
    labels_path = (table.folder / entry["label_folder"]).path
    assert values(spark.read.parquet(labels_path)) == ["first", "without-rows"]
    superseded = [path for path in table.unused_folders() if "/labels=" in path]
    assert len(superseded) == 1 and labels_path not in superseded

    reopened = Run(spark, "", sandbox.run.warehouse_dir, RUN_TIME).table("numbers")
    assert values(reopened.append(spark.range(5, 6), "new")) == [5]
    assert values(reopened.append(spark.range(9), "first")) == [0, 1]
    assert values(reopened.append(spark.range(9), "without-rows")) == []
    assert values(reopened.read()) == [0, 1, 5]
    reopened.replace(spark.range(1))
    assert not reopened.has("first") and not reopened.has("new")


def test_replace_partitions_preserves_labels(spark, sandbox):
    df = spark.range(4).selectExpr("id", "id < 2 AS is_small")
    table = sandbox.run.table("numbers", partition_by=("is_small",))
    table.append(df, "first")
    table.replace_partitions(df.filter("id = 0"))
    table.compact()
    assert sandbox.run.journal("numbers/versions").latest()["labels"] == []
    table.append(df, "first")
    assert values(table.read(), "id") == [0, 2, 3]


def test_greatest_id_does_not_scan_table(spark, sandbox, event_log):
    table = sandbox.run.table("numbers", "id bigint", id_column="id")
    assert table.greatest_id() is None
    for df in (spark.range(9), spark.range(3), spark.range(5).limit(0)):
        table.append(df)
    with event_log.plans(spark) as plans:
        assert table.greatest_id() == 8
    assert not plans


def test_append_rejects_column_type_mismatch(spark, sandbox):
    with pytest.raises(TypeError, match="id must be string"):
        sandbox.run.table("numbers", "id string").append(spark.range(1))


def test_replacing_and_dropping_partitions_leaves_others_unchanged(spark, sandbox):
    schema = "note string, day date"
    days = [None, *(date(2025, 1, i) for i in (1, 2, 3))]
    table = sandbox.run.table("notes", schema, ("day",))
    table.replace(create_df(spark, schema, [("old", day) for day in days]))
    files_before = set(table.read().inputFiles())
    table.replace_partitions(
        create_df(spark, schema, [("new", days[3])]),
        also_drop=lambda day: day == "2025-01-01",
    )
    assert values(table.read()) == [("new", days[3]), ("old", None), ("old", days[2])]
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert len(table.unused_folders()) == 2


def test_partition_values_support_special_characters(spark, sandbox):
    schema = "nbr int, name string"
    names = ["a b", "a/b=c", "50%", "{x}[y]*?", "007", "a,b"]
    table = sandbox.run.table("names", schema, ("name",))
    table.replace(create_df(spark, schema, enumerate(names)))
    table.replace_partitions(
        create_df(spark, schema, []), also_drop=lambda name: name == "a/b=c"
    )
    assert values(table.read(), "name") == sorted(set(names) - {"a/b=c"})


def test_journal_entry_is_single_file_on_local_filesystem(spark, tmp_path):
    folder = tmp_path / "50% é" / "log"
    Journal(Folder(spark, f"file:{folder}")).add({"note": "first"}, after=None)
    assert os.listdir(folder) == ["0000000001.json"]


def test_journal_supports_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.journals.link./store", tmp_path.as_uri())
    first, second = (
        Journal(Folder(spark, "viewfs://journals/store/log")) for _ in range(2)
    )
    second.add({"note": "b"}, after=first.add({"note": "a"}, after=None))
    assert first.latest() == {"note": "b", "entry_nbr": 2}
    assert values(first.read("note string")) == [(1, "a"), (2, "b")]


def test_journal_rejects_conflicting_concurrent_write(sandbox):
    first = sandbox.run.journal("log")
    second = sandbox.run.journal("log")
    base_entry = first.add({"at": datetime(2025, 1, 1, 0, 0, 0, 7)}, after=None)
    first.add({"at": datetime(2025, 1, 2)}, after=base_entry)
    with pytest.raises(ConcurrentRunError):
        second.add({"at": datetime(2025, 1, 3)}, after=base_entry)
    assert values(second.read("at timestamp_ntz")) == [
        (1, datetime(2025, 1, 1, 0, 0, 0, 7)),
        (2, datetime(2025, 1, 2)),
    ]


def test_staging_uses_shared_folder_and_cleans_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch.staged(spark.range(3)) as staged_df:
        staged_file = urlparse(staged_df.inputFiles()[0]).path
        assert Path(staged_file).exists()
        raise ZeroDivisionError
    assert staged_file.startswith(urlparse(scratch.get_shared_folder(spark).path).path)
    assert not Path(staged_file).parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "master, setting", [("local[2]", None), ("yarn", "hdfs:/shared")]
)
def test_checkpoint_dir_uses_config_or_falls_back_to_app_dir(spark, master, setting):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    path = scratch.get_shared_folder(session).path
    assert checkpoint_dirs == [path]
    assert path == setting if setting else SparkFiles.getRootDirectory() in path


def test_write_and_count_handles_plan_optimized_to_empty(spark):
    empty_df = (
        spark.range(5)
        .filter("id > 9")
        .repartition(2)
        .join(spark.range(5), "id")
        .distinct()
    )
    assert scratch.write_and_count(scratch.checkpoint, empty_df)[1] == 0
    assert (
        scratch.write_and_count(scratch.materialize, spark.range(5), F.col("id") > 2)[1]
        == 2
    )


def test_read_landing_folder_returns_path_mtime_and_content(spark, tmp_path):
    contents = {
        "channels/region=north/a b%20#1.csv": "é\r\n",
        "scanner/x.json": "{}",
        "y/z": "",
    }
    for path, content in contents.items():
        file = tmp_path / "the landing" / path
        file.parent.mkdir(parents=True)
        file.write_bytes(content.encode())
        os.utime(file, (0, 86_400))
    files_df = read_landing_folder(spark, str(tmp_path / "the landing"))
    assert values(files_df) == [
        (path, datetime(1970, 1, 2), text) for path, text in contents.items()
    ]


def test_csv_export_round_trips_special_characters(spark, sandbox):
    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "é",
        "#",
        "null",
        "'",
    ]
    rows = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randint(0, 4))) or None
            for _ in range(3)
        )
        for _ in range(3000)
    ]
    df = create_df(spark, "a string, b string, c string", rows)
    folder = export_csv(df, sandbox.run.warehouse, "export")
    assert values(read_csv(folder, df.columns)) == values(df)


def test_completed_export_is_not_overwritten(spark, sandbox):
    for number in (1, 2):
        folder = export_csv(
            spark.range(1).select(F.lit(number)), sandbox.run.warehouse, "export"
        )
    assert values(read_csv(folder, ["number"])) == ["1"]
