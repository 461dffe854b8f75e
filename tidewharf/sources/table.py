"""Parquet tables with atomic commits and idempotent appends across restarts.

Spark writes each change to a new folder, which is then committed atomically by a journal entry
that references it. Files are never overwritten or deleted, so a table can be rewritten from its
own data.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewharf.errors import JobError
from tidewharf.sources.folders import Folder
from tidewharf.sources.inputs import create_empty_df
from tidewharf.sources.journal import ConcurrentRunError, Entry
from tidewharf.sources.versions import Versions

# The folder name that Spark gives to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each row stores the label of its write so it can still be looked up after compaction.
_LABEL_COLUMN = "_label"
_LABEL_SCHEMA = f"{_LABEL_COLUMN} string"
# The journal tracks committed writes, so _SUCCESS marker files are unnecessary.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Table:
    """A versioned Parquet table.

    With a declared `schema`, the table reads as empty before the first write, and columns missing
    from a write read as null. Otherwise, it uses the schema of the latest write.

    Every write returns its rows as read back from storage. A `label` is an idempotency key: reusing
    a committed label is a no-op that returns the rows of the original write. A write that follows
    a `read` raises `ConcurrentRunError` if another run has modified the table in between.
    """

    def __init__(
        self,
        folder: Folder,
        versions: Versions,
        schema: str | None = None,
        partition_by: tuple[str, ...] = (),
        id_column: str | None = None,
    ):
        self.folder = folder
        self._versions = versions
        self._declared = StructType.fromDDL(schema) if schema else None
        self._partition_by = list(partition_by)
        self._id_column = id_column
        self._version_read: int | None = None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._versions.refreshed().number

    @property
    def generation(self) -> int:
        """The number of full overwrites; appends and compaction do not count."""
        return self._versions.refreshed().latest["generation"]

    def exists(self) -> bool:
        return self.version > 0

    def has(self, label: str | None) -> bool:
        """Return whether `label` is committed. Looking up compacted labels runs a Spark job."""
        if label in self._versions.refreshed().folders_of_label:
            return True
        if not (label and self._versions.label_folder):
            return False
        return not self._stored_labels().filter(F.col(_LABEL_COLUMN) == label).isEmpty()

    def read(self) -> DataFrame:
        self._version_read = self.version
        return self._scan(self._versions.folders, self._schema())

    def greatest_id(self) -> int | None:
        """Return the maximum `id_column` value, scanning only files registered by `start_from`."""
        self._version_read = self.version
        max_ids = [self._versions.latest["greatest_id"]]
        if external := [
            name for name in self._versions.folders if not _is_managed_folder(name)
        ]:
            max_ids += (
                self._scan(external, self._schema()).agg(F.max(self._id_column)).first()
            )
        return _max_id(*max_ids)

    def start_from(self, path: str) -> None:
        """Initialize the table from existing Parquet files, in place. Needs a declared schema."""
        if not self.exists():
            changes = {"folders": [Folder(self.folder.spark, path).qualified]}
            self._commit(self._versions.latest, changes | self._layout(self._declared))

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        on_written: Callable[[], object] = lambda: None,
    ) -> DataFrame:
        """Append `df` and call `on_written`. Skip both if `label` is already committed."""
        base_entry = self._entry_to_change()
        if self.has(label):
            return self.rows_of(label, df.schema)
        metadata = self._write(df, base_entry, F.lit(label))
        self._commit(base_entry, metadata, [label] if label else [])
        on_written()
        return self._scan(metadata["folders"], df.schema)

    def prepare_appends(
        self, df: DataFrame, label_col: Column
    ) -> Callable[[str], DataFrame]:
        """Stage rows for multiple labels in one job and return a function that commits one label.

        Labels must be plain names. Staged rows are not visible unless their label is committed.
        """
        base_entry = self._entry_to_change()
        metadata = self._write(df, base_entry, label_col, by_label=True)
        folders = {
            _parse_partition_value(folder): folder for folder in metadata["folders"]
        }

        def commit_append(label: str) -> DataFrame:
            nonlocal base_entry
            if not self.has(label):
                self._commit(
                    base_entry, metadata | {"folders": [folders[label]]}, [label]
                )
                base_entry = self._versions.latest
            return self.rows_of(label, df.schema)

        return commit_append

    def rows_of(self, label: str, schema: StructType | None = None) -> DataFrame:
        """Return the rows appended under `label`."""
        return self.rows_of_all([label], schema)

    def rows_of_all(
        self, labels: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Return the rows for `labels`, scanning only their folders unless any were compacted."""
        for label in labels:
            if not self.has(label):
                raise KeyError(label)
        folders = self._versions.folders_of_label
        schema = schema or self._schema()
        if all(label in folders for label in labels):
            return self._scan(
                [folder for label in labels for folder in folders[label]], schema
            )
        labelled_df = self._scan(self._versions.folders, _add_label_field(schema))
        return labelled_df.filter(F.col(_LABEL_COLUMN).isin(*labels)).drop(
            _LABEL_COLUMN
        )

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] = lambda staged_df: None,
    ) -> DataFrame:
        """Overwrite the table. `validate` receives the staged rows and can raise to abort."""
        base_entry = self._entry_to_change()
        metadata = self._write(df, base_entry, F.lit(None))
        staged_df = self._scan(metadata["folders"], df.schema)
        validate(staged_df)
        new_generation = {
            "generation": base_entry["generation"] + 1,
            "label_folder": None,
        }
        self._commit(base_entry, metadata | new_generation, is_complete=True)
        return staged_df

    def replace_partitions(
        self,
        df: DataFrame,
        also_drop: Callable[[str | None], bool] = lambda value: False,
    ) -> DataFrame:
        """Overwrite the top-level partitions present in `df` without reading the others.

        `also_drop` receives each remaining partition value as a string. If it returns true, that
        partition is dropped in the same commit.
        """
        base_entry = self._entry_to_change()
        metadata = self._write(df, base_entry, F.lit(None))
        replaced = set(map(_parse_partition_value, metadata["folders"]))
        values = {
            folder: _parse_partition_value(folder) for folder in self._versions.folders
        }
        retained_folders = [
            name
            for name, value in values.items()
            if not (value in replaced or also_drop(value))
        ]
        changes = metadata | {"folders": retained_folders + metadata["folders"]}
        self._commit(base_entry, changes | self._store_labels(), is_complete=True)
        return self._scan(metadata["folders"], df.schema)

    def compact(self) -> None:
        """Compact small appends into a single write, preserving lookups by label."""
        base_entry = self._entry_to_change()
        schema = self._schema()
        self._partition_by = base_entry["partition_by"]
        df = self._scan(self._versions.folders, _add_label_field(schema))
        metadata = self._write(
            df.hint("rebalance", *self._partition_by), base_entry, F.col(_LABEL_COLUMN)
        )
        self._commit(base_entry, metadata | self._store_labels(), is_complete=True)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which are safe to delete while no job runs."""
        referenced = set(self._versions.refreshed().folders)
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced if "/" in folder
        }
        unused = []
        for write_dir in self.folder.names("write=*"):
            names = (
                self._partitions(write_dir)
                if write_dir in partitioned_writes
                else [write_dir]
            )
            unused += [name for name in names if name not in referenced]
        unused += sorted(
            set(self.folder.names("labels=*")) - {self._versions.label_folder}
        )
        return [(self.folder / name).path for name in unused]

    def _schema(self) -> StructType:
        stored_schema = self._versions.latest["schema"]
        if not (self._declared or stored_schema):
            raise JobError(f"nothing has been written to {self.folder.path}")
        return self._declared or StructType.fromJson(stored_schema)

    def _layout(self, schema: StructType) -> Entry:
        table_schema = self._declared or schema
        return {"schema": table_schema.jsonValue(), "partition_by": self._partition_by}

    def _entry_to_change(self) -> Entry:
        version_read, self._version_read = self._version_read, None
        if version_read not in (None, self.version):
            raise ConcurrentRunError(
                f"{self.folder.path} has changed since it was read"
            )
        return self._versions.latest

    def _write(
        self,
        df: DataFrame,
        base_entry: Entry,
        label_col: Column,
        by_label: bool = False,
    ) -> Entry:
        """Write `df` to a new folder and return the metadata to commit to the journal."""
        self._check_types(df.schema)
        layout = self._layout(_drop_label_field(df.schema))
        observation = Observation()
        df = df.withColumn(_LABEL_COLUMN, label_col.cast("string"))
        partition_by = self._partition_by
        if by_label:
            df = df.withColumn("append", label_col)
            partition_by = ["append"]
        if self._id_column:
            df = df.observe(observation, F.max(self._id_column).alias("greatest"))
        write_dir = f"write=w{uuid4().hex}"
        path = (self.folder / write_dir).path
        writer = df.write.options(**_NO_SUCCESS_MARKER_OPTIONS)
        writer.parquet(path, partitionBy=partition_by, compression="snappy")
        max_written_id = observation.get["greatest"] if self._id_column else None
        return layout | {
            "folders": self._partitions(write_dir) if partition_by else [write_dir],
            "greatest_id": _max_id(base_entry["greatest_id"], max_written_id),
        }

    def _stored_labels(self) -> DataFrame:
        spark = self.folder.spark
        label_folder = self._versions.label_folder
        if not label_folder:
            return create_empty_df(spark, _LABEL_SCHEMA)
        return spark.read.schema(_LABEL_SCHEMA).parquet(
            (self.folder / label_folder).path
        )

    def _store_labels(self) -> Entry:
        """Write all labels to a new folder so the journal only has to store its name."""
        recent_labels = [(label,) for label in self._versions.folders_of_label]
        if not recent_labels:
            return {}
        labels_df = self.folder.spark.createDataFrame(recent_labels, _LABEL_SCHEMA)
        label_folder = f"labels=w{uuid4().hex}"
        labels_df.union(self._stored_labels()).hint("rebalance").write.parquet(
            (self.folder / label_folder).path, compression="snappy"
        )
        return {"label_folder": label_folder}

    def _commit(
        self,
        base_entry: Entry,
        changes: Entry,
        labels: Sequence[str] = (),
        is_complete: bool = False,
    ) -> None:
        self._versions.add(
            changes | {"labels": labels, "is_complete": is_complete}, base_entry
        )

    def _check_types(self, schema: StructType) -> None:
        expected = {
            field.name: field.dataType.simpleString() for field in self._declared or []
        }
        for field in schema:
            actual = field.dataType.simpleString()
            if expected.get(field.name, actual) != actual:
                raise TypeError(
                    f"{self.folder.path}: {field.name} must be {expected[field.name]}, not {actual}"
                )

    def _partitions(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in (self.folder / write_dir).names("*=*")
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        paths = [
            (self.folder / name).path if _is_managed_folder(name) else name
            for name in folders
        ]
        reader = self.folder.spark.read.schema(schema)
        if not (self._partition_by or self._versions.latest["partition_by"]):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )


def _is_managed_folder(folder: str) -> bool:
    return folder.startswith("write=")


def _add_label_field(schema: StructType) -> StructType:
    return StructType([*schema]).add(_LABEL_COLUMN, "string")


def _drop_label_field(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != _LABEL_COLUMN])


def _max_id(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)
