"""Run context for all jobs: input and output locations, logical run time and user."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.functions.times import timestamp_literal
from tidewharf.sources.folders import Folder
from tidewharf.sources.inputs import Inputs
from tidewharf.sources.journal import Journal
from tidewharf.sources.scratch import create_scratch_folder
from tidewharf.sources.table import Table
from tidewharf.sources.versions import Versions

# Ad hoc queries use a fixed run time so that their results are reproducible.
QUERY_RUN_TIME = datetime(2026, 1, 1)
DEFAULT_USER = "WAREHOUSE_JOB"


@dataclass(frozen=True)
class Run:
    """Context for a single job execution.

    `at` is the logical run time in UTC. Jobs timestamp rows with `at` rather than wall-clock
    time, and treat a run with the same `at` as a restart.
    """

    spark: SparkSession
    data_dir: str
    warehouse_dir: str
    at: datetime
    user: str = DEFAULT_USER
    _versions: dict[str, Versions] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, user: str = DEFAULT_USER
    ) -> Run:
        """Create a run on an empty temporary warehouse that is deleted on application exit."""
        return cls(
            spark,
            data_dir,
            create_scratch_folder(spark, "warehouse").path,
            QUERY_RUN_TIME,
            user,
        )

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.data_dir)

    @property
    def warehouse(self) -> Folder:
        return Folder(self.spark, self.warehouse_dir)

    @cached_property
    def stamps(self) -> dict[str, Column]:
        """The audit columns (creation time and user) for rows written by this run."""
        return {
            "row_cre_dt": timestamp_literal(self.at),
            "row_cre_usr_id": F.lit(self.user),
        }

    def at_time(self, run_time: datetime) -> Run:
        """Return a run on the same warehouse with the given logical run time."""
        return replace(self, at=run_time)

    def table(
        self,
        name: str,
        schema: str | None = None,
        partition_by: tuple[str, ...] = (),
        id_column: str | None = None,
    ) -> Table:
        """Return a warehouse table. The run caches its read position in the table's journal."""
        folder = self.warehouse / name
        versions = self._versions.setdefault(
            folder.path, Versions(Journal(folder / "versions"))
        )
        return Table(folder, versions, schema, partition_by, id_column)

    def journal(self, name: str) -> Journal:
        return Journal(self.warehouse / name)

    def label(self, job_name: str) -> str:
        """Return the label for a job's writes in this run, which is stable across restarts."""
        return f"{job_name}@{self.at.isoformat()}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns for creation time and user."""
        return df.withColumns(self.stamps)
