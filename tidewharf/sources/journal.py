"""Append-only control tables: a few small entries per run, each written exactly once."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

from tidewharf.errors import JobError
from tidewharf.sources.folders import Folder
from tidewharf.sources.inputs import create_empty_df

Entry = dict[str, Any]


class ConcurrentRunError(JobError):
    """Raised when a concurrent run has written to the same journal first."""


class Journal:
    """A folder of sequentially numbered JSON files, which Spark reads as one table.

    Writes use optimistic concurrency control: each writer passes the entry its write is based on.
    If two runs pass the same entry, only one can append the next, so check-then-write is safe.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known_through = 0

    def latest(self) -> Entry | None:
        return next(self.newest_first(), None)

    def newest_first(self, after: int = 0) -> Iterator[Entry]:
        """Yield the entries with a number greater than `after`, newest first."""
        for entry_nbr in range(self._last_entry_nbr(after), after, -1):
            yield json.loads(self.folder.read_text(_format_entry_file_name(entry_nbr)))

    def add(self, values: Entry, after: Entry | None) -> Entry:
        """Append the entry that follows `after`, or the first entry if `after` is None."""
        entry = {**values, "entry_nbr": after["entry_nbr"] + 1 if after else 1}
        entry_json = json.dumps(entry, default=lambda timestamp: timestamp.isoformat())
        try:
            self.folder.create_text(
                _format_entry_file_name(entry["entry_nbr"]), entry_json
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"another run has changed {self.folder.path}"
            ) from error
        self._known_through = entry["entry_nbr"]
        return json.loads(entry_json)

    def read(self, schema: str) -> DataFrame:
        """Read all entries as a DataFrame with `entry_nbr` and the columns in `schema`."""
        spark = self.folder.spark
        schema = f"entry_nbr bigint, {schema}"
        if not self.folder.exists():
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).json(self.folder.path, mode="FAILFAST")

    def _last_entry_nbr(self, lower_bound: int) -> int:
        """Find the last entry number by exponential search, since listing files scales poorly."""
        last_nbr = max(lower_bound, self._known_through)
        step = 1
        while self._has(last_nbr + step):
            last_nbr, step = last_nbr + step, 2 * step
        while step := step // 2:
            last_nbr += step * self._has(last_nbr + step)
        self._known_through = last_nbr
        return last_nbr

    def _has(self, entry_nbr: int) -> bool:
        return self.folder.holds(_format_entry_file_name(entry_nbr))


def _format_entry_file_name(entry_nbr: int) -> str:
    return f"{entry_nbr:010d}.json"
