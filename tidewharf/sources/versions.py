"""Table version tracking, backed by a journal of commits."""

from tidewharf.sources.journal import Entry, Journal

_INITIAL_ENTRY: Entry = {
    "entry_nbr": 0,
    "generation": 0,
    "schema": None,
    "partition_by": [],
    "greatest_id": None,
}


class Versions:
    """A table's current state, refreshed incrementally from new journal entries.

    Each entry lists the `folders` and `labels` it adds. An entry marked `is_complete` is a full
    snapshot that supersedes earlier entries: it lists all folders and references the Parquet
    `label_folder` containing the labels so far. Only labels added since then are held in memory.
    """

    def __init__(self, journal: Journal):
        self._journal = journal
        self.latest = _INITIAL_ENTRY
        self.folders: list[str] = []
        self.folders_of_label: dict[str, list[str]] = {}

    @property
    def number(self) -> int:
        return self.latest["entry_nbr"]

    @property
    def label_folder(self) -> str | None:
        return self.latest.get("label_folder")

    def refreshed(self) -> "Versions":
        new_entries = []
        for entry in self._journal.newest_first(after=self.number):
            new_entries.append(entry)
            if entry["is_complete"]:
                break
        for entry in reversed(new_entries):
            self._apply(entry)
        return self

    def add(self, changes: Entry, after: Entry) -> None:
        """Merge the entry `after` with `changes` and commit the result as the next entry."""
        self._apply(self._journal.add(after | changes, after))

    def _apply(self, entry: Entry) -> None:
        if entry["is_complete"]:
            self.folders, self.folders_of_label = [], {}
        self.folders += entry["folders"]
        self.folders_of_label |= dict.fromkeys(entry["labels"], entry["folders"])
        self.latest = entry
