"""Commit log that tracks which folders make up a warehouse table.

Every write goes to a new folder, ``<table>/<number>``. It is committed once that folder contains
``_table.json``, which describes the whole table at that version. ``_newest`` stores the last
allocated version number, so the current version can be found without listing every write.
"""

import json
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from shelfmargin.sources.files import FileSystem

COMMIT_MARKER = "_table.json"
_LATEST_POINTER = "_newest"

# Identifies a unit of input: a delivery name, or a monotonically increasing micro-batch ID.
LoadId = str | int


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and clustering of a table's files. Later writes use the same layout.

    ``partition_by`` is a low-cardinality SQL expression, such as a month.
    ``cluster_by`` lists key columns; rows with the same key are colocated and sorted by key.
    """

    partition_by: str | None = None
    cluster_by: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class ChangeSet:
    """Change folders that supersede base rows with matching ``keys``; ``rows`` is their total."""

    keys: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    rows: int = 0


@dataclass(frozen=True)
class Version:
    """Table metadata as of version ``number``.

    ``rows`` counts the rows written to ``folders``. All writes after version ``rewritten_at``
    were appends. ``notes`` holds custom metadata stored by jobs.
    """

    schema: StructType
    layout: TableLayout = TableLayout()
    number: int = 0
    rewritten_at: int = 0
    folders: list[str] = field(default_factory=list)
    rows: int = 0
    changes: ChangeSet = ChangeSet()
    loads: list[str] = field(default_factory=list)
    last_batch: int = -1
    notes: dict = field(default_factory=dict)

    def has_load(self, load: LoadId | None) -> bool:
        return load <= self.last_batch if isinstance(load, int) else load in self.loads

    def to_marker(self) -> dict:
        """Serialize the version, storing consecutive writes as ranges to keep the marker small."""
        numbers = sorted(int(folder) for folder in self.folders if folder.isdigit())
        runs = [
            list(run)
            for _, run in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
        ]
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
            "changes": asdict(self.changes),
            "folders": [folder for folder in self.folders if not folder.isdigit()],
            "writes": [(run[0][1], run[-1][1]) for run in runs],
        }

    @classmethod
    def from_marker(cls, marker: dict) -> "Version":
        ranges = [range(first, last + 1) for first, last in marker.pop("writes")]
        parsed = {
            "schema": StructType.fromJson(marker["schema"]),
            "layout": TableLayout(**marker["layout"]),
            "changes": ChangeSet(**marker["changes"]),
            "folders": marker["folders"]
            + [format_version_name(n) for run in ranges for n in run],
        }
        return cls(**marker | parsed)


def format_version_name(number: int) -> str:
    return f"{number:010d}"


@dataclass(frozen=True)
class TableLog:
    """Log of the numbered versions in a table's folder."""

    files: FileSystem
    folder: str

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in range(self._last_number(), 0, -1):
            path = f"{self.folder}/{format_version_name(number)}/{COMMIT_MARKER}"
            if self.files.exists(path):
                return Version.from_marker(json.loads(self.files.read_text(path)))
        return None

    def next_number(self) -> int:
        number = self._last_number() + 1
        self.files.write_text(
            f"{self.folder}/{_LATEST_POINTER}",
            format_version_name(number),
            overwrite=True,
        )
        return number

    def _last_number(self) -> int:
        path = f"{self.folder}/{_LATEST_POINTER}"
        name = ""
        # The pointer file may be missing or partially written; fall back to a slower listing.
        with suppress(Py4JJavaError):
            name = self.files.read_text(path) if self.files.exists(path) else ""
        if len(name) == len(format_version_name(0)):
            return int(name)
        return int(
            next(filter(str.isdigit, self.files.names_descending(self.folder)), 0)
        )
