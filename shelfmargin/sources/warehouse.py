"""A namespace of Parquet tables in one folder, with atomic writes.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode
duplicates rows when a job is retried. Each write therefore goes to a new folder and is committed
with a marker file (see :mod:`~shelfmargin.sources.table_log`). Nothing is deleted, so concurrent
readers are unaffected. Only one writer per table is supported at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shelfmargin.operators.skew import Lookup, range_partition_by_key, hot_key_join
from shelfmargin.scratch import new_scratch_path
from shelfmargin.sources.files import FileSystem, escape_glob
from shelfmargin.sources.store import (
    NoSuchTableError,
    TableError,
    TableExistsError,
    align_to_schema,
)
from shelfmargin.sources.table_log import (
    COMMIT_MARKER,
    ChangeSet,
    TableLayout,
    LoadId,
    TableLog,
    Version,
    format_version_name,
)

_PARTITION_COLUMN = "_partition"
_CHANGE_FIELDS = [
    StructField("_deleted", BooleanType()),
    StructField("_change", LongType()),
]
_MOST_CHANGE_FOLDERS = 32


class Warehouse:
    """Parquet tables under one root folder.

    A ``load`` identifies a unit of input, such as a delivery or a micro-batch. Writes are
    idempotent per table and load: repeating one is a no-op, so jobs are safe to restart. ``notes``
    are custom metadata committed with a write and retained until the table is replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts as long as the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        """List the tables that have at least one committed version."""
        names = [
            _unescape_table_name(name)
            for name in self._files.names_descending(self.root)
        ]
        return sorted(name for name in names if self.exists(name))

    def exists(self, table: str) -> bool:
        return self._log(table).current() is not None

    def version(self, table: str) -> Version:
        """Return the metadata of the table's current version."""
        version = self._log(table).current()
        if version is None:
            raise NoSuchTableError(table, self.root)
        return version

    def has_load(self, table: str, load: LoadId) -> bool:
        version = self._log(table).current()
        return version is not None and version.has_load(load)

    def layout(self, table: str) -> TableLayout:
        return self.version(table).layout

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the result."""
        return self._rows(table, self.version(table))

    def read_partitions_of(self, table: str, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the given rows belong to."""
        current = self._unchanged(table, self.version(table))
        return self._scan(table, current.schema, _get_affected_folders(current, rows))

    def read_since(self, table: str, version_number: int) -> DataFrame:
        """Read the rows appended after a version; raise if any later write was not an append."""
        current = self.version(table)
        if not current.rewritten_at <= version_number <= current.number:
            raise TableError(
                f"{table} has been rewritten since its write {version_number}"
            )
        new_folders = [
            path
            for path in current.folders
            if int(path.partition("/")[0]) > version_number
        ]
        return self._scan(table, current.schema, new_folders)

    def superseded(self, table: str) -> list[str]:
        """List the folders of earlier writes that the current version no longer references."""
        current = self.version(table)
        folder = self._log(table).folder
        referenced = {
            path.partition("/")[0] for path in current.folders + current.changes.folders
        }
        names = (
            set(filter(str.isdigit, self._files.names_descending(folder))) - referenced
        )
        return sorted(
            f"{folder}/{name}" for name in names if int(name) < current.number
        )

    def create(
        self, table: str, rows: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Create a table, raising TableExistsError if it already exists."""
        if self.exists(table):
            raise TableExistsError(table)
        self.replace(table, rows, layout)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout | None = None,
        keep_loads: bool = False,
        load: LoadId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the table. Set ``keep_loads`` if the rows include its previous loads."""
        base = Version(rows.schema, layout or TableLayout())
        if previous := keep_loads and self._log(table).current():
            base = replace(
                _truncate_version(previous), schema=base.schema, layout=base.layout
            )
        if not base.has_load(load):
            self._write(table, rows, base, load, notes)

    def compact(self, table: str) -> None:
        """Compact a table built from many small writes into one folder of well-sized files."""
        current = self.version(table)
        self._write(
            table,
            _rebalance_if_default_layout(self._rows(table, current), current),
            _truncate_version(current),
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        load: LoadId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        current = self._unchanged(
            table, self._log(table).current() or Version(rows.schema)
        )
        if not current.has_load(load):
            rows = align_to_schema(rows, current.schema)
            self._write(table, rows, current, load, notes, only_adds=True)

    def replace_partitions(
        self, table: str, rows: DataFrame, load: LoadId | None = None
    ) -> None:
        """Overwrite the partitions that the rows belong to, leaving the others untouched."""
        current = self._unchanged(table, self.version(table))
        if not current.has_load(load):
            unaffected = sorted(
                set(current.folders).difference(_get_affected_folders(current, rows))
            )
            rows = align_to_schema(rows, current.schema)
            self._write(table, rows, replace(current, folders=unaffected), load)

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        load: LoadId | None = None,
        delete: Column | None = None,
    ) -> None:
        """Upsert by key using merge-on-read: the changes replace all stored rows with their keys.

        Key matching is null-safe, and changes that satisfy ``delete`` become tombstones. Only the
        changes are written; readers resolve the latest rows per key. The table is compacted only
        once it has as many change rows as base rows, which adds an amortized cost of about two
        written rows per changed row.
        """
        current = self.version(table)
        if current.has_load(load):
            return
        change_set, keys = current.changes, list(keys)
        if change_set.folders and change_set.keys != keys:
            raise TableError(
                f"{table} has changes by {change_set.keys}; compact it first"
            )
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        schema = _build_change_schema(current)
        delta_df = changes.withColumns(
            {"_deleted": is_deleted, "_change": F.lit(current.number)}
        )
        delta_df = align_to_schema(delta_df.select(schema.names), schema)
        if change_set.rows >= current.rows:
            merged_df = _rebalance_if_default_layout(
                self._rows(table, current, keys, delta_df), current
            )
            self._write(table, merged_df, _truncate_version(current), load)
            return
        if len(change_set.folders) >= _MOST_CHANGE_FOLDERS:
            delta_df = self._scan(table, schema, change_set.folders).unionByName(
                delta_df
            )
            delta_df = _merge_changes(delta_df, delta_df, keys)
            change_set = ChangeSet()
        current = replace(current, changes=replace(change_set, keys=keys))
        self._write(table, delta_df.hint("rebalance"), current, load, as_changes=True)

    def _rows(
        self,
        table: str,
        version: Version,
        keys: Sequence[str] = (),
        new_changes: DataFrame | None = None,
    ) -> DataFrame:
        """Read a version's rows with its stored changes and any ``new_changes`` applied."""
        if not version.changes.folders and new_changes is None:
            return self._scan(table, version.schema, version.folders)
        schema = _build_change_schema(version)
        changes = self._scan(table, schema, version.changes.folders)
        changes = changes if new_changes is None else changes.unionByName(new_changes)
        rows = self._scan(table, schema, version.folders).unionByName(changes)
        has_existing_rows = version.changes.folders or version.rows != 0
        latest_df = (
            _merge_changes(rows, changes, keys or version.changes.keys)
            if has_existing_rows
            else rows
        )
        return latest_df.filter(~F.col("_deleted").eqNullSafe(True)).drop(
            "_deleted", "_change"
        )

    def _unchanged(self, table: str, version: Version) -> Version:
        if version.changes.folders:
            raise TableError(f"{table} has merged changes; compact it first")
        return version

    def _scan(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        paths = [
            escape_glob(f"{self._log(table).folder}/{folder}") for folder in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        base: Version,
        load: LoadId | None = None,
        notes: Mapping | None = None,
        only_adds: bool = False,
        as_changes: bool = False,
    ) -> None:
        """Write the rows to a new folder and commit a version that adds it to ``base``."""
        log = self._log(table)
        previous = log.current()
        number = log.next_number()
        name = format_version_name(number)
        path = f"{log.folder}/{name}"
        layout = TableLayout() if as_changes else base.layout
        row_count = _write_files(rows, layout, path)
        if log.current() != previous:
            raise TableError(f"Another job wrote to {table} meanwhile")

        new_folders = [name]
        if layout.partition_by:
            names = self._files.names_descending(path)
            new_folders = [
                f"{name}/{part}"
                for part in names
                if part.startswith(f"{_PARTITION_COLUMN}=")
            ]

        def add_new_folders(metadata: Version | ChangeSet) -> Version | ChangeSet:
            return replace(
                metadata,
                folders=metadata.folders + new_folders,
                rows=metadata.rows + row_count,
            )

        version = replace(
            (
                replace(base, changes=add_new_folders(base.changes))
                if as_changes
                else add_new_folders(base)
            ),
            number=number,
            rewritten_at=base.rewritten_at if only_adds else number,
            loads=[*base.loads, load] if isinstance(load, str) else base.loads,
            last_batch=load if isinstance(load, int) else base.last_batch,
            notes={**base.notes, **(notes or {})},
        )
        self._complete(path, version.to_marker())

    def _complete(self, path: str, marker: dict) -> None:
        self._files.write_text(f"{path}/{COMMIT_MARKER}.pending", json.dumps(marker))
        self._files.move(f"{path}/{COMMIT_MARKER}.pending", f"{path}/{COMMIT_MARKER}")

    def _log(self, table: str) -> TableLog:
        return TableLog(self._files, f"{self.root}/{_escape_table_name(table)}")


def _truncate_version(version: Version) -> Version:
    return replace(version, folders=[], rows=0, changes=ChangeSet())


def _build_change_schema(version: Version) -> StructType:
    return StructType([*version.schema, *_CHANGE_FIELDS])


def _merge_changes(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of each key's latest change, and all rows of keys without changes."""
    key = F.struct(*keys).alias("_key")
    latest_change_df = changes.groupBy(key).agg(F.max("_change").alias("_newest"))
    joined_df = hot_key_join(
        rows.select("*", key), Lookup(latest_change_df, ["_key"], unique=True)
    )
    return joined_df.filter(F.col("_change").eqNullSafe(F.col("_newest"))).drop(
        "_key", "_newest"
    )


def _rebalance_if_default_layout(rows: DataFrame, version: Version) -> DataFrame:
    return rows.hint("rebalance") if version.layout == TableLayout() else rows


def _get_affected_folders(version: Version, rows: DataFrame) -> list[str]:
    """Return the rows' partition folders, or all folders if the table is unpartitioned."""
    if version.layout.partition_by is None:
        return version.folders
    partitions_df = rows.select(_partition_value_expr(version.layout)).distinct()
    values = {value for (value,) in partitions_df.collect()}
    return [path for path in version.folders if path.rpartition("=")[2] in values]


def _write_files(rows: DataFrame, layout: TableLayout, path: str) -> int:
    """Write the rows as Parquet and return the row count."""
    partition_columns = [_PARTITION_COLUMN] if layout.partition_by else []
    if partition_columns:
        rows = rows.withColumn(_PARTITION_COLUMN, _partition_value_expr(layout))
    if layout.cluster_by:
        rows = range_partition_by_key(rows, [*partition_columns, *layout.cluster_by])
    elif partition_columns:
        # Unlike a repartition, a rebalance splits a partition that is too large for one task.
        rows = rows.hint("rebalance", _PARTITION_COLUMN)
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.parquet(path, partitionBy=partition_columns or None)
    return observation.get["rows"]


def _partition_value_expr(layout: TableLayout) -> Column:
    """Build the partition value as a string that Spark will not escape in folder names."""
    sanitized = F.regexp_replace(
        F.expr(layout.partition_by).cast("string"), r"[^\w-]", "_"
    )
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("null"))


def _escape_table_name(name: str) -> str:
    """Encode a table name as a single folder name; the empty name becomes a tilde."""
    return quote(name, safe="").replace(".", "%2E").replace("~", "%7E") or "~"


def _unescape_table_name(folder_name: str) -> str:
    return unquote(folder_name.replace("~", ""))
