"""A versioned store of Parquet tables with atomic multi-table commits.

    <store>/<table>/base-<id>/     the table's last full snapshot
    <store>/<table>/tail-<id>/     rows appended or upserted since
    <store>/<table>/fold<k>-<id>/  multiple tail folders compacted into one
    <store>/_versions/<n>.json     manifest of the folders that make up version n

A commit writes new folders with Spark and then publishes the next manifest with a rename. Readers
only follow manifests, so a job that stops at any point before that has changed nothing and can
safely be rerun. Files are never modified or deleted. A store supports one writer at a time.

Appended and upserted rows may omit columns or add new ones, which read as null in existing rows.
A column whose type differs from the stored type fails the commit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tidelog.operators.joins import REMOVED_COLUMN, merge_changes, get_top_row_per_group
from tidelog.operators.tenants import filter_by_tenant
from tidelog.schemas import TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.evolution import conform_to_schema, merge_types
from tidelog.sources.files import Location
from tidelog.sources.layouts import Grouped, Layout
from tidelog.sources.tables import InputTables

# Compaction threshold: this many tail folders, or compacted folders of one level, are merged into
# one folder of the next level. This keeps reads fast and rewrites each row only once per level.
MAX_TAIL_FOLDERS = 32

_VERSION = "_version"

# Filters rows at read time. Must depend only on the key columns.
RowFilter = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows. Later changes use the same `layout`.

    Set `gathered` if the rows are already clustered by tenant, to skip a tenant layout's shuffle.
    """

    rows: DataFrame
    layout: Layout = Layout()
    gathered: bool = False


@dataclass(frozen=True)
class Append:
    """Append these rows to the table. `layout` applies only if the table is new."""

    rows: DataFrame
    layout: Layout = Layout()


@dataclass(frozen=True)
class Upsert:
    """Insert or replace one row per key; a row whose `REMOVED_COLUMN` is true deletes its key.

    If `onto` is set to an input folder, the table is reset to that folder's table of the same name
    first. The input files are referenced in place, so only the changed rows are written.
    """

    rows: DataFrame
    key: list[str]
    layout: Layout = Layout()
    onto: Location | None = None

    @property
    def flagged_rows(self) -> DataFrame:
        has_flag = REMOVED_COLUMN in self.rows.columns
        return (
            self.rows if has_flag else self.rows.withColumn(REMOVED_COLUMN, lit(False))
        )


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _TableMetadata:
    """One table's manifest entry. The tail contains upserts if `key` is set."""

    name: str
    schema: StructType
    layout: Layout
    base: str | None = None
    export: str | None = None
    tail: list[str] = field(default_factory=list)
    key: list[str] | None = None

    def described(self) -> dict:
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "layout": self.layout.described(),
        }

    @staticmethod
    def from_description(name: str, entry: dict) -> _TableMetadata:
        layout = Layout.from_description(**entry.get("layout", {}))
        if sort_order := entry.get("tenant_order"):
            layout = Grouped(sort_order, buckets=entry["buckets"])
        storage_fields = {
            attr: entry.get(attr) for attr in ("base", "export", "tail", "key")
        }
        return _TableMetadata(
            name, StructType.fromJson(entry["schema"]), layout, **storage_fields
        )


class Store:
    """A snapshot of a store as of when it was opened or last committed to."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder)
        latest_file = self.version_files.last_match()
        self.version = int(latest_file.name.removesuffix(".json")) if latest_file else 0
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict[str, object] = manifest.get("notes", {})
        entries = manifest.get("tables", {})
        self._tables = {
            name: _TableMetadata.from_description(name, entries[name])
            for name in entries
        }

    @property
    def version_files(self) -> Location:
        """A glob pattern matching the manifests, one per commit."""
        return self.folder / "_versions/*.json"

    def holds(self, name: str) -> bool:
        return name in self._tables

    def names_with(self, columns: list[str]) -> list[str]:
        """Return the names of the tables that have all the given columns."""
        return [
            name
            for name, table in self._tables.items()
            if {*columns} <= {*table.schema.names}
        ]

    def layout(self, name: str) -> Layout:
        return self._tables[name].layout if self.holds(name) else Layout()

    def is_balanced(self, name: str) -> bool:
        return self.layout(name).is_balanced(
            [self.folder / subfolder for subfolder in self.folders(name)]
        )

    def read(self, name: str, tenant: tuple[str, str] | None = None) -> DataFrame:
        """Read a table, optionally filtered to one (appid, dbname) tenant."""
        table = self._tables[name]
        if not tenant:
            return self._read(table)
        tenant_df = self.spark.range(1).withColumns(
            dict(zip(TENANT_KEY, map(lit, tenant)))
        )
        has_tenant_layout = (
            isinstance(table.layout, Grouped) and [*table.layout.by] == TENANT_KEY
        )
        return filter_by_tenant(
            self._read(table, tenant_df if has_tenant_layout else None), *tenant
        )

    def read_around(
        self, name: str, rows: DataFrame, keep: RowFilter = keep_all
    ) -> DataFrame:
        """Read a superset of the rows matching `rows` by group or document, as the layout dictates.

        Any extra rows in the result may be stale.
        """
        return self._read(self._tables[name], rows, keep)

    def read_own(self, name: str) -> DataFrame:
        """Read only the rows written to the store, excluding those in a referenced input folder."""
        return self._read(replace(self._tables[name], export=None))

    def folders(self, name: str) -> list[str]:
        """Return the folders that make up a table."""
        table = self._tables[name]
        return [table.base, *table.tail] if table.base else table.tail

    def read_beyond(self, name: str, seen_folders: list[str]) -> DataFrame:
        """Read a superset of the rows appended since `folders` returned `seen_folders`."""
        table = self._tables[name]
        tail = [folder for folder in table.tail if folder not in seen_folders]
        base = None if table.base in seen_folders else table.base
        return self._read(replace(table, base=base, tail=tail))

    def read_changes(self, name: str, after: int) -> DataFrame:
        """Return the latest upsert or delete for each key changed since version `after`."""
        return self._read_tail(self._tables[name], after=after).drop(_VERSION)

    def read_or_empty(
        self, name: str, like: DataFrame, around: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, pruned by `around` if given, or an empty `like` if it doesn't exist yet."""
        return (
            self._read(self._tables[name], around)
            if self.holds(name)
            else like.limit(0)
        )

    def commit(
        self, changes: dict[str, Change], notes: dict[str, object] | None = None
    ) -> None:
        """Apply changes to multiple tables atomically.

        `notes` are small JSON values saved with the version, such as a stream's progress.
        """
        tables = self._written(changes)
        notes = self.notes | (notes or {})
        entries = {name: table.described() for name, table in tables.items()}
        self._version_file(self.version + 1).publish(
            json.dumps({"tables": entries, "notes": notes}, indent=1)
        )
        self.version, self.notes, self._tables = self.version + 1, notes, tables

    def stage(self, changes: dict[str, Change]) -> None:
        """Write changes ahead of the next commit. Until then, only this instance can see them."""
        self._tables = self._written(changes)

    def _written(self, changes: dict[str, Change]) -> dict[str, _TableMetadata]:
        writes = [
            partial(self._changed, self._prepared(n, c), c) for n, c in changes.items()
        ]
        return self._tables | dict(
            zip(changes, run_in_parallel(self.spark, *writes), strict=True)
        )

    def _version_file(self, version: int) -> Location:
        return self.folder / f"_versions/{version:010d}.json"

    def _scan(
        self,
        table: _TableMetadata,
        schema: StructType,
        folders: list[str],
        around: DataFrame | None,
    ) -> DataFrame:
        if folders:
            return table.layout.read(
                schema, [self.folder / name for name in folders], around
            )
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def _read(
        self,
        table: _TableMetadata,
        around: DataFrame | None = None,
        keep: RowFilter = keep_all,
    ) -> DataFrame:
        base_folders = [table.base] if table.base else []
        if not table.key:
            return keep(
                self._scan(table, table.schema, base_folders + table.tail, around)
            )
        if table.export:
            export_df = InputTables(self.spark, table.export).read_around(
                table.name, around
            )
            base_df = conform_to_schema(export_df, table.schema, table.name)
        else:
            base_df = self._scan(table, table.schema, base_folders, around)
        return merge_changes(
            keep(base_df), self._read_tail(table, around, keep=keep), table.key
        )

    def _read_tail(
        self,
        table: _TableMetadata,
        around: DataFrame | None = None,
        after: int = 0,
        keep: RowFilter = keep_all,
    ) -> DataFrame:
        """Return all appended rows, or the latest upsert per key for a keyed table."""
        schema = StructType([*table.schema])
        if table.key:
            schema = schema.add(REMOVED_COLUMN, "boolean").add(_VERSION, "integer")
        df = keep(self._scan(table, schema, table.tail, around))
        df = df.filter(col(_VERSION) > after) if after else df
        may_have_duplicates = len(table.tail) > 1 and (
            not after or after < self.version - 1
        )
        return (
            get_top_row_per_group(df, table.key, _VERSION)
            if table.key and may_have_duplicates
            else df
        )

    def _prepared(self, name: str, change: Change) -> _TableMetadata:
        """Return the metadata of a change's target table, with the schema it will have."""
        schema = change.rows.drop(REMOVED_COLUMN).schema
        if isinstance(change, Upsert) and change.onto:
            return _TableMetadata(
                name, schema, change.layout, export=change.onto.qualified().path
            )
        if isinstance(change, Replace) or not self.holds(name):
            return _TableMetadata(name, schema, change.layout.sized(self.spark))
        return replace(
            self._tables[name],
            schema=merge_types(self._tables[name].schema, schema, name),
        )

    def _changed(self, table: _TableMetadata, change: Change) -> _TableMetadata:
        if isinstance(change, Replace):
            return replace(
                table, base=self._write(table, "base", change.rows, change.gathered)
            )
        df, retained_folders = change.rows, table.tail
        key = change.key if isinstance(change, Upsert) else None
        if retained_folders and key != table.key:
            raise ValueError(
                f"{table.name} has so far been changed by key {table.key}, not {key}"
            )
        if key:
            df = change.flagged_rows.withColumn(_VERSION, lit(self.version + 1))
        for level in count():
            level_folders = [
                folder
                for folder in retained_folders
                if _get_compaction_level(folder) == level
            ]
            if len(level_folders) + 1 < MAX_TAIL_FOLDERS:
                break
            retained_folders = retained_folders[: -len(level_folders)]
        if level:
            compacted_df = self._read_tail(
                replace(table, tail=table.tail[len(retained_folders) :])
            )
            df = compacted_df.union(
                conform_to_schema(df, compacted_df.schema, table.name)
            )
            df = get_top_row_per_group(df, key, _VERSION) if key else df
        new_folder = self._write(table, f"fold{level}" if level else "tail", df)
        return replace(table, tail=[*retained_folders, new_folder], key=key)

    def _write(
        self, table: _TableMetadata, label: str, rows: DataFrame, gathered: bool = False
    ) -> str:
        """Write rows to a new folder and return its path relative to the store."""
        folder = self.folder.fresh(f"{table.name}/{label}")
        write_fn = table.layout.write_gathered if gathered else table.layout.write
        write_fn(rows, folder)
        return folder.path.removeprefix(f"{self.folder}/")


def _get_compaction_level(folder: str) -> int:
    match = re.search(r"/fold(\d+)-", folder)
    return int(match[1]) if match else 0
