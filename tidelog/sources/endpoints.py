"""Folder-backed application endpoints listed in the tenant registry.

    <folder>/records.parquet   appid, dbname, id, last_update and body for the endpoint's tenants
    <folder>/endpoint.json     optional: {"time_formats": [...]} if timestamps are stored as strings
    <folder>/saves/<name>/     a batch of creates, updates and deletes, with an `op` column
    <folder>/merged/<name>/    where the application moves a save after merging it into its records

Reading an endpoint returns its records with its saves applied in name order. The gateway only
appends saves, each atomically by a rename. Endpoints with the same time formats share one scan.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from tidelog.functions.timestamps import parse_with_formats, format_timestamp
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    lookup_join,
    merge_changes,
    union_by_name,
    get_top_row_per_group,
)
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.files import Location
from tidelog.sources.layouts import push_down_id_filter
from tidelog.sources.scratch import materialize
from tidelog.sources.tables import InvalidInput

# Folder names are held in driver memory, as is Spark's listing of their files.
MAX_FOLDERS = 100_000

_RECORDS_FILE = "records.parquet"
_ENDPOINT_FOLDER_PATTERN = r"^(.*)/(?:records\.parquet|saves)(?:/|$)"
_ENDPOINT_ERRORS = (Py4JJavaError, PySparkException, OSError, ValueError)


@dataclass
class _ReachableEndpoint:
    """A successfully opened endpoint. `site` is its normalized URI, shared by equivalent paths."""

    location: Location
    site: str
    time_formats: tuple[str, ...]
    saves: list[Location]
    merged: list[Location]

    @staticmethod
    def open(location: Location) -> _ReachableEndpoint:
        config_file = location / "endpoint.json"
        records_file = location / _RECORDS_FILE
        if not records_file.exists():
            raise FileNotFoundError(f"{records_file} is missing")
        match (
            json.loads(config_file.read_text())
            if config_file.exists()
            else {"time_formats": []}
        ):
            case {"time_formats": [*formats]} if all(
                isinstance(f, str) for f in formats
            ):
                endpoint = _ReachableEndpoint(
                    location, _normalize_uri(location.uri()), tuple(formats), [], []
                )
            case _:
                raise InvalidInput(f"{config_file} should list time_formats")
        actual_types = dict(
            location.spark.read.parquet(
                records_file.path, recursiveFileLookup=True
            ).dtypes
        )
        for column, expected_type in endpoint.columns.items():
            if actual_types.get(column, "").removesuffix("_ntz") != expected_type:
                raise InvalidInput(
                    f"{column} should be {expected_type} but is {actual_types.get(column)}"
                )
        if formats:
            now = format_timestamp(current_timestamp(), formats[0])
            location.spark.range(1).select(
                parse_with_formats(now, formats[::-1])
            ).first()
        endpoint.list_saves()
        return endpoint

    @property
    def columns(self) -> dict[str, str]:
        time_type = "string" if self.time_formats else "timestamp"
        return dict.fromkeys(DOCUMENT_KEY, "string") | {
            "last_update": time_type,
            "body": "string",
        }

    def list_saves(self) -> None:
        self.saves = (self.location / "saves/*").matches()
        self.merged = (self.location / "merged/*").matches()

    def has_taken(self, save_id: str) -> bool:
        return any(save.name.endswith(save_id) for save in self.saves + self.merged)

    def save(self, writes: DataFrame, save_id: str) -> None:
        if self.time_formats:
            formatted_time = format_timestamp(col("last_update"), self.time_formats[0])
            writes = writes.withColumn("last_update", formatted_time)
        temp_dir = self.location.fresh("_draft")
        saves_dir = self.location / "saves"
        writes.select(*self.columns, "op").write.parquet(temp_dir.path)
        saves_dir.make_folder()
        next_seq = int(self.saves[-1].name.partition("-")[0]) + 1 if self.saves else 0
        temp_dir.move_to(saves_dir / f"{next_seq:012d}-{save_id}")


class Endpoints:
    """The registered tenants' endpoints. A failing endpoint is skipped without blocking the rest.

    `registry` maps each tenant to its `folder`. Rows in a folder are ignored unless their tenant
    is registered to that folder.
    """

    def __init__(self, registry: DataFrame):
        self.spark = registry.sparkSession
        self.registry = materialize(registry)
        folders_df = self.registry.filter("folder != ''").select("folder").distinct()
        folder_rows = folders_df.take(MAX_FOLDERS + 1)
        if len(folder_rows) > MAX_FOLDERS:
            raise InvalidInput(f"one job serves at most {MAX_FOLDERS} endpoints")
        self._problems: dict[str, str] = {}
        self._sites: dict[str, str] = {}
        self._folders: dict[str, _ReachableEndpoint] = {}
        run_in_parallel(
            self.spark, *[partial(self._open, name) for (name,) in folder_rows]
        )

    def tenants(self) -> DataFrame:
        """Return the reachable tenants, each with its endpoint's `site`."""
        reachable = [
            (name, site) for name, site in self._sites.items() if site in self._folders
        ]
        return self._joined(reachable, "site").select(*TENANT_KEY, "site")

    def problems(self) -> DataFrame:
        """Return tenants whose endpoint is missing or failed a read or save, with the `reason`."""
        names = self._sites.keys() | self._problems.keys()
        reasons = [
            (name, self._problems.get(self._sites.get(name, name))) for name in names
        ]
        failed_df = self._joined(reasons, "reason").filter("reason IS NOT NULL")
        no_endpoint_df = self.registry.filter("coalesce(folder, '') = ''")
        problems_df = union_by_name(
            [failed_df, no_endpoint_df.withColumn("reason", lit("no endpoint"))]
        )
        return problems_df.select(*TENANT_KEY, "endpoint", "reason")

    def receipts(self, save_ids: Iterable[str]) -> DataFrame:
        """Return a row per reachable tenant and given `save_id` that its endpoint has received."""
        received = [
            (name, save_id)
            for save_id in save_ids
            for name, site in self._sites.items()
            if site in self._folders and self._folders[site].has_taken(save_id)
        ]
        return self._joined(received, "save_id").select(*TENANT_KEY, "save_id")

    def fetch(self, documents: DataFrame) -> DataFrame:
        """Look up the given documents with `read`, scanning only their tenants' endpoints."""
        tenants_df = self.tenants().join(
            documents.select(TENANT_KEY).distinct(), TENANT_KEY, "left_semi"
        )
        sites = {site for (site,) in tenants_df.select("site").distinct().collect()}
        return self.read(
            lambda df: push_down_id_filter(df, documents).join(
                documents, DOCUMENT_KEY, "left_semi"
            ),
            sites,
        )

    def read(
        self, transform: Callable[[DataFrame], DataFrame], sites: set[str] | None = None
    ) -> DataFrame:
        """Transform and materialize the records of all reachable tenants, or of those at `sites`.

        `unreadable_time` holds the raw `last_update` when it matches no declared format. If a file
        is unreadable, its endpoint is marked unreachable and the read is retried without it.
        """
        while True:
            try:
                return materialize(transform(self._records(sites)))
            except _ENDPOINT_ERRORS as error:
                file_match = re.search(
                    r"\[FAILED_READ_FILE\S*] .*? file (\S+)\. ", str(error)
                )
                folder_match = file_match and re.search(
                    _ENDPOINT_FOLDER_PATTERN, _normalize_uri(file_match[1])
                )
                if not folder_match or folder_match[1] not in self._folders:
                    raise
                del self._folders[folder_match[1]]
                self._problems[folder_match[1]] = f"{file_match[1]} is unreadable"

    def save(self, writes: DataFrame, save_id: str) -> None:
        """Deliver each reachable tenant's writes. Use `receipts` to check which ones arrived.

        A row with a null `op` is not written, but still produces a receipt for its tenant.
        """
        sites = list(self._folders)
        site_indexes_df = self._listed(enumerate(sites), "number int, site string")
        routed_df = lookup_join(
            writes, self.tenants().join(site_indexes_df, "site"), TENANT_KEY, "inner"
        )
        staged_df = materialize(
            routed_df.hint("rebalance", "number"), partition_by=["number"]
        )

        def write_to_endpoint(site_index: int) -> None:
            endpoint = self._folders[sites[site_index]]
            batch_df = staged_df.filter((col("number") == site_index) & isnotnull("op"))
            self._attempt(endpoint.site, partial(endpoint.save, batch_df, save_id))
            # A save that raised an error may still have been written, so list the folder to check.
            if not self._attempt(endpoint.site, endpoint.list_saves):
                del self._folders[endpoint.site]

        target_indexes = staged_df.select("number").distinct().collect()
        run_in_parallel(
            self.spark,
            *[partial(write_to_endpoint, index) for (index,) in target_indexes],
        )

    def _open(self, name: str) -> None:
        def open_endpoint() -> None:
            endpoint = _ReachableEndpoint.open(Location(self.spark, name))
            self._folders[endpoint.site], self._sites[name] = endpoint, endpoint.site

        self._attempt(name, open_endpoint)

    def _attempt(self, name: str, action: Callable[[], None]) -> bool:
        try:
            action()
        except _ENDPOINT_ERRORS as error:
            self._problems[name] = " ".join(str(error).splitlines()[:2])
            return False
        return True

    def _records(self, sites: set[str] | None) -> DataFrame:
        endpoints_by_formats = defaultdict(list)
        for endpoint in self._folders.values():
            if sites is None or endpoint.site in sites:
                endpoints_by_formats[endpoint.time_formats].append(endpoint)
        ddl = (
            "appid string, dbname string, id string, last_update timestamp, body string"
        )
        empty_df = self._listed([], f"{ddl}, unreadable_time string").limit(0)
        return union_by_name(
            [empty_df, *map(self._served, endpoints_by_formats.values())]
        )

    def _served(self, endpoints: list[_ReachableEndpoint]) -> DataFrame:
        columns = endpoints[0].columns
        formats = endpoints[0].time_formats
        records_df = self._scan(
            [endpoint.location / _RECORDS_FILE for endpoint in endpoints], columns
        )
        if saves := [save for endpoint in endpoints for save in endpoint.saves]:
            latest_df = get_top_row_per_group(
                self._scan(saves, columns | {"op": "string"}), DOCUMENT_KEY, "file"
            )
            changes_df = latest_df.withColumn(REMOVED_COLUMN, col("op") == "delete")
            records_df = merge_changes(records_df, changes_df, DOCUMENT_KEY)
        if formats:
            raw_time = col("last_update")
            parsed_time = parse_with_formats(col("last_update"), formats)
            invalid_time = when(parsed_time.isNull(), raw_time)
            records_df = records_df.withColumns(
                {"last_update": parsed_time, "unreadable_time": invalid_time}
            )
        return records_df.drop("file")

    def _scan(self, paths: list[Location], columns: dict[str, str]) -> DataFrame:
        reader = self.spark.read.schema(", ".join(map(" ".join, columns.items())))
        strict_reader = reader.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        rows = strict_reader.parquet(*map(str, paths), recursiveFileLookup=True)
        file_path = regexp_replace(col("_metadata.file_path"), ":/+", ":/")
        site = regexp_extract(file_path, _ENDPOINT_FOLDER_PATTERN, 1)
        with_source_df = rows.withColumns({"file": file_path, "site": site})
        return lookup_join(
            with_source_df, self.tenants(), [*TENANT_KEY, "site"], "left_semi"
        ).drop("site")

    def _joined(
        self, folder_values: list[tuple[str, str | None]], column: str
    ) -> DataFrame:
        values_df = self._listed(folder_values, f"folder string, {column} string")
        return self.registry.join(values_df, "folder")

    def _listed(self, rows: Iterable[tuple], ddl: str) -> DataFrame:
        column_names = [column.split()[0] for column in ddl.split(", ")]
        rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
        parsed = from_json(lit(rows_json), f"array<struct<{ddl}>>")
        return self.spark.range(1, numPartitions=1).select(inline(parsed))


def _normalize_uri(uri: str) -> str:
    return re.sub(":/+", ":/", uri)
