"""Table access for jobs: the input folder overlaid with changes committed by earlier jobs."""

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators import exports
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    merge_changes,
    prefilter_by_keys,
    sift,
    union_by_name,
)
from tidelog.operators.log import feed_heads, advance_heads, history_of, with_positions
from tidelog.operators.tenants import filter_registered, filter_by_tenant
from tidelog.schemas import DOCUMENT_KEY, TABLES
from tidelog.session import configure, run_in_parallel
from tidelog.sources.evolution import conform_to_schema
from tidelog.sources.layouts import ByDocument, Grouped, Hashed
from tidelog.sources.scratch import materialize, get_shared_folder
from tidelog.sources.store import (
    Append,
    Change,
    Replace,
    RowFilter,
    Store,
    Upsert,
    keep_all,
)
from tidelog.sources.tables import InputTables, ensure_min_partitions

MANAGED_TABLES = ("revstore", "feed_checkpoints", "localdocs")
ARCHIVE_TABLE = "archived_revisions"

# The latest poll of each document that a capture has compared with the log.
HANDLED_POLLS_TABLE = "handled_polls"

# A copy of the log, bucketed by document and updated in the same commits as the log.
INDEX_TABLE = "log_index"
DOCUMENT_LAYOUT = ByDocument(order="seq")


class Gateway:
    """Reads each table's latest state from the input or store, and commits changes to the store.

    The first change to a managed table (log, checkpoints and local documents) copies it from the
    input into the store, which then becomes the source of truth. Records and replica stores are
    owned by external systems and are never copied. Their latest export is authoritative, except
    for rows that the gateway has changed and for which the export still has the old version.

    Without `store_dir`, a new store is created in the cluster's shared folder. Jobs that update the
    log in repeated batches set `builds_index`. Once the index exists, all jobs use and maintain it.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        store_dir: str | None = None,
        builds_index: bool = False,
    ):
        self.spark = configure(spark)
        self.inputs = InputTables(spark, input_dir)
        self.store = Store(spark, store_dir or get_shared_folder(spark).fresh("store"))
        self._builds_index = builds_index
        self._reconciled: set[str] = set()
        self._awaited: dict[str, tuple[tuple, DataFrame]] = {}

    def table(self, name: str, tenant: tuple[str, str] | None = None) -> DataFrame:
        """Read a table, optionally filtered to one (appid, dbname) tenant."""
        if self._is_stored(name):
            return self.store.read(name, tenant)
        rows = self._overlaid(name, self.inputs.read(name))
        return filter_by_tenant(rows, *tenant) if tenant else rows

    def table_around(
        self, name: str, rows: DataFrame, keep: RowFilter = keep_all
    ) -> DataFrame:
        """Read the documents in `rows` from as few files as possible. May return extra rows."""
        if self._is_stored(name):
            return self.store.read_around(name, rows, keep)
        return self._overlaid(name, keep(self.inputs.read_around(name, rows)))

    def table_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing, as in a new installation."""
        if self.store.holds(name) or self.inputs.location(name).exists():
            return self.table(name)
        return self.spark.createDataFrame([], TABLES[name].ddl)

    def registered(self, name: str) -> DataFrame:
        """Read a table filtered to registered tenants."""
        return filter_registered(self.table(name), self.registry)

    @property
    def registry(self) -> DataFrame:
        return self.table("app_dbs")

    @property
    def log(self) -> DataFrame:
        return self.table("revstore")

    @property
    def log_by_document(self) -> DataFrame:
        """The log, read from the index if possible so that grouping by document needs no shuffle.

        Each bucket is read by a single task. If a heavily edited document skews its bucket, this
        falls back to the log itself, where many tasks pre-aggregate its rows before the shuffle.
        """
        use_index = self.store.holds(INDEX_TABLE) and self.store.is_balanced(
            INDEX_TABLE
        )
        return self.store.read(INDEX_TABLE) if use_index else self.log

    @property
    def history(self) -> DataFrame:
        """All logged revisions, including compacted ones. Used to tell replays from new edits."""
        return union_by_name([self.log, *map(self.store.read, self._archives)])

    def history_around(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the given documents' `history` from as few files as possible."""
        if not self.store.holds("revstore"):
            return self.log
        log_table = INDEX_TABLE if self.store.holds(INDEX_TABLE) else "revstore"
        return union_by_name(
            self.store.read_around(name, rows) for name in (log_table, *self._archives)
        )

    def history_of(self, rows: DataFrame) -> DataFrame:
        """Return `history_around`, filtering out most other documents if `rows` is small enough."""
        return history_of(self.history_around(rows), rows)

    @property
    def _archives(self) -> list[str]:
        return [ARCHIVE_TABLE] if self.store.holds(ARCHIVE_TABLE) else []

    @property
    def checkpoints(self) -> DataFrame:
        return self.table("feed_checkpoints")

    @property
    def local_docs(self) -> DataFrame:
        return self.table("localdocs")

    @property
    def records(self) -> DataFrame:
        return self.table("app_records")

    def records_around(self, rows: DataFrame) -> DataFrame:
        return self.table_around("app_records", rows)

    def records_since(self, start_times: DataFrame) -> DataFrame:
        """Read a superset of each given tenant's records updated after `start` (all if null)."""
        export = self.inputs.by_period("app_records")
        return (
            self._overlaid("app_records", export.since(start_times))
            if export
            else self.records
        )

    @property
    def record_tenants(self) -> DataFrame:
        """Tenants with records, taken from folder names where possible. May contain duplicates."""
        export = self.inputs.by_period("app_records")
        if not export:
            return self.records
        written_dfs = (
            [self.store.read_own("app_records")]
            if self.store.holds("app_records")
            else []
        )
        return union_by_name([export.tenants(), *written_dfs])

    @property
    def polls(self) -> DataFrame:
        return ensure_min_partitions(self.table("polled_rows"))

    @property
    def pushes(self) -> DataFrame:
        return self.table("pushed_docs")

    @property
    def requests(self) -> DataFrame:
        return self.table("sync_requests")

    @property
    def heads(self) -> DataFrame:
        """Each tenant's latest feed position.

        The store persists these in a table once its log has changed. This avoids a log scan and
        preserves the position even if compaction removes the entry at the head of a feed.
        """
        return (
            self.store.read("feed_heads")
            if self.store.holds("feed_heads")
            else self._log_heads
        )

    @cached_property
    def _log_heads(self) -> DataFrame:
        return materialize(feed_heads(self.log))

    def check_inputs(self, *names: str) -> None:
        """Raise if any named table read from the input does not match its declared schema."""
        self.inputs.check(*[name for name in names if not self._is_stored(name)])

    def stage_log(self) -> None:
        """Stage the exported log before the next commit so positions are assigned only once."""
        if not self.store.holds("revstore"):
            self.store.stage({"revstore": Replace(with_positions(self.log))})

    def commit(
        self,
        changes: dict[str, Change],
        notes: dict[str, object] | None = None,
        bucket_log: bool = False,
    ) -> None:
        """Atomically commit changes to several tables and the tables derived from them.

        Nothing is committed if an input table that was read is missing a column. With `bucket_log`,
        a log copied from the input uses the same layout as `replace_log`.
        """
        changes, notes = dict(changes), dict(notes or {})
        if isinstance(log_change := changes.get("revstore"), Append):
            changes["feed_heads"] = Replace(advance_heads(self.heads, log_change.rows))
        steps = []
        for name in sorted(changes.keys() | self._reconciled):
            is_exported = self.inputs.location(name).exists()
            if name in MANAGED_TABLES:
                if is_exported and not self.store.holds(name):
                    steps.append(
                        partial(self._copied_in, name, changes[name], bucket_log)
                    )
            elif is_exported or self.store.holds(get_replaced_table_name(name)):
                steps.append(partial(self._written_back, name, changes.get(name)))
                notes |= (
                    {origin(name): self.inputs.fingerprint(name)} if is_exported else {}
                )
        if steps:
            # Validate most inputs in parallel with the steps; any they open are validated below.
            for step_changes in run_in_parallel(
                self.spark, self.inputs.check_read, *steps
            )[1:]:
                changes |= step_changes
        self.inputs.check_read()
        if "revstore" in changes and (
            self._builds_index or self.store.holds(INDEX_TABLE)
        ):
            changes |= self._with_index(changes.pop("revstore"))
        self.store.commit(changes, notes)
        self._reconciled.clear()

    def _with_index(self, change: Change) -> dict[str, Change]:
        """Return the changes to commit in order to apply `change` to both the log and its index.

        A full log replacement is staged instead, so that the index can be built from its files.
        """
        if isinstance(change, Replace):
            self.store.stage({"revstore": change})
            layout = (
                self.store.layout(INDEX_TABLE)
                if self.store.holds(INDEX_TABLE)
                else DOCUMENT_LAYOUT
            )
            return {INDEX_TABLE: Replace(self.log, layout)}
        if self.store.holds(INDEX_TABLE):
            return {"revstore": change, INDEX_TABLE: change}
        return {
            "revstore": change,
            INDEX_TABLE: Replace(
                union_by_name([self.log, change.rows]), DOCUMENT_LAYOUT
            ),
        }

    def _copied_in(
        self, name: str, change: Change, bucket_log: bool
    ) -> dict[str, Change]:
        if isinstance(change, Replace):
            return {name: change}
        if name != "revstore":
            return {name: Replace(union_by_name([self.table(name), change.rows]))}
        full_log_df = union_by_name([with_positions(self.log), change.rows])
        return {
            name: (
                replace(replace_log(full_log_df), gathered=True)
                if bucket_log
                else Replace(full_log_df)
            )
        }

    def _written_back(
        self, name: str, change: Append | Upsert | None
    ) -> dict[str, Change]:
        """Build the changes that update an externally owned table and track the replaced versions.

        A new export becomes the table's base, and the changes it supersedes are dropped.
        Otherwise, only the documents in `change` are looked up among the earlier changes.
        """
        key, is_stored = _key(name), self._is_stored(name)
        has_replaced_table = self.store.holds(get_replaced_table_name(name))
        pending_dfs, replaced_dfs, prior_replaced_df = [], [], None
        if has_replaced_table and not is_stored:
            pending_dfs = [self.pending(name)]
            replaced_dfs = [
                prior_replaced_df := self.store.read(
                    get_replaced_table_name(name)
                ).join(pending_dfs[0], key, "left_semi")
            ]
        if change:
            rows, key_filter = Upsert(change.rows, key).flagged_rows, keep_all
            if isinstance(change, Upsert):
                rows = materialize(rows)
                key_filter = partial(sift, rows=rows, keys=key)
                existing_df = self.table_around(name, rows, key_filter)
            else:
                # Appended rows have new keys, so there is nothing to look up.
                existing_df = self.table(name).limit(0)
            if has_replaced_table and is_stored:
                prior_replaced_df = self.store.read_around(
                    get_replaced_table_name(name), rows, key_filter
                )
            replaced_dfs.append(
                exports.find_replaced_versions(
                    rows, existing_df, prior_replaced_df, key
                )
            )
            pending_dfs = [
                *[df.join(rows, key, "left_anti") for df in pending_dfs],
                rows,
            ]
        if is_stored:
            return {
                name: Upsert(union_by_name(pending_dfs), key),
                get_replaced_table_name(name): Append(union_by_name(replaced_dfs)),
            }
        schema = (
            self.inputs.read(name).selectExpr("*", f"true AS {REMOVED_COLUMN}").schema
        )
        upserts_df = union_by_name(
            conform_to_schema(rows, schema, name) for rows in pending_dfs
        )
        export_upsert = Upsert(upserts_df, key, Hashed(), onto=self.inputs.folder)
        return {
            name: export_upsert,
            get_replaced_table_name(name): Replace(
                union_by_name(replaced_dfs), Hashed()
            ),
        }

    def _overlaid(self, name: str, export_df: DataFrame) -> DataFrame:
        """Merge the gateway's pending changes into a full or partial export."""
        if not self.store.holds(get_replaced_table_name(name)):
            return export_df
        if not self._is_stored(name):
            self._reconciled.add(name)
        return merge_changes(export_df, self.pending(name), _key(name))

    def pending(self, name: str) -> DataFrame:
        """Return changes not yet reflected in the export, cached per export and store version."""
        cache_key = (self.store.version, self.inputs.fingerprint(name))
        key = _key(name)
        if self._awaited.get(name, (None,))[0] != cache_key:
            replaced_df = self.store.read(get_replaced_table_name(name))
            export_df = self.inputs.read_around(name, replaced_df)
            stale_keys_df = exports.find_stale_keys(
                replaced_df, prefilter_by_keys(export_df, replaced_df, key), key
            )
            written_df = conform_to_schema(
                self.store.read_own(name), export_df.schema, name
            )
            self._awaited[name] = cache_key, materialize(
                exports.build_pending_changes(written_df, stale_keys_df, key)
            )
        return self._awaited[name][1]

    def written_since(self, name: str, version: int) -> DataFrame:
        """Return a superset of the changes made on top of an export after a store version."""
        if self._is_stored(name):
            return self.store.read_changes(name, version)
        return self.pending(name)

    def _is_stored(self, name: str) -> bool:
        """Return whether the stored table is complete and up to date.

        Comparing fingerprints avoids reconciling the same export again.
        """
        if not self.store.holds(name) or name in MANAGED_TABLES:
            return self.store.holds(name)
        reconciled_fingerprint = self.store.notes.get(origin(name))
        if self.inputs.location(name).exists():
            return self.inputs.fingerprint(name) == reconciled_fingerprint
        return bool(reconciled_fingerprint) or not self.store.holds(
            get_replaced_table_name(name)
        )


def get_replaced_table_name(name: str) -> str:
    """Return the name of the table tracking external row versions that the gateway replaced."""
    return f"replaced_{name}"


def origin(name: str) -> str:
    """Return the metadata key for the fingerprint of a table's last reconciled export."""
    return f"origin/{name}"


def derived(name: str) -> str:
    """Return the metadata key marking a table as valid only with its stream's checkpoint."""
    return f"derived/{name}"


def _key(name: str) -> list[str]:
    return TABLES[name].key if name in TABLES else DOCUMENT_KEY


def replace_log(log: DataFrame) -> Replace:
    """Build a change that replaces the store's log, partitioned for single-tenant reads."""
    return Replace(with_positions(log), Grouped(order="seq"))
