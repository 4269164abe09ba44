"""Jobs that initialize, migrate, back up and compact a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from tidelog import defaults
from tidelog.functions import revisions
from tidelog.functions.expressions import coalesce_zero
from tidelog.functions.typed_json import column_named
from tidelog.operators import local_docs, tenants
from tidelog.operators.audits import find_duplicate_keys
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.operators.log import (
    assign_seq,
    last_applied,
    with_retention_reason,
    order_column,
    with_positions,
)
from tidelog.operators.tenants import filter_registered, resolve_tenants
from tidelog.schemas import DOCUMENT_KEY, POSITION_KEY, REVISION_KEY, TABLES, TENANT_KEY
from tidelog.sources import periods
from tidelog.sources.dump import read_dump, write_dump
from tidelog.sources.files import Location
from tidelog.sources.gateway import (
    ARCHIVE_TABLE,
    DOCUMENT_LAYOUT,
    HANDLED_POLLS_TABLE,
    INDEX_TABLE,
    MANAGED_TABLES,
    Gateway,
    derived,
    origin,
    replace_log,
)
from tidelog.sources.layouts import Hashed, get_bloom_filter_options
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Change, Replace, Store
from tidelog.sources.tables import InvalidInput

_GATEWAY_TABLES = ("app_dbs", *MANAGED_TABLES)
_OFFBOARDED_PREFIX = "departed_"
_ENTRY_STATE_COLUMNS = ["last_update", "deleted", "applied"]


def import_revision_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load an exported log into a store with gap-free feed positions and return the stored log.

    A duplicate revision of a document fails a `strict` import. Otherwise both rows are kept,
    since dropping one would shift positions that replicas have saved, and the revision is recorded
    in the `repeated_revisions` table.

    If the export has grown since the last import, only the new rows are appended. The import fails
    if their assigned positions would differ from their positions in the export.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    gateway.inputs.check("revstore")
    export = gateway.inputs.read("revstore")
    if gateway.store.holds("revstore"):
        new_entries = _get_new_export_entries(gateway, export)
        log = union_by_name([gateway.history, new_entries])
        change = None if new_entries.isEmpty() else Append(new_entries)
    else:
        log, change = export, replace_log(export)
    if change:
        duplicates = find_duplicate_keys(log, REVISION_KEY)
        if strict and (example := duplicates.first()):
            raise InvalidInput(
                f"the log holds revisions more than once, such as {example}"
            )
        gateway.commit({"revstore": change, "repeated_revisions": Replace(duplicates)})
    return gateway.log.select(
        "global_seq",
        *POSITION_KEY,
        "id",
        "rev",
        revisions.generation("rev").alias("generation"),
        (~revisions.is_well_formed("rev")).alias("malformed"),
        *_ENTRY_STATE_COLUMNS,
    )


def _get_new_export_entries(gateway: Gateway, export: DataFrame) -> DataFrame:
    """Return new export rows with `seq` assigned; they must follow their tenant's stored rows."""
    history = gateway.history
    new_entries = materialize(
        export.join(history, ["global_seq", *REVISION_KEY], "left_anti")
    )
    high_water_marks = history.groupBy(TENANT_KEY).agg(
        F.max("global_seq").alias("last"),
        bool_or(isnull("global_seq")).alias("has_own"),
    )
    diverged = lookup_join(new_entries, high_water_marks, TENANT_KEY, "inner").filter(
        "has_own OR global_seq <= last"
    )
    if example := diverged.select("global_seq", *REVISION_KEY).first():
        raise InvalidInput(
            f"the export and the stored log have diverged, as at {example}"
        )
    return materialize(assign_seq(new_entries, ["global_seq"], gateway.heads))


def index_revision_log(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a copy of the log bucketed by document, so lookups and joins avoid a full scan.

    Once the index exists, every job that updates the log also updates it. A batch of edits, offers
    or polls then reads one index page per document, and operations over all documents avoid a
    shuffle. Rerun this job to rebucket a grown index according to `spark.tidelog.documentBuckets`.

    Returns one row per indexed document: its number of `revisions`, first and last position,
    highest generation and current revision (null if it has none).
    """
    gateway = Gateway(spark, input_dir, store_dir, builds_index=True)
    if gateway.store.holds("revstore"):
        gateway.commit({INDEX_TABLE: Replace(gateway.log, DOCUMENT_LAYOUT)})
    else:
        gateway.commit({"revstore": replace_log(gateway.log)})
    index = gateway.log_by_document
    return index.groupBy(DOCUMENT_KEY).agg(
        count("*").alias("revisions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max(revisions.generation("rev")).alias("stored_generation"),
        last_applied(index, "rev").alias("current_rev"),
    )


def partition_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period_days: int = defaults.PERIOD_DAYS,
    group_rows: int = defaults.GROUP_ROWS,
) -> DataFrame:
    """Write records partitioned by tenant group and period, so scans can prune old partitions.

    When the output replaces `app_records`, a tenant with an old checkpoint only forces a scan of
    its own group's partitions. A tenant with at least `group_rows` records gets its own group.
    Lookups and write-backs read only their tenants' partitions, and within them only the row
    groups whose Bloom filter matches one of their ids.

    Returns the records read back from the output, with `tenant_group` and `updated_until`.
    """
    records = periods.with_partition_columns(
        Gateway(spark, input_dir).records, period_days, group_rows
    )
    output = Output(spark, output_dir)
    partition_columns = [periods.TENANT_GROUP_COLUMN, periods.PERIOD_END_COLUMN]
    return output.table(
        "app_records.parquet",
        records,
        partition_columns,
        **get_bloom_filter_options("id"),
    )


def compact_revision_log(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the log to the rows that are still needed, preserving their feed positions.

    `kept_as` holds the retention reason: the row is its document's 'current' or 'greatest'
    revision, or is 'unread' by some replica. All other rows move to `archived_revisions` in the
    same commit. Returns the retained rows.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    min_cursors = materialize(local_docs.slowest_cursors(gateway.local_docs))
    classified = materialize(with_retention_reason(gateway.log, min_cursors))
    retained = classified.filter("kept_as IS NOT NULL")
    gateway.commit(
        {
            "revstore": replace_log(retained.drop("kept_as")),
            "feed_heads": Replace(gateway.heads),
            ARCHIVE_TABLE: Append(
                classified.filter("kept_as IS NULL").drop("kept_as"), DOCUMENT_LAYOUT
            ),
        }
    )
    return retained.select(*POSITION_KEY, "id", "rev", *_ENTRY_STATE_COLUMNS, "kept_as")


def prune_local_docs(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Keep only the latest version of each local document, since lookups never return older ones."""
    gateway = Gateway(spark, input_dir, store_dir)
    pruned = materialize(local_docs.prune(gateway.local_docs))
    gateway.commit({"localdocs": Replace(pruned.drop("dropped", "forked"))})
    return pruned


def purge_departed_tenants(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move all gateway data for unregistered databases to an archive.

    This covers their log, checkpoints and local documents, plus their rows in every other stored
    table, such as write-backs and quarantined bodies. The store's `departed_<name>` archive tables
    are written first, then all tables are switched over in one atomic commit. Returns each
    database's row counts, read back from the archive if it was `purged` or the store otherwise.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    gateway.check_inputs("app_dbs")
    registry = materialize(gateway.registry)
    store = gateway.store
    tables = _get_state_tables(gateway, MANAGED_TABLES)
    tables["revstore"] = materialize(with_positions(tables["revstore"]))
    changes: dict[str, Change] = {}
    for name, df in tables.items():
        if not name.startswith(_OFFBOARDED_PREFIX):
            retained = filter_registered(df, registry).select(
                *map(column_named, df.columns)
            )
            changes[_OFFBOARDED_PREFIX + name] = Append(
                lookup_join(df, registry, TENANT_KEY, "left_anti")
            )
            changes[name] = Replace(retained, store.layout(name))
    changes["revstore"] = replace_log(changes["revstore"].rows)
    if store.holds(INDEX_TABLE):
        changes[INDEX_TABLE] = Replace(
            changes["revstore"].rows, store.layout(INDEX_TABLE)
        )
    gateway.inputs.check_read()
    # Clear the store's references to its source exports, which still contain the purged tenants.
    store.commit(
        changes, {origin(name): None for name in tables if origin(name) in store.notes}
    )

    count_columns = dict(
        zip(MANAGED_TABLES, ("log_rows", "checkpoints", "local_versions"))
    )
    archive_flags = union_by_name(
        store.read(prefix + name).select(
            *TENANT_KEY, lit(bool(prefix)).alias(count_columns[name])
        )
        for name in MANAGED_TABLES
        for prefix in ("", _OFFBOARDED_PREFIX)
    )
    row_counts = resolve_tenants(
        archive_flags.groupBy(archive_flags.columns).count(), registry
    )
    is_purged = ~col("registered")
    count_aggs = [
        coalesce_zero(F.sum(when(col(flag_column) == is_purged, col("count")))).alias(
            flag_column
        )
        for flag_column in count_columns.values()
    ]
    return row_counts.groupBy(*TENANT_KEY, is_purged.alias("purged")).agg(*count_aggs)


def scope_tenant(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    appid: str = defaults.APPID,
    dbname: str = defaults.DBNAME,
) -> DataFrame:
    """Export all gateway data for one database to a standalone `store` and list its contents."""
    tables = _get_exportable_tables(
        Gateway(spark, input_dir, store_dir), (appid, dbname)
    )
    return _list_store_contents(
        _create_store(Output(spark, output_dir).folder / "store", tables)
    ).drop(*TENANT_KEY)


def dump_and_restore_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Back up the gateway's tables as a text `dump`, and verify it by restoring it to a `store`.

    The dump also includes the store's pending edits and any write-backs not yet in an export.
    Returns every restored row of the registry, the log, the checkpoints and the local documents.
    """
    output = Output(spark, output_dir)
    tables = _get_exportable_tables(Gateway(spark, input_dir, store_dir))
    keys = {name: table_spec.key for name, table_spec in TABLES.items()}
    keys |= {
        "feed_heads": TENANT_KEY,
        ARCHIVE_TABLE: POSITION_KEY,
        HANDLED_POLLS_TABLE: DOCUMENT_KEY,
    }
    if "seq" in tables["revstore"].columns:
        keys["revstore"] = POSITION_KEY
    write_dump(output.folder / "dump", tables, keys)
    return restore_store(spark, output.path("dump"), output.path("store"))


def restore_store(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Load a text dump into a new store, after validating its keys, row counts and checksums."""
    tables = read_dump(Location(spark, input_dir))
    store = _create_store(Location(spark, store_dir), tables)
    return _list_store_contents(store, order_column(tables["revstore"]))


def _get_state_tables(
    gateway: Gateway, table_names: Sequence[str], tenant: tuple[str, str] | None = None
) -> dict[str, DataFrame]:
    """Return the named tables plus store-owned rows of all other tenant tables except the index."""
    other_names = [
        name
        for name in gateway.store.names_with(TENANT_KEY)
        if name not in (*table_names, INDEX_TABLE)
    ]
    store_tables = {name: gateway.store.read_own(name) for name in other_names}
    filtered = (
        {
            name: tenants.filter_by_tenant(store_tables[name], *tenant)
            for name in store_tables
        }
        if tenant
        else store_tables
    )
    return {name: gateway.table(name, tenant) for name in table_names} | filtered


def _get_exportable_tables(
    gateway: Gateway, tenant: tuple[str, str] | None = None
) -> dict[str, DataFrame]:
    """Return the tables for a new store, omitting derived ones that its streams will rebuild."""
    tables = _get_state_tables(gateway, _GATEWAY_TABLES, tenant)
    return {
        name: df
        for name, df in tables.items()
        if derived(name) not in gateway.store.notes
    }


def _create_store(folder: Location, tables: dict[str, DataFrame]) -> Store:
    store = Store(folder.spark, folder)
    if store.version:
        raise FileExistsError(f"{folder} is already a store")
    tables_to_write = tables | {"revstore": with_positions(tables["revstore"])}
    changes = {name: Replace(df) for name, df in tables_to_write.items()}
    if HANDLED_POLLS_TABLE in tables:
        changes[HANDLED_POLLS_TABLE] = Replace(tables[HANDLED_POLLS_TABLE], Hashed())
    store.commit(changes)
    return store


def _list_store_contents(store: Store, log_order_column: str = "seq") -> DataFrame:
    """Union the store's registry, log, checkpoints and local documents into one DataFrame."""
    columns = {
        "app_dbs": ["endpoint AS content"],
        "revstore": [
            "id",
            "rev",
            f"{log_order_column} AS seq",
            "last_update AS ts",
            "deleted",
            "applied",
        ],
        "feed_checkpoints": ["seq", "checkpoint_ts AS ts"],
        "localdocs": ["id", "rev", "doc AS content"],
    }
    contents = union_by_name(
        store.read(name).selectExpr(
            f"'{name}' AS table_name", *TENANT_KEY, *columns[name]
        )
        for name in _GATEWAY_TABLES
    )
    return contents.select(
        "table_name", *REVISION_KEY, "seq", "ts", "deleted", "applied", "content"
    )
