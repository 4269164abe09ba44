"""Jobs that publish records, including write-backs, to a catalog table queryable with plain SQL."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidelog import defaults
from tidelog.operators import writes
from tidelog.plans.writes import get_accepted_edits
from tidelog.schemas import DOCUMENT_KEY, TABLES
from tidelog.sources.gateway import Gateway, get_replaced_table_name
from tidelog.sources.output import Output
from tidelog.sources.published import WRITER_COLUMN, PublishedRecords
from tidelog.sources.store import Upsert

_RECORDS_TABLE = "app_records"


def publish_records(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    table: str | None = None,
    part_rows: int = defaults.PART_ROWS,
    collection: str | None = None,
) -> DataFrame:
    """Refresh a catalog table of the records, rewriting only the partitions that changed.

    `table` combines the export with the store's write-backs and can be queried without either. The
    first run writes it to `output_dir` in partitions of up to roughly `part_rows` records. Later
    runs on the same export read only the partitions affected by new write-backs; a new export is
    compared with the table partition by partition. Partitions that reach twice the target size are
    split. If `table` is omitted, a new table is created. If `collection` is set, that typed table
    is published instead, and the catalog schema evolves as its exports add columns.

    Returns the table's records with their partition (`part`) and whether it was `rewritten` by
    this run.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    published = get_or_create_table(spark, table)
    source_table = f"app_{collection}" if collection else _RECORDS_TABLE
    return publish(
        gateway, source_table, published, Output(spark, output_dir), part_rows
    )


def merge_into_partitions(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    table: str | None = None,
    part_rows: int = defaults.PART_ROWS,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Merge the winning pushed edits into a catalog table of the records, partition by partition.

    Uses the same edits as `apply_changes` and the same table as `publish_records`, running the
    initial load if needed. Edits are committed to the store before they are published, so a stale
    export arriving later cannot revert them. The merge is idempotent: a rerun rewrites nothing.

    Returns the table's records with their partition (`part`) and whether it was `rewritten` by
    the merge.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    published = get_or_create_table(spark, table)
    output = Output(spark, output_dir)
    if not published.exists():
        publish(gateway, _RECORDS_TABLE, published, output, part_rows)
    changes = writes.build_record_changes(get_accepted_edits(gateway), clock)
    gateway.commit({_RECORDS_TABLE: Upsert(changes, DOCUMENT_KEY)})
    return publish(gateway, _RECORDS_TABLE, published, output, part_rows)


def get_or_create_table(spark: SparkSession, table: str | None) -> PublishedRecords:
    """Return a handle to the named table, generating a unique name if none is given."""
    return PublishedRecords(spark, table or f"records_{uuid4().hex}")


def publish(
    gateway: Gateway,
    name: str,
    published: PublishedRecords,
    output: Output,
    part_rows: int,
) -> DataFrame:
    """Sync the table with the gateway's records using the cheapest safe update strategy.

    The origin identifies the export and, if there are write-backs on top of it, their series and
    the store version. A series is append-only; a new export, purge or restore starts a new one.
    """
    gateway.check_inputs(*TABLES.keys() & {name})
    store = gateway.store
    replaced_table = get_replaced_table_name(name)
    series_id, version = (
        (store.folders(replaced_table)[0], store.version)
        if store.holds(replaced_table)
        else ("", 0)
    )
    source = f"{gateway.inputs.fingerprint(name)}/{series_id}"
    origin, writer_ids = f"{source}@{version}", []
    if not published.exists():
        folder = output.folder / "records"
        writer_ids = [published.load(gateway.table(name), folder, part_rows, origin)]
    elif (published_origin := published.origin()) != origin:
        published_source, _, published_version = published_origin.partition("@")
        if (
            source.startswith(published_source)
            and published_version
            and int(published_version) < version
        ):
            writer_id = published.merge(
                gateway.written_since(name, int(published_version)), origin
            )
        else:
            writer_id = published.become(gateway.table(name), origin)
        writer_ids = [*filter(None, [writer_id, published.recut(writer_id, part_rows)])]
    return (
        published.read()
        .withColumn("rewritten", col(WRITER_COLUMN).isin(writer_ids))
        .drop(WRITER_COLUMN)
    )
