"""Change data capture jobs that write application changes to the revision log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, unix_micros

from tidelog import defaults
from tidelog.functions import revisions
from tidelog.functions.expressions import is_true
from tidelog.operators import capture, checkpoints, documents
from tidelog.operators.joins import REMOVED_COLUMN, union_by_name, get_top_row_per_group
from tidelog.operators.log import (
    feed_heads,
    history_of,
    to_log_entries,
    with_head,
    with_last_seq,
)
from tidelog.operators.ordering import over_groups, row_number
from tidelog.operators.tenants import filter_registered
from tidelog.operators.time_recovery import RECOVERED_FORMATS, recover_times
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import HANDLED_POLLS_TABLE, Gateway, replace_log
from tidelog.sources.layouts import Hashed
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Change, Replace, Upsert

_NEW_REVISION_COLUMNS = ["generation", "rev", "last_update", "seq", "last_seq"]


def captured_entries(captured: DataFrame) -> DataFrame:
    """Convert captured revisions to log entries. Capture never sees deleted records."""
    return to_log_entries(captured, deleted=False, applied=True)


def build_checkpoint_change(
    gateway: Gateway, tenants: DataFrame, entries: DataFrame, clock: datetime
) -> Change:
    """Build a change that checkpoints each tenant at its feed head after appending `entries`."""
    candidate_heads = union_by_name(
        [gateway.heads, entries.select(*TENANT_KEY, col("seq").alias("head"))]
    )
    head_checkpoints = checkpoints.build_head_checkpoints(
        tenants, candidate_heads, clock
    )
    return Append(
        checkpoints.filter_new_checkpoints(head_checkpoints, gateway.checkpoints)
    )


def rejected_polls(validated: DataFrame, recovered: DataFrame | None = None) -> Change:
    """Build an upsert that quarantines the rows rejected by `validate_polls`, without duplicates.

    Any `recovered` rows that now pass validation are removed from the quarantine.
    """
    changes = validated.filter("reason IS NOT NULL")
    if recovered is not None:
        released = validated.filter("reason IS NULL").join(
            recovered, "arrival_no", "left_semi"
        )
        changes = union_by_name([changes, released]).withColumn(
            REMOVED_COLUMN, isnull("reason")
        )
    return Upsert(changes.drop("id", "last_update"), ["arrival_no"])


def scan_from_watermarks(
    gateway: Gateway, tenants: DataFrame, watermarks: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return records changed after each tenant's watermark or within the lookback window.

    Records within the window are flagged with `in_lookback`.
    """
    records = gateway.records_since(
        checkpoints.get_scan_start_times(watermarks, tenants, lookback)
    )
    scanned = checkpoints.scan_changed_since(records, watermarks, tenants, lookback)
    return scanned.withColumn("in_lookback", is_true(col("last_update") <= col("mark")))


def capture_from_watermarks(
    gateway: Gateway,
    tenants: DataFrame,
    watermarks: DataFrame,
    clock: datetime,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Scan records from each tenant's watermark and commit the new revisions and checkpoints."""
    scanned = scan_from_watermarks(gateway, tenants, watermarks, lookback)
    scanned = materialize(scanned.select(*DOCUMENT_KEY, "last_update"))
    history = gateway.history_of(scanned)
    captured = materialize(
        capture.capture(scanned, history, gateway.heads, drawn_from=scanned)
    )
    gateway.commit(
        {
            "revstore": Append(captured_entries(captured)),
            "feed_checkpoints": build_checkpoint_change(
                gateway, tenants, captured, clock
            ),
        }
    )
    return captured


def capture_changes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
    formats: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Capture polled records as new revisions in each tenant's log and feed.

    Each document's last valid row by arrival order is compared with its current revision. The row
    is skipped if it or a later one was already processed, so that a stale poll can't overwrite a
    subsequent push. New revisions, a checkpoint per polled tenant and rejected rows are committed
    atomically.

    See `normalize_timestamps` for `formats`. With `lenient`, timestamps parsed by
    `recover_update_times` are also accepted and their rows are released from quarantine. Returns
    one row per new revision.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    polls, recovered = capture.parse_polls_with_time_text(gateway.polls, formats), None
    if lenient:
        polls = recover_times(polls)
        recovered = polls.filter(col("reading").isin(*RECOVERED_FORMATS))
    polls = polls.drop("time_text", "reading")
    validated, heads = run_in_parallel(
        spark,
        lambda: materialize(capture.validate_polls(polls, gateway.registry)),
        lambda: gateway.heads,
    )
    valid_polls = validated.filter("reason IS NULL").select(
        *DOCUMENT_KEY, *capture.POLL_COLUMNS
    )
    latest = get_top_row_per_group(valid_polls, DOCUMENT_KEY, "arrival_no")
    if gateway.store.holds(HANDLED_POLLS_TABLE):
        processed_polls = gateway.store.read_around(HANDLED_POLLS_TABLE, valid_polls)
        latest = capture.filter_unprocessed_polls(
            latest, history_of(processed_polls, valid_polls)
        )
    history = gateway.history_of(valid_polls)
    captured = capture.capture(latest, history, heads, drawn_from=valid_polls)
    captured = materialize(captured.drop("previous_rev"))
    polled_tenants = validated.filter("NOT reason <=> 'unknown_tenant'")
    gateway.commit(
        {
            "revstore": Append(captured_entries(captured)),
            "feed_checkpoints": build_checkpoint_change(
                gateway, polled_tenants, captured, clock
            ),
            "rejected_polls": rejected_polls(validated, recovered),
            HANDLED_POLLS_TABLE: Upsert(latest, DOCUMENT_KEY, Hashed()),
        }
    )
    captured_with_last_seq = with_head(captured, gateway.heads).withColumnRenamed(
        "head", "last_seq"
    )
    return captured_with_last_seq.select(
        *DOCUMENT_KEY, "status", *_NEW_REVISION_COLUMNS
    )


def capture_since_checkpoint(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Incrementally capture each registered tenant's changed records since its last checkpoint.

    `clock` becomes the next checkpoint's timestamp. It must be taken before the scan, so that
    records written during the scan are picked up by the next run. Returns one row per new revision.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    watermarks = checkpoints.get_scan_watermarks(gateway.checkpoints, gateway.heads)
    captured = capture_from_watermarks(
        gateway, gateway.registry, watermarks, clock, lookback
    )
    return with_last_seq(captured).select(
        *DOCUMENT_KEY, "status", "previous_rev", *_NEW_REVISION_COLUMNS
    )


def backfill_revision_log(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
    collections: Sequence[str] = defaults.TYPED_COLLECTIONS,
) -> DataFrame:
    """Backfill a new store's revision log from the applications' typed tables.

    Every timestamped row of a registered tenant gets an initial revision, oldest change first. Ids
    found in several tables are deduplicated by latest update, then by the table listed first. An
    already backfilled store is left unchanged. Returns one row per revision.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    if gateway.store.holds("revstore") and "backfilled_at" not in gateway.store.notes:
        raise FileExistsError(f"{store_dir} already has a log")

    source_rows = union_by_name(
        gateway.table(f"app_{name}").select(
            *DOCUMENT_KEY,
            lit(name).alias("table_name"),
            "last_update",
            lit(-index).alias("rank"),
        )
        for index, name in enumerate(collections)
    ).filter("last_update IS NOT NULL")
    registered = filter_registered(source_rows, gateway.registry)
    latest = get_top_row_per_group(
        registered, DOCUMENT_KEY, struct("last_update", "rank")
    ).drop("rank")
    initial_revs = latest.withColumn(
        "rev", revisions.mint(lit(1), *DOCUMENT_KEY, "last_update")
    )
    entries = materialize(
        over_groups(
            initial_revs,
            TENANT_KEY,
            ["last_update", "id"],
            drawn_from=source_rows,
            seq=row_number(),
        )
    )

    if not gateway.store.holds("revstore"):
        log = captured_entries(entries).select(
            lit(None).cast("long").alias("global_seq"), "*"
        )
        initial_checkpoints = checkpoints.build_head_checkpoints(
            gateway.registry, feed_heads(entries), clock
        )
        gateway.store.commit(
            {
                "revstore": replace_log(log),
                "feed_checkpoints": Replace(initial_checkpoints),
            },
            {"backfilled_at": clock.isoformat()},
        )
    return with_last_seq(entries)


def tombstone_vanished_records(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Log a tombstone for each live document with no source record, so replicas delete it too.

    Polling for updates can't detect hard deletes. This job assumes the records are a full snapshot.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    gateway.check_inputs("app_records")
    log = gateway.registered("revstore")
    tombstones = materialize(
        capture.build_tombstones(log, gateway.records, gateway.heads)
    )
    entries = to_log_entries(tombstones, last_update=clock, deleted=True, applied=True)
    gateway.commit({"revstore": Append(entries)})
    return with_last_seq(tombstones)


def union_table_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: datetime = defaults.CHANGED_SINCE,
    clock: datetime = defaults.CURRENT_TIME,
    collections: Sequence[str] = defaults.TYPED_COLLECTIONS,
) -> DataFrame:
    """Extract rows changed after `since` from tables with different schemas, as JSON records.

    The records are also exported as `polled_rows` for `capture_changes`, with `clock` as the poll
    time. Arrival numbers increment from `clock` in epoch nanoseconds, oldest change first, so that
    capture picks the latest version of a duplicated id.
    """
    gateway = Gateway(spark, input_dir)
    tables = {name: gateway.table(f"app_{name}") for name in collections}
    changes = documents.union_table_changes(tables, since)
    polled = materialize(changes.withColumn("polled_at", lit(clock)))
    order_by = ["last_update", *DOCUMENT_KEY, "table_name"]
    numbered = over_groups(polled, ["polled_at"], order_by, place=row_number()).select(
        (unix_micros("polled_at") * 1_000 + col("place")).alias("arrival_no"),
        *TENANT_KEY,
        "polled_at",
        "record",
    )
    Output(spark, output_dir).json("polled_rows.json", numbered)
    return polled.drop("polled_at")


def normalize_timestamps(
    spark: SparkSession, input_dir: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse each polled row's update time as a UTC timestamp and flag unparseable values.

    Epoch seconds, ISO 8601, HTTP dates and dates like `Mar 4 2025` are always supported. Other
    strings are tried against `formats`, a list of Spark datetime patterns like `dd.MM.yyyy HH:mm`.
    The formats `day_first` and `month_first` accept free-form dates, preferring that field order.
    """
    polls = capture.parse_polls(Gateway(spark, input_dir).polls, formats)
    is_parsed = isnotnull("last_update").alias("readable")
    return polls.select("arrival_no", "kind", is_parsed, "last_update")


def recover_update_times(
    spark: SparkSession, input_dir: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse polled update times leniently, inferring each tenant's date field order.

    Extends `normalize_timestamps` with quoted or sub-second epochs and dates like
    `March 4th, 2025 at 9 pm` or `04.03.25`. Returns each polled row's `last_update` (null if still
    unparseable) and `reading`, which holds the parsing method or the reason for failure.
    """
    polls = capture.parse_polls_with_time_text(
        Gateway(spark, input_dir).polls, formats
    ).drop("record")
    return recover_times(polls).select(
        "arrival_no", *TENANT_KEY, "id", "reading", "last_update"
    )


def dedup_source_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate polls to the last row per document, flagging older versions that arrived last."""
    polls = capture.filter_valid_polls(Gateway(spark, input_dir).polls)
    return capture.dedup_source_rows(polls)


def new_keys(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the polled documents that have no log entries."""
    gateway = Gateway(spark, input_dir, store_dir)
    return capture.find_new_keys(
        capture.parse_polls(gateway.polls), gateway.log_by_document
    )


def detect_changes(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each record as new, changed or unchanged by comparing its update time with the log.

    `status` treats any different timestamp as a change; `status_if_newer` requires a later one.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return capture.with_document_state(gateway.records, gateway.log_by_document).select(
        *DOCUMENT_KEY,
        "last_update",
        "current_rev",
        "logged_update",
        capture.change_status().alias("status"),
        capture.change_status(only_newer=True).alias("status_if_newer"),
    )


def mint_revisions(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate revisions for a backlog of polls in order, giving each change its own generation."""
    gateway = Gateway(spark, input_dir, store_dir)
    polls = materialize(capture.filter_valid_polls(gateway.polls).drop("record"))
    return capture.generate_revisions(polls, history_of(gateway.log, polls))


def scan_changed_since(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    lookback: timedelta = defaults.LOOKBACK,
) -> DataFrame:
    """Extract records changed since each tenant's checkpoint or within the lookback window.

    If the records use the `partition_records` layout, partitions are pruned using each tenant's
    own checkpoint.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    watermarks = checkpoints.get_scan_watermarks(gateway.checkpoints, gateway.heads)
    return scan_from_watermarks(gateway, gateway.record_tenants, watermarks, lookback)


def missed_late_changes(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find changed records that a scan from the checkpoint would miss, with the reason for each."""
    gateway = Gateway(spark, input_dir, store_dir)
    watermarks = checkpoints.get_scan_watermarks(gateway.checkpoints, gateway.heads)
    return capture.find_missed_changes(
        gateway.records, gateway.log_by_document, watermarks
    )
