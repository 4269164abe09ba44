"""Jobs that read from and write to per-tenant endpoints instead of one shared export."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, lit, struct, when

from tidelog import defaults
from tidelog.operators import capture, checkpoints, reads, writes
from tidelog.operators.joins import lookup_join, union_by_name, get_top_row_per_group
from tidelog.operators.log import assign_seq, advance_heads, to_log_entries, unlogged
from tidelog.operators.requests import explode_requests
from tidelog.operators.tenants import sum_counts_per_tenant, filter_registered
from tidelog.plans.capture import captured_entries, build_checkpoint_change
from tidelog.plans.writes import rejected_pushes, extract_screened_edits
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.endpoints import Endpoints
from tidelog.sources.gateway import Gateway
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Replace

# Edits that have not been logged yet, including their bodies.
PENDING_EDITS_TABLE = "waiting_edits"

# Log entries for endpoint saves that have not been confirmed yet.
IN_DOUBT_TABLE = "entries_in_doubt"

# Records whose update timestamp could not be parsed when their tenant was last reachable.
REJECTED_RECORDS_TABLE = "rejected_records"

# Order edits by the run that first saw them, since `pos` is only meaningful within one export.
_ARRIVAL_ORDER = ["queued_at", "pos"]


def sync_tenant_endpoints(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Capture changes from, and deliver edits to, each tenant's endpoint directory.

    See `tidelog.sources.endpoints` for the directory layout. Nothing is read, logged or
    checkpointed for an unreachable tenant: its edits stay queued in the store for a later run, and
    the error is recorded in `endpoint_problems`. `clock` must be taken before the job starts.

    Records with an unparseable timestamp are quarantined in `rejected_records`. They are captured
    once the timestamp parses, even if the checkpoint has advanced past it in the meantime.

    Returns one row per registered tenant: whether it was `reachable`, the number of `captured`
    revisions and `delivered` edits, and its `waiting` edits, `records` and `last_seq` after the run.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return sync_endpoints(gateway, _get_registered_endpoints(gateway), clock)


def fetch_from_endpoints(
    spark: SparkSession, input_dir: str, store_dir: str
) -> DataFrame:
    """Fetch the record for every document in a read request from its tenant's endpoint.

    Returns one row per requested document of a registered tenant, with its number of `requests`
    and a `status`: 'found', 'absent', or 'unreachable' if the endpoint could not be checked.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return fetch_requested_records(gateway, _get_registered_endpoints(gateway))


def _get_registered_endpoints(gateway: Gateway) -> Endpoints:
    return Endpoints(gateway.registry.withColumn("folder", col("endpoint")))


def fetch_requested_records(gateway: Gateway, endpoints: Endpoints) -> DataFrame:
    """Run `fetch_from_endpoints` against endpoint locations supplied by the caller."""
    items = explode_requests(
        gateway.registered("sync_requests"), "_all_docs", "_bulk_get"
    )
    requested = materialize(reads.get_requested_documents(items))
    fetched = requested.join(
        endpoints.fetch(requested).withColumn("held", lit(True)), DOCUMENT_KEY, "left"
    )
    status = when(isnull("site"), "unreachable").when(col("held"), "found")
    return lookup_join(fetched, endpoints.tenants(), TENANT_KEY).select(
        *DOCUMENT_KEY,
        "requests",
        status.otherwise("absent").alias("status"),
        "last_update",
        "body",
    )


def sync_endpoints(
    gateway: Gateway, endpoints: Endpoints, clock: datetime
) -> DataFrame:
    """Run `sync_tenant_endpoints` against endpoint locations supplied by the caller.

    The store and an endpoint cannot be updated atomically. A save's log entries are therefore
    committed as in-doubt before it is sent, and logged once the endpoint confirms it. Each run
    first resolves any in-doubt entries left by an interrupted run; otherwise those saves would be
    captured as new changes.
    """
    gateway.check_inputs("app_dbs", "revstore", "pushed_docs", "feed_checkpoints")
    logged = (
        [_resolve_in_doubt_entries(gateway, endpoints)]
        if gateway.store.holds(IN_DOUBT_TABLE)
        else []
    )
    watermarks = checkpoints.get_scan_watermarks(gateway.checkpoints, gateway.heads)
    rejected = gateway.store.read_or_empty(
        REJECTED_RECORDS_TABLE, like=gateway.pushes.select(DOCUMENT_KEY)
    )
    scanned, validated_pushes = run_in_parallel(
        gateway.spark,
        lambda: endpoints.read(
            lambda records: _scan(records, watermarks, endpoints.tenants(), rejected)
        ),
        lambda: materialize(writes.validate_pushes(gateway.pushes, gateway.registry)),
    )
    captured, pending = run_in_parallel(
        gateway.spark,
        lambda: materialize(_capture_log_entries(gateway, scanned)),
        lambda: materialize(
            _get_pending_edits(gateway, extract_screened_edits(validated_pushes))
        ),
    )

    edits = filter_registered(pending, endpoints.tenants())
    save_id = uuid4().hex
    known_revisions = union_by_name(
        [gateway.history_around(pending), captured.select(REVISION_KEY)]
    )
    heads = advance_heads(gateway.heads, captured)
    resolved = materialize(
        writes.resolve_edits(edits, known_revisions, heads, _ARRIVAL_ORDER)
    )
    in_doubt = to_log_entries(resolved, last_update=clock).withColumn(
        "save_id", lit(save_id)
    )
    unparseable = scanned.filter("unreadable_time IS NOT NULL").drop("last_update")
    unreachable_rejects = lookup_join(
        rejected, endpoints.tenants(), TENANT_KEY, "left_anti"
    )
    gateway.commit(
        {
            "revstore": Append(captured),
            PENDING_EDITS_TABLE: Replace(pending),
            IN_DOUBT_TABLE: Append(in_doubt),
            "rejected_pushes": rejected_pushes(validated_pushes),
            REJECTED_RECORDS_TABLE: Replace(
                union_by_name([unparseable, unreachable_rejects])
            ),
        }
    )

    winning_edits = writes.classify_writes(
        writes.get_last_applied_edits(resolved, pending, _ARRIVAL_ORDER)
    )
    endpoints.save(
        union_by_name(
            [
                writes.build_record_changes(winning_edits, clock, "op"),
                resolved[TENANT_KEY],
            ]
        ),
        save_id,
    )
    logged.append(_resolve_in_doubt_entries(gateway, endpoints, checkpoint_time=clock))
    return _build_sync_report(gateway, endpoints, captured, union_by_name(logged))


def _scan(
    records: DataFrame, watermarks: DataFrame, tenants: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return one row per document changed since its watermark, or with a current or prior bad timestamp."""
    changed = checkpoints.scan_changed_since(records, watermarks, tenants)
    retried = records.filter("last_update IS NOT NULL").join(
        rejected, DOCUMENT_KEY, "left_semi"
    )
    candidates = union_by_name(
        [changed, retried, records.filter("unreadable_time IS NOT NULL")]
    )
    timestamp_aggs = [
        F.max(name).alias(name) for name in ("last_update", "unreadable_time")
    ]
    return (
        candidates.filter("id IS NOT NULL").groupBy(DOCUMENT_KEY).agg(*timestamp_aggs)
    )


def _capture_log_entries(gateway: Gateway, scanned: DataFrame) -> DataFrame:
    history = gateway.history_of(scanned)
    return captured_entries(
        capture.capture(scanned, history, gateway.heads, drawn_from=scanned)
    )


def _get_pending_edits(gateway: Gateway, edits: DataFrame) -> DataFrame:
    """Return unlogged revisions from this and earlier runs, deduplicated by earliest arrival."""
    incoming = edits.select(*REVISION_KEY, "generation", "deleted", "body", "pos")
    incoming = incoming.withColumn("queued_at", lit(gateway.store.version))
    all_edits = union_by_name(
        [gateway.store.read_or_empty(PENDING_EDITS_TABLE, like=incoming), incoming]
    )
    deduplicated = get_top_row_per_group(
        all_edits, REVISION_KEY, struct(*map(bitwise_not, _ARRIVAL_ORDER))
    )
    return unlogged(deduplicated, gateway.history_of(all_edits))


def _resolve_in_doubt_entries(
    gateway: Gateway, endpoints: Endpoints, checkpoint_time: datetime | None = None
) -> DataFrame:
    """Log and return the in-doubt entries whose save is confirmed by the endpoint.

    Entries whose save is missing from the endpoint are discarded, since their edits are still
    pending. Entries for unreachable tenants remain in doubt.
    """
    in_doubt = gateway.store.read(IN_DOUBT_TABLE)
    reachable_tenants = endpoints.tenants()
    save_ids = [
        save_id for (save_id,) in in_doubt.select("save_id").distinct().collect()
    ]
    if not save_ids and not checkpoint_time:
        return to_log_entries(in_doubt)
    confirmed = lookup_join(
        in_doubt, endpoints.receipts(save_ids), [*TENANT_KEY, "save_id"], "left_semi"
    )
    new_entries = unlogged(confirmed, gateway.history_of(in_doubt)).withColumnRenamed(
        "seq", "turn"
    )
    entries = materialize(
        to_log_entries(assign_seq(new_entries, ["turn"], gateway.heads, in_doubt))
    )
    changes = {
        "revstore": Append(entries),
        PENDING_EDITS_TABLE: Replace(
            unlogged(gateway.store.read(PENDING_EDITS_TABLE), entries)
        ),
        IN_DOUBT_TABLE: Replace(
            lookup_join(in_doubt, reachable_tenants, TENANT_KEY, "left_anti")
        ),
        "endpoint_problems": Replace(endpoints.problems()),
    }
    if checkpoint_time:
        changes["feed_checkpoints"] = build_checkpoint_change(
            gateway, reachable_tenants, entries, checkpoint_time
        )
    gateway.commit(changes)
    return entries


def _build_sync_report(
    gateway: Gateway, endpoints: Endpoints, captured: DataFrame, logged: DataFrame
) -> DataFrame:
    record_counts = endpoints.read(lambda records: records.groupBy(TENANT_KEY).count())
    counts = sum_counts_per_tenant(
        endpoints.registry,
        endpoints.tenants().selectExpr(*TENANT_KEY, "1 AS reached"),
        captured.selectExpr(*TENANT_KEY, "1 AS captured"),
        logged.selectExpr(*TENANT_KEY, "int(applied) AS delivered"),
        gateway.store.read(PENDING_EDITS_TABLE).selectExpr(*TENANT_KEY, "1 AS waiting"),
        record_counts.withColumnRenamed("count", "records"),
        gateway.heads.withColumnRenamed("head", "last_seq"),
    )
    return endpoints.registry.join(counts, TENANT_KEY).selectExpr(
        *TENANT_KEY,
        "endpoint",
        "reached > 0 AS reachable",
        "captured",
        "delivered",
        "waiting",
        "if(reached > 0, records, NULL) AS records",
        "last_seq",
    )
