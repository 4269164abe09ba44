"""Jobs that ingest replica pushes and write the winning edits back to the applications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tidelog import defaults
from tidelog.functions import revisions
from tidelog.functions.expressions import coalesce_zero
from tidelog.operators import acknowledgements, documents, local_docs, responses, writes
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    lookup_join,
    merge_changes,
    union_by_name,
)
from tidelog.operators.log import to_log_entries, unlogged
from tidelog.operators.requests import REQUEST_KEY, explode_pushed_documents
from tidelog.operators.tenants import resolve_tenants
from tidelog.plans.requests import open_resumable_output, serve_route
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Change, Replace, Upsert


def rejected_pushes(validated: DataFrame) -> Change:
    """Build an idempotent upsert that quarantines the rows rejected by `validate_pushes`."""
    return Upsert(validated.filter("reason IS NOT NULL"), ["pos"])


def extract_screened_edits(validated: DataFrame) -> DataFrame:
    """Extract the edits from the rows that passed `validate_pushes`."""
    return writes.extract_edits(validated.filter("reason IS NULL").drop("reason"))


def get_accepted_edits(gateway: Gateway) -> DataFrame:
    """Return the edits to apply from registered tenants' pushes, at most one per document."""
    edits = writes.extract_edits(gateway.registered("pushed_docs"))
    return writes.select_accepted_edits(edits, gateway.history_around(edits))


def ingest_writes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Resolve all pushed revisions in one cycle: apply a winner per document and log each new rev.

    The records, log and rejected rows are committed together. The records and log share the update
    time `clock`, so the next capture doesn't detect the write-back as a change. Returns each
    replicated row with its `outcome`, `ok` acknowledgement flag and feed position.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    validated, heads = run_in_parallel(
        spark,
        lambda: materialize(writes.validate_pushes(gateway.pushes, gateway.registry)),
        lambda: gateway.heads,
    )
    edits = extract_screened_edits(validated)
    history = gateway.history_around(edits)
    entries = materialize(writes.resolve_edits(edits, history, heads, ["pos"]))
    winners = writes.get_last_applied_edits(entries, edits, ["pos"])
    gateway.commit(
        {
            "app_records": Upsert(
                writes.build_record_changes(winners, clock), DOCUMENT_KEY
            ),
            "revstore": Append(to_log_entries(entries, last_update=clock)),
            "rejected_pushes": rejected_pushes(validated),
        }
    )
    operation = when(col("applied"), revisions.operation_type("rev", "deleted"))
    outcome = coalesce("reason", operation, "outcome", lit("replay"))
    return validated.join(
        entries.select("pos", "outcome", "applied", "seq"), "pos", "left"
    ).select(
        "pos",
        *REVISION_KEY,
        outcome.alias("outcome"),
        isnull("reason").alias("ok"),
        "seq",
    )


def ingest_writes_by_batch(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest pushed batches in order, logging only the edits that the application saved.

    Edits whose batch 'failed' or whose id was 'refused' stay in `retry_edits` until a retry
    succeeds. Saved winning edits override their records until an export includes them. Returns
    each edit's `outcome` and feed position.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    edits = writes.extract_edits(gateway.registered("pushed_docs"))
    save_results = materialize(
        writes.with_save_errors(edits, gateway.table("save_replies"))
    )
    saved = save_results.filter("error IS NULL")
    received_at = col("received_at")
    order_columns = ["batch_id", "pos", "received_at"]
    history = gateway.history_around(saved)
    resolved = writes.resolve_edits(
        saved, history, gateway.heads, order_columns, by_batch=True
    )
    entries = materialize(resolved)
    winners = writes.get_last_applied_edits(entries, saved, order_columns)
    failed = save_results.filter("error IS NOT NULL").drop("generation")
    existing_retries = gateway.store.read_or_empty("retry_edits", like=failed)
    pending_retries = union_by_name(
        [failed, existing_retries.join(failed, "pos", "left_anti")]
    )
    logged_revs = union_by_name(
        [gateway.history.select(REVISION_KEY), entries.select(REVISION_KEY)]
    )
    gateway.commit(
        {
            "app_records": Upsert(
                writes.build_record_changes(winners, received_at), DOCUMENT_KEY
            ),
            "revstore": Append(to_log_entries(entries, last_update=received_at)),
            "retry_edits": Replace(unlogged(pending_retries, logged_revs)),
        }
    )
    failure = when(col("error") == "batch_failed", "failed").otherwise(col("error"))
    outcome = coalesce(failure, "outcome", lit("replay"))
    return save_results.join(
        entries.select("pos", "outcome", "seq"), "pos", "left"
    ).select("pos", "batch_id", *REVISION_KEY, outcome.alias("outcome"), "seq")


def append_revisions(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Append new pushed revisions to the log without duplicates, and return the entries.

    This completes a write cycle whose records were exported by `bundle_writes`. Winning edits
    override their records until an export includes them, so change capture doesn't revert them.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    edits = writes.extract_edits(gateway.registered("pushed_docs"))
    history = gateway.history_around(edits)
    resolved = materialize(writes.resolve_edits(edits, history, gateway.heads, ["pos"]))
    changes = writes.build_record_changes(
        writes.get_last_applied_edits(resolved, edits, ["pos"]), clock
    )
    entries = to_log_entries(resolved, last_update=clock)
    gateway.commit(
        {"app_records": Upsert(changes, DOCUMENT_KEY), "revstore": Append(entries)}
    )
    return entries


def apply_changes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Merge the winning pushed edits into a new version of the records table.

    Only changed rows are written; the new version references the export's files for the rest.
    Returns all records after the merge, with `op` set to 'create', 'update' or 'kept'.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    target = gateway.records
    winners = writes.classify_writes(get_accepted_edits(gateway))
    changes = materialize(writes.build_record_changes(winners, clock, "op"))
    gateway.commit({"app_records": Upsert(changes.drop("op"), DOCUMENT_KEY)})
    return merge_changes(target.withColumn("op", lit("kept")), changes, DOCUMENT_KEY)


def write_back_typed_table(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
    collection: str = "matches",
) -> DataFrame:
    """Merge a collection's winning edits into its typed table, rejecting schema mismatches.

    Values are never coerced. Rejected edits are skipped and stored in `misfit_edits` with a reason.
    Returns the full table after the merge, with `written` true for inserted and updated rows.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    table_name = f"app_{collection}"
    target = gateway.table(table_name)
    body_schema = StructType(
        [f for f in target.schema if f.name not in (*DOCUMENT_KEY, "last_update")]
    )
    winners = get_accepted_edits(gateway).filter(col("id").startswith(f"{collection}/"))
    validated = materialize(
        documents.cast_to_schema(
            winners.select("pos", *REVISION_KEY, "deleted", "body"), body_schema
        )
    )
    is_valid = col("deleted") | isnull("reason")
    changes = validated.filter(is_valid).select(
        *DOCUMENT_KEY,
        "typed.*",
        lit(clock).alias("last_update"),
        col("deleted").alias(REMOVED_COLUMN),
    )
    rejected = validated.filter(~is_valid).drop("typed", "deleted")
    gateway.commit(
        {
            table_name: Upsert(changes, DOCUMENT_KEY),
            "misfit_edits": Upsert(rejected, ["pos"]),
        }
    )
    return merge_changes(
        target.withColumn("written", lit(False)),
        changes.withColumn("written", lit(True)),
        DOCUMENT_KEY,
    )


def bundle_writes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    size: int = defaults.BUNDLE_SIZE,
) -> DataFrame:
    """Export the winning edits as JSON `bundles` of bounded size for the tenants' endpoints.

    Returns the ids in each bundle's create, update and delete lists.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    bundles = writes.bundle_writes(get_accepted_edits(gateway), size, gateway.pushes)
    with_endpoints = materialize(resolve_tenants(bundles, gateway.registry))
    Output(spark, output_dir).json(
        "bundles", responses.build_save_requests(with_endpoints)
    )
    id_lists = [col(op)["id"].alias(f"{op}_ids") for op in writes.OPERATIONS]
    return with_endpoints.select(*TENANT_KEY, "bundle_no", "endpoint", *id_lists)


def answer_bulk_docs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve raw `_bulk_docs` requests in arrival order, with results in document order.

    Edits are resolved per request using the application's reply, as in `ingest_writes_by_batch`.
    A failed save stores nothing and returns status 503. The records, log and local documents are
    committed together before the JSON responses are written. Returns each request's `results`,
    the new revs of its local documents, and the feed head after the request.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = open_resumable_output(gateway, output_dir, "_bulk_docs")
    replies = gateway.table("bulk_docs_replies").withColumnRenamed(
        "request_id", "batch_id"
    )
    batch_order = struct("received_at", "request_id")
    received_at = col("received_at")
    order_columns = ["batch_id", "doc_index", "received_at"]

    def handle_requests(requests: DataFrame) -> DataFrame:
        batches = requests.withColumn("batch_id", col("request_id"))
        doc_results = materialize(
            acknowledgements.resolve_document_results(
                explode_pushed_documents(batches), replies
            )
        )
        edits = writes.extract_edits(doc_results.filter("error IS NULL")).withColumn(
            "batch_id", batch_order
        )
        history = gateway.history_around(edits)
        heads = gateway.heads
        entries = materialize(
            writes.resolve_edits(edits, history, heads, order_columns, by_batch=True)
        )
        winners = writes.get_last_applied_edits(entries, edits, order_columns)
        gateway.commit(
            {
                "app_records": Upsert(
                    writes.build_record_changes(winners, received_at), DOCUMENT_KEY
                ),
                "revstore": Append(to_log_entries(entries, last_update=received_at)),
                "localdocs": _append_new_local_versions(
                    gateway, doc_results.filter("route = 'local'")
                ),
            }
        )
        batch_results = acknowledgements.collect_batch_results(
            batches, doc_results, replies
        ).withColumn("batch_id", batch_order)
        batch_results = materialize(
            acknowledgements.with_batch_last_seq(batch_results, entries, heads)
        )
        output.json(
            "responses", responses.bulk_docs_responses(batch_results), keep_nulls=False
        )
        results = transform("results", lambda result: result.dropFields("new_rev"))
        local_revs = coalesce(array_compact("results.new_rev"), array())
        return batch_results.select(
            *REQUEST_KEY,
            "status",
            results.alias("results"),
            local_revs.alias("local_revs"),
            "last_seq",
        )

    return serve_route(gateway, output, "_bulk_docs", handle_requests, "received_at")


def _append_new_local_versions(gateway: Gateway, versioned: DataFrame) -> Change:
    versions = local_docs.stored_versions(versioned)
    return Append(versions.join(gateway.local_docs, REVISION_KEY, "left_anti"))


def put_local_docs(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store pushed local documents as new versions, bypassing the feed and conflict checks.

    Returns each write with its new rev and the number of `versions` of its id after the commit.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    local_writes = writes.route_writes(gateway.registered("pushed_docs")).filter(
        "route = 'local'"
    )
    versioned = local_docs.version_local_writes(
        local_writes, identity=["pos", "received_at"]
    )
    gateway.commit({"localdocs": _append_new_local_versions(gateway, versioned)})
    version_counts = gateway.local_docs.groupBy(
        *TENANT_KEY, col("id").alias("local_id")
    ).count()
    return lookup_join(versioned, version_counts, [*TENANT_KEY, "local_id"]).select(
        "pos",
        *TENANT_KEY,
        "local_id",
        "ok",
        "generation",
        "rev",
        coalesce_zero("count").alias("versions"),
    )


def route_writes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pushed documents partitioned by route: replicated, local or unauthorized."""
    routed = writes.route_writes(Gateway(spark, input_dir).pushes)
    operation = when(
        col("route") == "replicated", revisions.operation_type("rev", "deleted")
    )
    written = Output(spark, output_dir).table(
        "documents", routed.withColumn("op", operation), partition_by=["route"]
    )
    return written.select("pos", "batch_id", *DOCUMENT_KEY, "route", "op")


def ack_writes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Acknowledge each replicated document based on the application's reply to its batch."""
    gateway = Gateway(spark, input_dir)
    replicated_docs = writes.replicated(gateway.pushes)
    save_results = writes.with_save_errors(
        replicated_docs, gateway.table("save_replies")
    )
    return save_results.select(
        "pos", "batch_id", "id", "rev", isnull("error").alias("ok"), "error"
    )
