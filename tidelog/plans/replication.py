"""Jobs that replicate and compare revisions between the gateway and its replicas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tidelog import defaults
from tidelog.functions import revisions
from tidelog.functions.expressions import is_true
from tidelog.operators import ancestry, capture, feed, replicas, writes
from tidelog.operators.joins import lookup_join, union_by_name, get_top_row_per_group
from tidelog.operators.local_docs import cursor_versions, saved_cursors
from tidelog.operators.log import (
    advance_heads,
    to_log_entries,
    with_head,
    with_positions,
)
from tidelog.operators.tenants import filter_registered
from tidelog.plans.capture import captured_entries
from tidelog.schemas import (
    DOCUMENT_KEY,
    REPLICA_KEY,
    REPLICA_DOCUMENT_KEY,
    REPLICA_REVISION_KEY,
    REVISION_KEY,
    TENANT_KEY,
)
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Upsert


def bootstrap_replica(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    replica: str = "bootstrap",
) -> DataFrame:
    """Bootstrap a replica of each registered database: capture changes, then copy current revs.

    The captured revisions, the replica's store and its pull cursor are committed together. The
    copy resumes from that cursor, so a rerun copies nothing. Returns the copied documents.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    records = gateway.registered("app_records")
    captured = materialize(capture.capture(records, gateway.log, gateway.heads))

    replica_keys = gateway.registry.select(*TENANT_KEY, lit(replica).alias("replica"))
    start_cursors = replicas.with_cursor(
        replica_keys, gateway.table_or_empty("localdocs"), "pull"
    )
    cursors = with_head(start_cursors, advance_heads(gateway.heads, captured))
    cursors = materialize(cursors.withColumnRenamed("head", "new_cursor"))

    logged_revs = (
        with_positions(gateway.log)
        .filter("applied")
        .select(*REVISION_KEY, "seq", "deleted")
    )
    new_revs = captured.drop("last_update").withColumn("deleted", lit(False))
    current_revs = get_top_row_per_group(
        union_by_name([logged_revs, new_revs]), DOCUMENT_KEY, "seq"
    )
    pending_revs = lookup_join(current_revs, cursors, TENANT_KEY, "inner").filter(
        "seq > cursor"
    )
    copied_docs = materialize(replicas.with_bodies(pending_revs, records))

    replica_revs = gateway.table_or_empty("replica_revs").filter(
        col("replica") == replica
    )
    gateway.commit(
        {
            "revstore": Append(captured_entries(captured)),
            "replica_revs": Append(
                replicas.as_held(copied_docs, replicas.replicas_of(replica_revs))
            ),
            "localdocs": Append(cursor_versions(cursors, "pull")),
        }
    )
    is_new_rev = isnotnull("status")
    return copied_docs.select(
        *DOCUMENT_KEY,
        coalesce("generation", revisions.generation("rev")).alias("generation"),
        when(is_new_rev, col("previous_rev")).otherwise(col("rev")).alias("logged_rev"),
        is_new_rev.alias("minted"),
        "deleted",
        "body",
    )


def replicate_pull(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update every replica with the current revisions after its saved pull cursor.

    The pulled revisions and the new cursors are committed together. Returns the pulled revisions.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    replica_revs = gateway.table("replica_revs")
    registered_replicas = filter_registered(
        replicas.replicas_of(replica_revs), gateway.registry
    )
    start_cursors = with_head(
        replicas.with_cursor(registered_replicas, gateway.local_docs, "pull"),
        gateway.heads,
    )
    cursors = materialize(start_cursors.withColumnRenamed("head", "new_cursor"))
    pulled_revs = materialize(
        replicas.pull(cursors, replica_revs, gateway.log, gateway.records)
    )
    gateway.commit(
        {
            "replica_revs": Append(replicas.as_held(pulled_revs, cursors)),
            "localdocs": Append(cursor_versions(cursors, "pull")),
        }
    )
    return pulled_revs


def replicate_push(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Push each replica's unsent winning revs, and upsert the overall winners into the records.

    A revision pushed by several replicas is logged once. The records, log and new push cursors are
    committed together. Returns the pushed edits with an `applied` flag.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    replica_revs = gateway.registered("replica_revs")
    start_cursors = replicas.with_cursor(
        replicas.replicas_of(replica_revs), gateway.local_docs, "push"
    )
    cursors, heads = run_in_parallel(
        spark,
        lambda: materialize(
            start_cursors.withColumnRenamed("local_head", "new_cursor")
        ),
        lambda: gateway.heads,
    )
    edits = materialize(replicas.unsent_edits(cursors, replica_revs, gateway.history))
    history = gateway.history_around(edits)
    entries = materialize(writes.resolve_edits(edits, history, heads, ["replica"]))
    winners = writes.get_last_applied_edits(entries, edits, ["replica"])
    gateway.commit(
        {
            "app_records": Upsert(
                writes.build_record_changes(winners, clock), DOCUMENT_KEY
            ),
            "revstore": Append(to_log_entries(entries, last_update=clock)),
            "localdocs": Append(cursor_versions(cursors, "push")),
        }
    )
    results = edits.join(
        entries.select(*REPLICA_DOCUMENT_KEY, "applied"), REPLICA_DOCUMENT_KEY, "left"
    )
    return writes.classify_writes(results).select(
        *REPLICA_REVISION_KEY,
        "op",
        "body",
        is_true("applied").alias("applied"),
        "new_cursor",
    )


def sync_two_way(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync revisions between the gateway and all replicas of a database until they converge.

    Each store's final revisions are written to `stores`, then read back to verify that every store
    contains exactly the converged revisions. Returns each document's final rev and where it changed.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    replica_revs = gateway.table("replica_revs")
    replica_keys = replica_revs.select(REPLICA_KEY).distinct()
    converged = materialize(
        replicas.converge(
            replicas.store_revisions(replica_revs, gateway.log), replica_keys
        )
    )
    written = Output(spark, output_dir).table(
        "stores", replicas.distribute(converged, replica_keys)
    )
    expected = converged.select(*DOCUMENT_KEY, col("rev").alias("agreed_rev"))
    comparison = replicas.converge(written, replica_keys).join(
        expected, DOCUMENT_KEY, "full"
    )
    mismatches = comparison.filter(
        "gateway_changed OR replicas_changed > 0 OR NOT rev <=> agreed_rev"
    )
    if not mismatches.isEmpty():
        raise RuntimeError("the written stores still differ after the exchange")
    return converged


def replica_lag(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute how far each replica's saved pull cursor lags its feed, in entries and documents."""
    gateway = Gateway(spark, input_dir, store_dir)
    cursors = materialize(saved_cursors(gateway.local_docs, "pull"))
    return feed.compute_replica_lag(cursors, gateway.log, gateway.heads)


def replica_divergence(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each replica with the gateway, document by document.

    `state` is 'only_gateway', 'only_replica', 'behind' if the log contains the replica's rev,
    'ahead' if the replica contains the gateway's rev, and 'forked' otherwise.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return replicas.divergence(gateway.table("replica_revs"), gateway.history)


def replica_digests(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Verify replicas cheaply by comparing their per-collection digests with the gateway's."""
    gateway = Gateway(spark, input_dir, store_dir)
    return replicas.digests(gateway.table("replica_revs"), gateway.log)


def replica_fork_points(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each unsynced replica edit's most recent ancestor in the gateway's history.

    `state` is 'fast_forward' if that ancestor is the current revision, 'fork' if it isn't, 'new' if
    the document was created on the replica, and 'broken' if an ancestor is missing.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return ancestry.find_fork_points(gateway.table("replica_revs"), gateway.history)
