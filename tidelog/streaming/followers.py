"""Streaming consumers of the log: a change feed, a live replica and database summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, struct

from tidelog.functions.expressions import coalesce_zero
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    increment_totals,
    lookup_join,
    prefilter_by_keys,
)
from tidelog.operators.local_docs import slowest_cursors
from tidelog.operators.log import assign_seq, feed_heads, last_applied, with_head
from tidelog.schemas import DOCUMENT_KEY, POSITION_KEY, REVISION_KEY, TENANT_KEY
from tidelog.sources.gateway import Gateway, derived
from tidelog.sources.layouts import Hashed
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Change, Upsert
from tidelog.streaming.delivery import Delivery, Replay
from tidelog.streaming.runner import run_stream

_LOG_SOURCE_ORDER = {"revstore": "global_seq"}

# Offset added to a feed position so that entries logged by the gateway sort after exported ones.
_POST_EXPORT_SEQ_BASE = 2**63 - 2**48


def stream_changes_feed(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
) -> DataFrame:
    """Tail the log as a change feed, starting each database at its slowest replica's cursor.

    The input log must arrive in order. Sequence numbers continue across batches, and each entry is
    appended to `feed_entries` exactly once, even if it is redelivered. Entries that other jobs have
    logged in the same store are appended after the input is drained.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    min_cursors_df = materialize(slowest_cursors(gateway.local_docs))

    def select_entry_columns(log_df: DataFrame) -> DataFrame:
        return log_df.select("global_seq", *REVISION_KEY, "deleted")

    def aggregate_heads(sequenced_df: DataFrame) -> DataFrame:
        agg_exprs = [F.max("seq").alias("head"), F.max("global_seq").alias("reached")]
        return sequenced_df.groupBy(TENANT_KEY).agg(*agg_exprs)

    def read_streamed_heads() -> DataFrame:
        template_df = aggregate_heads(gateway.log.withColumn("seq", col("global_seq")))
        return gateway.store.read_or_empty("streamed_heads", like=template_df)

    def build_feed_changes(sequenced_df: DataFrame) -> dict[str, Change]:
        unread_df = lookup_join(sequenced_df, min_cursors_df, TENANT_KEY).filter(
            col("seq") > coalesce_zero("floor")
        )
        return {
            "feed_entries": Append(
                unread_df.select(*POSITION_KEY, "id", "rev", "deleted")
            ),
            "streamed_heads": Upsert(aggregate_heads(sequenced_df), TENANT_KEY),
        }

    def build_changes(entries_df: DataFrame) -> dict[str, Change]:
        heads_df = read_streamed_heads()
        new_df = lookup_join(entries_df, heads_df, TENANT_KEY).filter(
            "reached IS NULL OR global_seq > reached"
        )
        new_df = new_df.select(entries_df.columns).distinct()
        sequenced_df = assign_seq(
            new_df, ["global_seq"], heads_df.drop("reached"), drawn_from=entries_df
        )
        return build_feed_changes(materialize(sequenced_df))

    run_stream(
        gateway,
        "feed",
        delivery,
        _LOG_SOURCE_ORDER,
        select_entry_columns,
        build_changes,
    )
    if gateway.store.holds("revstore"):
        local_df = lookup_join(gateway.log, read_streamed_heads(), TENANT_KEY).filter(
            col("seq") > coalesce_zero("head")
        )
        local_df = materialize(
            local_df.withColumn("global_seq", greatest("global_seq", "reached"))
        )
        if not local_df.isEmpty():
            gateway.commit(build_feed_changes(local_df))
    return gateway.store.read("feed_entries")


def stream_live_replica(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
) -> DataFrame:
    """Maintain `live_documents`, a replica of all non-deleted documents, by tailing the log.

    The streaming state retains tombstones, so a stale row never restores a deleted document.
    Input revisions take their bodies from the input. Entries that other jobs have logged in the
    same store are applied after the input is drained, using the bodies those jobs wrote.
    """
    gateway = Gateway(spark, input_dir, store_dir)

    def get_latest_revisions(log_df: DataFrame) -> DataFrame:
        agg_exprs = [
            last_applied(log_df, name).alias(name)
            for name in ("rev", "global_seq", "deleted")
        ]
        return log_df.filter("applied").groupBy(DOCUMENT_KEY).agg(*agg_exprs)

    def build_replica_changes(
        latest_df: DataFrame, records_df: DataFrame
    ) -> dict[str, Change]:
        records_df = prefilter_by_keys(records_df, latest_df, DOCUMENT_KEY).withColumn(
            "held", lit(True)
        )
        is_removed = (col("deleted") | isnull("held")).alias(REMOVED_COLUMN)
        joined_df = latest_df.join(records_df, DOCUMENT_KEY, "left")
        updates_df = joined_df.select(*REVISION_KEY, "global_seq", "body", is_removed)
        return {"live_documents": Upsert(updates_df, DOCUMENT_KEY)}

    def build_changes(latest_df: DataFrame) -> dict[str, Change]:
        return build_replica_changes(
            latest_df, gateway.inputs.read_around("app_records", latest_df)
        )

    run_stream(
        gateway,
        "live_replica",
        delivery,
        _LOG_SOURCE_ORDER,
        get_latest_revisions,
        build_changes,
    )
    if gateway.store.holds("revstore"):
        local_df = materialize(
            get_latest_revisions(gateway.log_by_document.filter("global_seq IS NULL"))
        )
        if not local_df.isEmpty():
            gateway.commit(build_replica_changes(local_df, gateway.records))
    return gateway.store.read("live_documents")


def stream_db_info(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
) -> DataFrame:
    """Incrementally maintain each database's head sequence and document counts in `db_info`.

    A batch adjusts the counts only for documents whose latest applied row it contains. Entries that
    other jobs have logged in the same store are counted exactly once, after the input is drained.
    """
    gateway = Gateway(spark, input_dir, store_dir)

    def select_entry_columns(log_df: DataFrame) -> DataFrame:
        return log_df.select("global_seq", *DOCUMENT_KEY, "deleted", "applied")

    def build_changes(log_df: DataFrame) -> dict[str, Change]:
        latest_entry = struct(
            *[
                last_applied(log_df, name).alias(name)
                for name in ("global_seq", "deleted")
            ]
        )
        documents_df = log_df.groupBy(DOCUMENT_KEY).agg(
            latest_entry.alias("tip"), count("*").alias("rows")
        )
        stored_df = gateway.store.read_or_empty(
            "document_tips", like=documents_df.drop("rows"), around=log_df
        )
        previous_df = prefilter_by_keys(
            stored_df, log_df, DOCUMENT_KEY
        ).withColumnRenamed("tip", "old_tip")
        updated_df = materialize(
            documents_df.join(previous_df, DOCUMENT_KEY, "left").withColumn(
                "tip", greatest("tip", "old_tip")
            )
        )
        deltas_df = updated_df.groupBy(TENANT_KEY).agg(
            F.sum("rows").alias("update_seq"),
            _count_delta(deleted=False).alias("doc_count"),
            _count_delta(deleted=True).alias("doc_del_count"),
        )
        summary_df = increment_totals(
            gateway.store.read_or_empty("db_info", like=deltas_df),
            deltas_df,
            TENANT_KEY,
        )
        return {
            "document_tips": Upsert(
                updated_df.select(*DOCUMENT_KEY, "tip"), DOCUMENT_KEY, Hashed()
            ),
            "db_info": Upsert(summary_df, TENANT_KEY),
        }

    run_stream(
        gateway,
        "db_info",
        delivery,
        _LOG_SOURCE_ORDER,
        select_entry_columns,
        build_changes,
    )
    if gateway.store.holds("revstore"):
        local_df = gateway.history.filter("global_seq IS NULL")
        counted_heads_df = gateway.store.read_or_empty(
            "counted_heads", like=feed_heads(local_df)
        )
        new_df = materialize(with_head(local_df, counted_heads_df).filter("seq > head"))
        if not new_df.isEmpty():
            entries_df = select_entry_columns(
                new_df.withColumn("global_seq", col("seq") + _POST_EXPORT_SEQ_BASE)
            )
            changes = build_changes(entries_df) | {
                "counted_heads": Upsert(feed_heads(new_df), TENANT_KEY)
            }
            gateway.commit(changes, {derived("counted_heads"): True})
    return gateway.store.read("db_info")


def _count_delta(deleted: bool) -> Column:
    """Return an aggregate of the net change in the number of documents with this `deleted` flag."""
    new_count, old_count = (
        count_if(col(name).deleted == deleted) for name in ("tip", "old_tip")
    )
    return new_count - old_count
