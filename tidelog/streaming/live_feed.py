"""Live change feed over the gateway's log, with concurrent producer and consumer streams."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tidelog.functions import revisions
from tidelog.operators import capture, writes
from tidelog.operators.joins import union_by_name
from tidelog.operators.log import feed_heads, advance_heads, to_log_entries, with_head
from tidelog.plans.capture import rejected_polls
from tidelog.plans.writes import rejected_pushes, extract_screened_edits
from tidelog.schemas import (
    DOCUMENT_KEY,
    LOG_ENTRY_COLUMNS,
    POSITION_KEY,
    REVISION_KEY,
    TENANT_KEY,
)
from tidelog.sources.gateway import ARCHIVE_TABLE, Gateway
from tidelog.sources.scratch import materialize, scratch_scope
from tidelog.sources.store import Append, Change, Store, Upsert
from tidelog.streaming.delivery import Delivery, Replay, running
from tidelog.streaming.runner import run_stream

_ENTRY_SOURCES_TABLE = "entry_sources"
_ARRIVAL_COLUMNS = ["batch_id", "pos", "received_at"]


def stream_gateway_feed(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    feed_dir: str | None = None,
) -> DataFrame:
    """Log polled and pushed changes as they arrive, while a consumer tails the log.

    Every polled row newer than its document's current revision creates a revision, and every new
    pushed revision is logged, whether or not it wins. Pending polls are processed before pending
    pushes. The consumer writes to `feed_dir`, which defaults to a directory inside the store.
    Returns the consumed entries, each with the `origin` and `source_no` of its source row.
    """
    gateway = Gateway(spark, input_dir, store_dir, builds_index=True)
    consumer = Store(spark, feed_dir or gateway.store.folder / "_feed")

    def build_events(polled_df: DataFrame, pushed_df: DataFrame) -> DataFrame:
        streams = {
            "poll": capture.parse_polls(polled_df),
            "push": writes.replicated(pushed_df),
        }
        return union_by_name(
            df.select(struct("*").alias(origin)) for origin, df in streams.items()
        )

    source_order = {"polled_rows": "arrival_no", "pushed_docs": "batch_id"}
    with following(gateway.store, consumer):
        run_stream(
            gateway,
            "gateway",
            delivery,
            source_order,
            build_events,
            partial(_build_batch_changes, gateway),
            in_turn=True,
        )
    return consumer.read("feed_entries")


def _build_batch_changes(gateway: Gateway, events: DataFrame) -> dict[str, Change]:
    """Build the store changes for a micro-batch, processing polls before pushes."""
    poll_count, push_count = events.agg(count("poll"), count("push")).first()
    changes = {}
    entry_dfs = []
    heads_df = gateway.heads

    def build_entries(
        df: DataFrame, origin: str, source_no_col: str, **overrides: object
    ) -> DataFrame:
        lineage_cols = {"origin": origin, "source_no": col(source_no_col)}
        enriched_df = df.withColumns(
            {name: lit(value) for name, value in (overrides | lineage_cols).items()}
        )
        return enriched_df.select(*LOG_ENTRY_COLUMNS, *lineage_cols, "generation")

    if poll_count or not push_count:
        polled_df = events.filter("poll IS NOT NULL").select("poll.*")
        validated_df = materialize(capture.validate_polls(polled_df, gateway.registry))
        valid_df = validated_df.filter("reason IS NULL").select(
            *DOCUMENT_KEY, "arrival_no", "last_update"
        )
        history_df = gateway.history_of(valid_df)
        captured_df = materialize(
            capture.capture_newer_versions(valid_df, history_df, heads_df)
        )
        entry_dfs.append(
            build_entries(
                captured_df, "poll", "arrival_no", deleted=False, applied=True
            )
        )
        changes["rejected_polls"], heads_df = rejected_polls(
            validated_df
        ), advance_heads(heads_df, captured_df)
    if push_count:
        pushed_df = events.filter("push IS NOT NULL").select("push.*")
        received_at = col("received_at")
        validated_df = materialize(writes.validate_pushes(pushed_df, gateway.registry))
        edits_df = extract_screened_edits(validated_df)
        known_revs_df = union_by_name(
            [
                gateway.history_around(edits_df),
                *[df.select(REVISION_KEY) for df in entry_dfs],
            ]
        )
        resolved_df = materialize(
            writes.resolve_edits(
                edits_df, known_revs_df, heads_df, _ARRIVAL_COLUMNS, by_batch=True
            )
        )
        entry_dfs.append(
            build_entries(resolved_df, "push", "pos", last_update=received_at)
        )
        last_applied_df = writes.get_last_applied_edits(
            resolved_df, edits_df, _ARRIVAL_COLUMNS
        )
        changes["app_records"] = Upsert(
            writes.build_record_changes(last_applied_df, received_at), DOCUMENT_KEY
        )
        changes["rejected_pushes"] = rejected_pushes(validated_df)
    lineage_df = union_by_name(entry_dfs).select(
        *POSITION_KEY, "origin", "source_no", "generation"
    )
    return changes | {
        "revstore": Append(to_log_entries(union_by_name(entry_dfs))),
        _ENTRY_SOURCES_TABLE: Append(lineage_df),
    }


@contextmanager
def following(store: Store, consumer: Store) -> Iterator[None]:
    """Stream entries logged in `store` by any job to the consumer's `feed_entries` in the background.

    The stream reads the store's version files, so it sees only committed entries. It catches up
    before the context exits. Imported rows are treated as history and aren't forwarded.
    """

    def consume_batch(versions_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            _consume_new_entries(Store(store.spark, store.folder), consumer)

    writer = (
        store.spark.readStream.text(store.version_files.path, wholetext=True)
        .writeStream.option(
            "checkpointLocation", (consumer.folder / "_checkpoint").path
        )
        .trigger(processingTime="200 milliseconds")
        .foreachBatch(consume_batch)
    )
    with running(writer) as query:
        yield
        query.processAllAvailable()


def _consume_new_entries(store: Store, consumer: Store) -> None:
    """Read the log directories that the consumer hasn't processed and commit their new entries.

    Merging and compaction rewrite old entries into new directories, so entries are also filtered
    against the consumer's feed heads.
    """
    if not store.holds("revstore") or store.version <= consumer.notes.get("version", 0):
        return
    tables = [
        table
        for table in ("revstore", ARCHIVE_TABLE, _ENTRY_SOURCES_TABLE)
        if store.holds(table)
    ]
    unread_by_table = {
        table: store.read_beyond(table, consumer.notes.get("folders", []))
        for table in tables
    }
    lineage_df = unread_by_table.pop(_ENTRY_SOURCES_TABLE, None)
    log_df = union_by_name(unread_by_table.values()).filter("global_seq IS NULL")
    heads_df = consumer.read_or_empty("feed_heads", like=feed_heads(log_df))
    new_df = with_head(log_df, heads_df).filter("seq > head")
    if lineage_df is None:
        null_lineage_exprs = [
            "string(NULL) origin",
            "bigint(NULL) source_no",
            "bigint(NULL) generation",
        ]
        new_df = new_df.selectExpr("*", *null_lineage_exprs)
    else:
        new_df = new_df.join(lineage_df, POSITION_KEY, "left")
    generation = coalesce("generation", revisions.generation("rev")).alias("generation")
    entry_cols = [
        *POSITION_KEY,
        "origin",
        "source_no",
        "id",
        "rev",
        generation,
        "deleted",
    ]
    new_df = materialize(new_df.select(entry_cols))
    consumer.commit(
        {
            "feed_entries": Append(new_df),
            "feed_heads": Upsert(feed_heads(new_df), TENANT_KEY),
        },
        {
            "version": store.version,
            "folders": [f for table in tables for f in store.folders(table)],
        },
    )
