"""Streaming ingestion of polled records and pushed edits into the gateway."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by

from tidelog import defaults
from tidelog.operators import capture, writes
from tidelog.operators.joins import union_by_name
from tidelog.operators.log import to_log_entries
from tidelog.plans.capture import captured_entries, rejected_polls
from tidelog.plans.publishing import get_or_create_table, publish
from tidelog.plans.writes import rejected_pushes, extract_screened_edits
from tidelog.schemas import DOCUMENT_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.layouts import Hashed
from tidelog.sources.output import Output
from tidelog.sources.published import WRITER_COLUMN
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Change, Upsert
from tidelog.streaming.delivery import Delivery, Replay
from tidelog.streaming.log_state import LogState
from tidelog.streaming.recent_versions import (
    DELIVERY_COLUMNS,
    VERSION_KEY,
    RecentVersions,
    exclude_stored_versions,
    get_first_deliveries,
)
from tidelog.streaming.runner import run_stream, get_stream_folder
from tidelog.streaming.state import first_deliveries, track_seen_keys

_POLL_SOURCE_ORDER = {"polled_rows": "arrival_no"}
_TIMELY = "timely_deliveries"
_UNTIMELY = "untimely_deliveries"


def stream_capture(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    formats: Sequence[str] = (),
) -> DataFrame:
    """Capture changes from a stream of polled records, ignoring stale versions that arrive late.

    Each document's current revision is held in streaming state, which is seeded from the log and
    kept in sync with it. See `normalize_timestamps` for `formats`. Returns each document changed by
    the stream, with its base generation and its latest update time and generation.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    stream_name = "keyed_capture"
    state = LogState(gateway, get_stream_folder(gateway, stream_name))

    def add_state_rows(polled_df: DataFrame) -> DataFrame:
        polls_df = capture.parse_polls(polled_df, formats)
        return union_by_name(
            [polls_df, state.follow(capture.extract_document_keys(polled_df))]
        )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        polls_df = batch_df.filter("state IS NULL").drop("state")
        validated_df = capture.validate_polls(polls_df, gateway.registry)
        valid_by_document = validated_df.filter("reason IS NULL").groupBy(DOCUMENT_KEY)
        latest_df = valid_by_document.agg(F.max("last_update").alias("last_update"))
        history_df = state.history(batch_df, polls_df)
        heads_df = gateway.heads
        captured_df = capture.capture(
            latest_df, history_df, heads_df, only_newer=True, drawn_from=polls_df
        )
        captured_df = materialize(captured_df.drop("previous_rev"))
        return {
            "revstore": Append(captured_entries(captured_df)),
            "streamed_captures": Append(captured_df),
            "rejected_polls": rejected_polls(validated_df),
        }

    state.seed()
    run_stream(
        gateway,
        stream_name,
        delivery,
        _POLL_SOURCE_ORDER,
        add_state_rows,
        build_changes,
        after_commit=state.seed,
    )
    captures_by_document = gateway.store.read("streamed_captures").groupBy(DOCUMENT_KEY)
    return captures_by_document.agg(
        min_by("status", "seq").alias("status"),
        (min_by("generation", "seq") - 1).alias("base_generation"),
        F.max("last_update").alias("last_update"),
        max_by("generation", "seq").alias("generation"),
    )


def stream_dedup_changes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    delay: timedelta = timedelta(0),
    formats: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate polled records by version, regardless of how late a duplicate arrives.

    A version is a document key and an update time, compared as an instant. Each version's first
    delivery is appended to `first_deliveries`, and state is never evicted. If `delay` is set,
    `stream_dedup_settled` produces the same rows with bounded state, using its own tables and
    checkpoint. See `normalize_timestamps` for `formats`.
    """
    if delay:
        deduplicated_df = stream_dedup_settled(
            spark, input_dir, store_dir, delivery, delay, formats
        )
        return deduplicated_df.drop("timely")
    gateway = Gateway(spark, input_dir, store_dir)

    def deduplicate_versions(polled_df: DataFrame) -> DataFrame:
        return first_deliveries(
            capture.filter_valid_polls(polled_df, formats).select(DELIVERY_COLUMNS),
            VERSION_KEY,
        )

    def build_changes(deduplicated_df: DataFrame) -> dict[str, Change]:
        return {"first_deliveries": Append(deduplicated_df)}

    run_stream(
        gateway,
        "dedup",
        delivery,
        _POLL_SOURCE_ORDER,
        deduplicate_versions,
        build_changes,
    )
    return gateway.store.read("first_deliveries")


def stream_dedup_recent(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    delay: timedelta = defaults.DEDUP_DELAY,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate versions polled within `delay` of their update time, using bounded state.

    A watermark on update time evicts old versions, so the state covers roughly twice `delay`. No
    version is emitted twice and no row is silently lost. Rows that can't be checked against the
    state go to `untimely_polls`, as 'too_old' if polled `delay` or more after the update; as
    'too_new' if the update is more than `delay` ahead, which would advance the watermark too far;
    or as 'behind_watermark' if the whole poll arrived so late that its versions may be evicted.

    Returns those rows and the 'first' rows from `recent_deliveries`, labeled by `outcome`.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    recent_versions = RecentVersions(delay, formats)

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        return {
            "recent_deliveries": Append(recent_versions.new(batch_df)),
            "untimely_polls": Append(recent_versions.unjudged(batch_df)),
        }

    run_stream(
        gateway,
        "dedup_recent",
        delivery,
        _POLL_SOURCE_ORDER,
        recent_versions.follow,
        build_changes,
    )
    deduplicated_df = gateway.store.read("recent_deliveries").withColumn(
        "outcome", lit("first")
    )
    return deduplicated_df.unionByName(
        gateway.store.read("untimely_polls").select(deduplicated_df.columns)
    )


def stream_dedup_settled(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    delay: timedelta = defaults.DEDUP_DELAY,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate versions regardless of lateness, keeping only recent versions in state.

    State is managed as in `stream_dedup_recent`. Rows that can't be checked against it are written
    to `late_polls` with their `outcome`, then deduplicated against all previously emitted versions.
    On-time rows, the majority, are checked only against the few versions emitted by that fallback,
    so the large `timely_deliveries` table is read only for late rows.

    Returns each version's first delivery, with `timely` false for those in `untimely_deliveries`.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    recent_versions = RecentVersions(delay, formats)
    store = gateway.store
    layout = Hashed(["last_update"])

    def union_with_timely_flag(
        timely_df: DataFrame, untimely_df: DataFrame
    ) -> DataFrame:
        return union_by_name(
            [timely_df.withColumn("timely", lit(True)), untimely_df]
        ).fillna({"timely": False})

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        late_df = materialize(recent_versions.unjudged(batch_df))
        candidates_df = union_with_timely_flag(
            recent_versions.new(batch_df),
            exclude_stored_versions(store, _TIMELY, late_df.select(DELIVERY_COLUMNS)),
        )
        deduplicated_df = exclude_stored_versions(
            store, _UNTIMELY, materialize(get_first_deliveries(candidates_df))
        )
        return {
            _TIMELY: Append(
                deduplicated_df.filter("timely").select(DELIVERY_COLUMNS), layout
            ),
            _UNTIMELY: Append(
                deduplicated_df.filter("NOT timely").select(DELIVERY_COLUMNS), layout
            ),
            "late_polls": Append(late_df),
        }

    run_stream(
        gateway,
        "dedup_settled",
        delivery,
        _POLL_SOURCE_ORDER,
        recent_versions.follow,
        build_changes,
    )
    return union_with_timely_flag(store.read(_TIMELY), store.read(_UNTIMELY))


def stream_ingest_writes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
) -> DataFrame:
    """Resolve pushed batches as they arrive, keeping the records and the log up to date.

    Pushed batches must arrive complete and in order; the result is then independent of micro-batch
    boundaries. Each micro-batch looks up its documents in the log index and writes only the records
    that it changes. Returns the last edit applied to each document.
    """
    gateway = Gateway(spark, input_dir, store_dir, builds_index=True)
    _run_ingest_stream(gateway, delivery)
    return gateway.store.read("streamed_edits")


def stream_published_records(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    output_dir: str | None = None,
    table: str | None = None,
    part_rows: int = defaults.PART_ROWS,
) -> DataFrame:
    """Resolve pushed batches as they arrive and publish the resulting records to a catalog table.

    Runs the same stream as `stream_ingest_writes`, sharing its checkpoint, and updates the
    `publish_records` table after every micro-batch, reading and rewriting only affected partitions.
    Readers see each micro-batch atomically. On restart, the table first catches up with the store.

    Returns the table's records with their `part`.
    """
    gateway = Gateway(spark, input_dir, store_dir, builds_index=True)
    published_table = get_or_create_table(spark, table)
    output = Output(spark, output_dir)
    sync_table = partial(
        publish, gateway, "app_records", published_table, output, part_rows
    )
    sync_table()
    _run_ingest_stream(gateway, delivery, sync_table)
    return published_table.read().drop(WRITER_COLUMN)


def _run_ingest_stream(
    gateway: Gateway,
    delivery: Delivery,
    after_commit: Callable[[], object] = lambda: None,
) -> None:
    arrival_cols = ["batch_id", "pos", "received_at"]
    received_at = col("received_at")

    def build_changes(pushed_df: DataFrame) -> dict[str, Change]:
        validated_df = materialize(writes.validate_pushes(pushed_df, gateway.registry))
        edits_df = extract_screened_edits(validated_df)
        history_df = gateway.history_around(edits_df)
        heads_df = gateway.heads
        entries_df = materialize(
            writes.resolve_edits(
                edits_df, history_df, heads_df, arrival_cols, by_batch=True
            )
        )
        payloads_df = edits_df.select(
            *DOCUMENT_KEY, *arrival_cols, "rev", "deleted", "body"
        )
        last_applied_df = materialize(
            writes.get_last_applied_edits(entries_df, payloads_df, arrival_cols)
        )
        last_edits_df = last_applied_df.select(
            *DOCUMENT_KEY, "pos", "rev", "deleted", "body"
        )
        return {
            "app_records": Upsert(
                writes.build_record_changes(last_applied_df, received_at), DOCUMENT_KEY
            ),
            "revstore": Append(to_log_entries(entries_df, last_update=received_at)),
            "streamed_edits": Upsert(last_edits_df, DOCUMENT_KEY),
            "rejected_pushes": rejected_pushes(validated_df),
        }

    source_order = {"pushed_docs": "batch_id"}
    transform = writes.replicated
    run_stream(
        gateway,
        "ingest",
        delivery,
        source_order,
        transform,
        build_changes,
        after_commit=after_commit,
    )
