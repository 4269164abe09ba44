"""Batch processing of the events that arrived while the gateway was down."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidelog.operators import backlog_reads, backlog_writes, capture, local_docs, writes
from tidelog.operators.backlog_writes import ITEM_KEY
from tidelog.operators.checkpoints import filter_new_checkpoints
from tidelog.operators.joins import sift, union_by_name
from tidelog.operators.log import get_document_states, to_log_entries
from tidelog.operators.requests import validate_requests
from tidelog.operators.tenants import find_unregistered_tenants
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import Gateway
from tidelog.sources.scratch import compressed_with, materialize
from tidelog.sources.store import Append, Change, Upsert

_RESPONSE_COLUMNS = [
    *ITEM_KEY,
    *TENANT_KEY,
    "route",
    "id",
    "rev",
    "outcome",
    "seq",
    "body",
]


class _PendingEvents(NamedTuple):
    """Unprocessed events with their validation results.

    `documents` come from pushes and from `_bulk_docs` requests.
    """

    polls: DataFrame
    requests: DataFrame
    documents: DataFrame
    tenants: DataFrame


class _ResolvedEvents(NamedTuple):
    """The results of resolving pending events.

    Attributes:
        states: Document states before the events.
        outcomes: Outcomes of the polls and edits.
        entries: Log entries produced by the polls and edits.
        versions: Record versions produced by the polls and edits.
        local: Local writes with their new revisions.
        served: Valid requests with the feed head as of each request.
    """

    states: DataFrame
    outcomes: DataFrame
    entries: DataFrame
    versions: DataFrame
    local: DataFrame
    served: DataFrame


def process_gateway_backlog(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process all pending polls, pushes and requests, each against the state as of that event.

    Returns one row per polled row, pushed document and request. A request's row has `item` 0 and
    the feed head as `seq`, and is followed by one row per response line. `outcome` holds each
    row's result. Responses are committed atomically with the log, records, local documents and
    checkpoints. Events that already have a stored response are skipped.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    # Bodies and feed pages are repetitive, so Zstandard compresses them much better than Snappy.
    with compressed_with("zstd"):
        events = _read_pending_events(gateway)
        resolved = _resolve_events(gateway, events)
        responses = _build_responses(gateway, events, resolved)
        gateway.commit(
            _build_state_changes(gateway, resolved)
            | {"backlog_answers": Append(responses)}
        )
    return gateway.store.read("backlog_answers")


def _read_pending_events(gateway: Gateway) -> _PendingEvents:
    def filter_unprocessed(events: DataFrame) -> DataFrame:
        responses = gateway.store.read_or_empty("backlog_answers", like=events)
        processed_keys = responses.filter("item = 0 OR source = 'push'").select(
            ITEM_KEY
        )
        return events.join(processed_keys, ITEM_KEY, "left_anti")

    inputs = (gateway.table("polled_rows"), gateway.pushes, gateway.requests)
    tenants = materialize(
        union_by_name(df.select(TENANT_KEY) for df in inputs).distinct()
    )
    registry = find_unregistered_tenants(tenants, gateway.registry)
    replies = gateway.table("save_replies")
    parsed_polls = capture.parse_polls(
        filter_unprocessed(backlog_writes.to_poll_events(gateway.polls))
    )
    request_events = backlog_writes.to_request_events(
        validate_requests(gateway.requests, registry)
    )
    polls, requests = run_in_parallel(
        gateway.spark,
        lambda: materialize(capture.validate_polls(parsed_polls, registry)),
        lambda: materialize(filter_unprocessed(request_events)),
    )
    pushes = filter_unprocessed(backlog_writes.to_push_events(gateway.pushes))
    valid_requests = requests.filter("verdict = 'ok'")
    documents = backlog_writes.validate_writes(
        pushes, replies, valid_requests, registry
    )
    return _PendingEvents(polls, requests, materialize(documents), tenants)


def _resolve_events(gateway: Gateway, events: _PendingEvents) -> _ResolvedEvents:
    polls, documents = (
        df.filter("reason IS NULL") for df in (events.polls, events.documents)
    )
    valid_requests = events.requests.filter("verdict = 'ok'")
    edits = writes.extract_edits(documents)
    # New revisions derive from the log's original order, whether or not it has since been sequenced.
    original_columns = gateway.history.columns
    gateway.stage_log()
    history = gateway.history.select(original_columns)
    heads = gateway.heads
    states = materialize(get_document_states(sift(history, events.tenants, TENANT_KEY)))
    outcomes = backlog_writes.resolve_events(polls, edits, history, states)
    entries = materialize(backlog_writes.build_sequenced_entries(outcomes, heads))
    versions = backlog_writes.get_record_versions(outcomes)
    requests = materialize(
        backlog_reads.with_head_at_request(
            valid_requests.drop("replica"), entries, heads
        )
    )
    local_writes = local_docs.version_local_writes(
        documents.filter("route = 'local'"), identity=ITEM_KEY
    )
    return _ResolvedEvents(states, outcomes, entries, versions, local_writes, requests)


def _build_responses(
    gateway: Gateway, events: _PendingEvents, resolved: _ResolvedEvents
) -> DataFrame:
    states, outcomes, entries, versions, local_writes, requests = resolved
    receipts = [
        backlog_writes.build_poll_receipts(events.polls, outcomes, entries),
        backlog_writes.build_write_receipts(events.documents, outcomes, entries),
        local_writes.drop("body").withColumn(
            "outcome", expr("IF(ok, 'stored', 'invalid')")
        ),
        requests.withColumnsRenamed({"verdict": "outcome", "head": "seq"}),
        events.requests.filter("verdict != 'ok'").withColumnRenamed(
            "verdict", "outcome"
        ),
    ]
    response_lines = run_in_parallel(
        gateway.spark,
        lambda: backlog_reads.build_changes_responses(requests, gateway.log, entries),
        lambda: backlog_reads.build_revs_diff_responses(
            requests, gateway.history, entries
        ),
        lambda: backlog_reads.build_document_responses(
            requests, states, gateway.records, versions
        ),
        lambda: backlog_reads.build_local_responses(
            requests, gateway.local_docs, local_writes.filter("ok")
        ),
        lambda: backlog_reads.build_info_responses(requests, states, versions),
    )
    response_dfs = (
        df.select([c for c in _RESPONSE_COLUMNS if c in df.columns])
        for df in receipts + response_lines
    )
    return union_by_name(response_dfs).select(_RESPONSE_COLUMNS)


def _build_state_changes(
    gateway: Gateway, resolved: _ResolvedEvents
) -> dict[str, Change]:
    # Upsert polled bodies too, since the exported records may be older than the polls.
    latest = resolved.versions.filter("is_latest")
    feed_checkpoints = (
        resolved.served.filter("route = '_changes'")
        .groupBy(*TENANT_KEY, col("head").alias("seq"))
        .agg(F.min("event_time").alias("checkpoint_ts"))
    )
    return {
        "revstore": Append(to_log_entries(resolved.entries)),
        "app_records": Upsert(
            writes.build_record_changes(latest, col("last_update")), DOCUMENT_KEY
        ),
        "localdocs": Append(local_docs.stored_versions(resolved.local)),
        "feed_checkpoints": Append(
            filter_new_checkpoints(feed_checkpoints, gateway.checkpoints)
        ),
    }
