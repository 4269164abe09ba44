"""Resolve a backlog of polls and pushes as if they were processed sequentially in event-time order.

Events are ordered by `EVENT_KEY`: time, then source (poll, push or request), then id. Documents in
the same pushed batch share an event key and differ in `item`.

An event's outcome depends only on other events for the same document. Events are therefore shuffled
by document once, bodies included, and every decision is a window over those same partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tidelog.functions import json_values
from tidelog.functions.expressions import is_true, coalesce_zero
from tidelog.operators import capture, writes
from tidelog.operators.joins import lookup_join, materialize_keys, sift, union_by_name
from tidelog.operators.log import assign_seq
from tidelog.operators.ordering import (
    next_row,
    over_groups,
    previous_row,
    running_max,
    running_sum,
    build_group_size_filters,
)
from tidelog.operators.requests import explode_pushed_documents, with_arguments
from tidelog.operators.tenants import Registry, mark_registered
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.scratch import materialize

EVENT_KEY = ["event_time", "source", "event_id"]
ITEM_KEY = [*EVENT_KEY, "item"]

_ENTRY_COLUMNS = [
    *ITEM_KEY,
    *REVISION_KEY,
    "last_update",
    "deleted",
    "outcome",
    "applied",
]


def to_poll_events(polls: DataFrame) -> DataFrame:
    """Add the `ITEM_KEY` columns to polled rows."""
    return _to_events(polls, "poll", "polled_at", "arrival_no", lit(0))


def to_push_events(pushed_docs: DataFrame) -> DataFrame:
    """Add the `ITEM_KEY` columns to pushed documents."""
    return _to_events(pushed_docs, "push", "received_at", "batch_id", col("pos"))


def to_request_events(requests: DataFrame) -> DataFrame:
    """Add the `ITEM_KEY` columns to requests."""
    return _to_events(requests, "request", "received_at", "request_id", lit(0))


def _to_events(
    rows: DataFrame, source: str, time_col: str, id_col: str, item: Column
) -> DataFrame:
    return rows.withColumns(
        {
            "event_time": col(time_col),
            "source": lit(source),
            "event_id": col(id_col),
            "item": item.cast("long"),
        }
    )


def validate_writes(
    pushed_docs: DataFrame, replies: DataFrame, requests: DataFrame, registry: Registry
) -> DataFrame:
    """Validate documents from pushes and servable `_bulk_docs` requests; add `route` and `reason`.

    `reason` is the rejection reason, or null if the document can be stored. Requests have no
    recorded reply and are treated as saved.
    """
    document_columns = [*ITEM_KEY, *REVISION_KEY, "new_edits", "deleted", "body"]
    bulk_docs = explode_pushed_documents(with_arguments(requests, "_bulk_docs"))
    documents = union_by_name(
        [
            writes.with_save_errors(pushed_docs, replies).select(
                *document_columns, "error"
            ),
            bulk_docs.withColumn("item", col("doc_index") + 1).select(document_columns),
        ]
    )
    reason = (
        when(~col("registered"), "unknown_tenant")
        .when(col("route") == "unauthorized", "unauthorized")
        .when(col("route") == "local", None)
        .when(~writes.is_valid_document(), "invalid")
        .otherwise(col("error"))
    )
    routed = writes.route_writes(mark_registered(documents, registry))
    return routed.select(*document_columns, "route", reason.alias("reason"))


def resolve_events(
    polls: DataFrame, edits: DataFrame, log: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each valid poll and edit with its `outcome` and its `logged` and `applied` flags.

    A poll is a change if its update time differs from that of the then-current revision, whether
    captured or pushed, so polling a write-back is not a change. `states` is the log's
    `get_document_states` output. Applied events also carry `was_deleted` (the document's previous
    deleted flag, null if it had no revision) and `is_latest` (true for its last applied event).
    """
    document_keys = union_by_name(
        [polls.select(DOCUMENT_KEY), edits.select(DOCUMENT_KEY)]
    )
    events = union_by_name(
        [
            polls.select(
                *DOCUMENT_KEY, *ITEM_KEY, "last_update", col("record").alias("body")
            ),
            edits.select(*REVISION_KEY, *ITEM_KEY, "generation", "deleted", "body"),
            materialize(sift(log.select(REVISION_KEY).dropna(), edits, REVISION_KEY)),
        ]
    )
    states = sift(states.drop("current_rev"), document_keys, DOCUMENT_KEY)

    def build_timeline(group_filter: Column) -> DataFrame:
        group_events = events.filter(group_filter)
        flagged = _flag_candidate_events(
            group_events.join(states.filter(group_filter), DOCUMENT_KEY, "left"),
            group_events,
        )
        return _replay_timeline(
            _with_event_context(flagged, group_events), group_events
        )

    tasks = [
        partial(build_timeline, group_filter)
        for group_filter in build_group_size_filters(events, DOCUMENT_KEY)
    ]
    timeline = union_by_name(run_in_parallel(log.sparkSession, *tasks))
    outcome = (
        when(col("is_change"), "captured")
        .when(col("is_seen"), "unchanged")
        .when(col("source") == "poll", "superseded")
        .when(col("is_new"), writes.edit_outcome("passed"))
        .otherwise("replay")
    )
    classified = timeline.withColumns(
        {
            "outcome": outcome,
            "logged": col("is_change") | col("is_new"),
            "last_update": coalesce("last_update", "event_time"),
        }
    )
    captured = capture.with_new_rev(classified.filter("is_change"), col("current") + 1)
    resolved = union_by_name([captured, classified.filter("NOT is_change")])
    return resolved.select(
        *_ENTRY_COLUMNS, "logged", "was_deleted", "is_latest", "body"
    )


def build_sequenced_entries(resolved: DataFrame, heads: DataFrame) -> DataFrame:
    """Build sequenced log entries from `resolve_events` output, keeping `ITEM_KEY` and `outcome`."""
    return assign_seq(resolved.filter("logged").select(_ENTRY_COLUMNS), ITEM_KEY, heads)


def _flag_candidate_events(events: DataFrame, sample_source: DataFrame) -> DataFrame:
    """Flag the events that can change their document. The rest are retained only for receipts.

    `is_seen` marks a document's last row in each poll. `is_new` marks the edit that first introduces
    a rev, and `leads` the document's highest new rev in a batch. Already logged revs appear in
    `events` with a null event key, so they sort before any edit that duplicates them.
    """
    by_rev = over_groups(
        events,
        DOCUMENT_KEY,
        ["rev", *ITEM_KEY, "deleted"],
        sample_source,
        before=previous_row("rev"),
        after=next_row("source", "event_time"),
    )
    is_poll = col("source") == "poll"
    flagged = by_rev.filter("source IS NOT NULL").select(
        *events.columns,
        (is_poll & ~struct("source", "event_time").eqNullSafe(col("after"))).alias(
            "is_seen"
        ),
        (~is_poll & ~col("rev").eqNullSafe(col("before.rev"))).alias("is_new"),
    )
    order_by = ["is_new", *EVENT_KEY, "generation", "rev", "item"]
    by_batch = over_groups(
        flagged, DOCUMENT_KEY, order_by, sample_source, after=next_row(*EVENT_KEY)
    )
    is_batch_winner = col("is_new") & ~struct(*EVENT_KEY).eqNullSafe(col("after"))
    body = when(is_batch_winner | col("is_seen"), col("body"))
    return by_batch.withColumns({"leads": is_batch_winner, "body": body}).drop("after")


def _with_event_context(events: DataFrame, sample_source: DataFrame) -> DataFrame:
    """Add the poll and push columns that do not depend on event outcomes.

    `offer` is a push's generation, or null if the log is already past it. For polls, `moved` means
    the update time differs from the previous poll's, `rival` is the highest offer since that poll,
    and `differs` means the update time differs from that push's event time.
    """
    is_poll = col("is_seen")
    update_time = col("last_update")
    pushed_generation = when(
        col("leads") & writes.meets_stored_generation(), col("generation")
    )
    with_last_poll = over_groups(
        events.withColumn("offer", pushed_generation),
        DOCUMENT_KEY,
        ITEM_KEY,
        sample_source,
        polls=running_sum(is_poll.cast("int")),
        last_poll=running_max(
            when(is_poll, struct(*EVENT_KEY, update_time)), inclusive=False
        ),
    )
    push_sort_key = when(isnotnull("offer"), struct("polls", "offer", "event_time"))
    with_top_push = over_groups(
        with_last_poll,
        DOCUMENT_KEY,
        ITEM_KEY,
        sample_source,
        best=running_max(push_sort_key),
    )
    has_competing_push = is_poll & (col("best.polls") == col("polls") - 1)
    previous_update = coalesce("last_poll.last_update", "logged_update")
    return with_top_push.select(
        *events.columns,
        "offer",
        (is_poll & ~update_time.eqNullSafe(previous_update)).alias("moved"),
        when(has_competing_push, col("best.offer")).alias("rival"),
        when(has_competing_push, update_time != col("best.event_time")).alias(
            "differs"
        ),
    )


def _replay_timeline(events: DataFrame, sample_source: DataFrame) -> DataFrame:
    """Compute the generation before each event (`current`) and the event's result.

    Adds `is_change` for polls, `passed` for batch winners, and the `_flag_applied_events` columns.

    A `moved` poll increments the generation. A push raises it to `offer`, and a poll with `differs`
    raises it to `rival` + 1. The generation minus the cumulative increments is therefore a running
    maximum, so there is no need to iterate over the events.

    A `moved` poll whose update time matches the competing push increments only if that push was
    stale, which requires a timestamp coincidence. The first pass assumes no increment, and documents
    where that assumption was wrong are recomputed until the result converges.
    """
    increment = col("adds").cast("int")
    total_increments = col("added")
    pushed_generation = col("offer")
    base_generation = (
        coalesce(pushed_generation, col("rival") + col("differs").cast("int"))
        - total_increments
    )
    current_generation = (
        greatest(coalesce_zero("current_generation"), "lifted")
        + total_increments
        - increment
    )
    is_change = is_true(expr("IF(rival >= current, differs, moved)"))
    matches_push_time = is_true(~col("differs"))
    is_accepted = when(col("leads"), is_true(pushed_generation >= col("current")))
    needs_recompute = matches_push_time & (col("is_change") != col("adds"))

    pending = events.withColumn("adds", col("moved") & ~matches_push_time)
    converged = []
    while True:
        with_increments = over_groups(
            pending, DOCUMENT_KEY, ITEM_KEY, sample_source, added=running_sum(increment)
        )
        max_base = running_max(base_generation, inclusive=False)
        with_base = over_groups(
            with_increments, DOCUMENT_KEY, ITEM_KEY, sample_source, lifted=max_base
        )
        with_generation = with_base.withColumn("current", current_generation).drop(
            "added", "lifted"
        )
        classified = with_generation.withColumns(
            {"is_change": is_change, "passed": is_accepted}
        )
        timeline = materialize(_flag_applied_events(classified, sample_source))
        if timeline.filter(needs_recompute).isEmpty():
            return union_by_name([*converged, timeline])
        unresolved_keys = materialize_keys(
            timeline.filter(needs_recompute).select(DOCUMENT_KEY).distinct()
        )
        converged.append(
            lookup_join(timeline, unresolved_keys, DOCUMENT_KEY, "left_anti")
        )
        sample_source = lookup_join(
            timeline, unresolved_keys, DOCUMENT_KEY, "left_semi"
        )
        corrected_increment = when(matches_push_time, col("is_change")).otherwise(
            col("adds")
        )
        pending = sample_source.select(
            *events.columns, corrected_increment.alias("adds")
        )


def _flag_applied_events(events: DataFrame, sample_source: DataFrame) -> DataFrame:
    """Add `applied`, plus `was_deleted` and `is_latest`, which are valid only for applied events."""
    with_neighbors = over_groups(
        events.withColumn("applied", col("is_change") | is_true("passed")),
        DOCUMENT_KEY,
        ["applied", *ITEM_KEY],
        sample_source,
        before=previous_row("applied", "deleted"),
        after=next_row("applied"),
    )
    was_deleted = when(col("before.applied"), is_true("before.deleted"))
    return with_neighbors.withColumns(
        {
            "deleted": is_true("deleted"),
            "was_deleted": was_deleted.otherwise(col("current_deleted")),
            "is_latest": isnull("after"),
        }
    ).drop("before", "after")


def get_record_versions(resolved: DataFrame) -> DataFrame:
    """Return the applied events from `resolve_events`, each with its record `body`."""
    members = json_values.without_members(
        json_values.parse_object("body"), "id", "last_update"
    )
    body = when(col("source") == "poll", json_values.to_json_text(members)).otherwise(
        col("body")
    )
    return resolved.filter("applied").withColumn("body", body)


def build_poll_receipts(
    polls: DataFrame, resolved: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each accepted or rejected poll event's `outcome` and any assigned `rev` and `seq`."""
    return union_by_name(
        [
            _build_accepted_receipts(resolved, entries).filter("source = 'poll'"),
            _build_rejected_receipts(polls),
        ]
    )


def build_write_receipts(
    documents: DataFrame, resolved: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each rejected or replicated document's `outcome`, and its `seq` if it was logged."""
    accepted = _build_accepted_receipts(resolved, entries).filter("source != 'poll'")
    rejected = _build_rejected_receipts(documents, "rev", "route")
    return union_by_name([accepted.withColumn("route", lit("replicated")), rejected])


def _build_accepted_receipts(resolved: DataFrame, entries: DataFrame) -> DataFrame:
    receipt_columns = [*ITEM_KEY, *REVISION_KEY, "outcome"]
    return union_by_name(
        [
            entries.select(*receipt_columns, "seq"),
            resolved.filter("NOT logged").select(receipt_columns),
        ]
    )


def _build_rejected_receipts(validated: DataFrame, *extra_columns: str) -> DataFrame:
    outcome = col("reason").alias("outcome")
    return validated.filter("reason IS NOT NULL").select(
        *ITEM_KEY, *DOCUMENT_KEY, *extra_columns, outcome
    )
