"""Change data capture: generate new revisions from application records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tidelog.functions import json_values, revisions
from tidelog.functions.expressions import bind, compute_once, is_true, coalesce_zero
from tidelog.functions.timestamps import parse_timestamp
from tidelog.operators.joins import lookup_join, union_by_name, get_top_row_per_group
from tidelog.operators.log import assign_seq, get_document_states
from tidelog.operators.ordering import (
    over_groups,
    previous_row,
    row_number,
    running_max,
)
from tidelog.operators.tenants import Registry, mark_registered
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY

# Columns that uniquely identify a valid polled row within a document.
POLL_COLUMNS = ["arrival_no", "polled_at", "last_update"]


def parse_polls(raw_polls: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse `id` and `last_update` from each polled JSON `record`, using null if unparseable.

    `is_object` indicates whether the record is a JSON object, and `kind` is the type of its update
    time: 'number', 'text' or 'none'. `formats` lists additional patterns for text timestamps.
    """
    return parse_polls_with_time_text(raw_polls, formats).drop("time_text")


def parse_polls_with_time_text(
    raw_polls: DataFrame, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse polls like `parse_polls`, also keeping the raw update time as `time_text`."""
    members = col("members")
    raw_time = col("time")
    time_type = col("time_type")
    parsed = compute_once(
        raw_polls, members=json_values.parse_object("record", exact_numbers=False)
    )
    extracted = compute_once(
        compute_once(
            parsed, time=json_values.exact_member("record", members, "last_update")
        ),
        id=json_values.as_string(members["id"]),
        time_type=json_values.json_type(raw_time),
        time_text=json_values.scalar_text(raw_time),
    )
    kind = when(time_type == "number", "number").when(time_type == "string", "text")
    update_time = parse_timestamp(time_type, col("time_text"), formats)
    return compute_once(extracted, last_update=update_time).select(
        *raw_polls.columns,
        "id",
        "last_update",
        members.isNotNull().alias("is_object"),
        kind.otherwise("none").alias("kind"),
        "time_text",
    )


def extract_document_keys(raw_polls: DataFrame) -> DataFrame:
    """Return the document key of each polled row with a string id, ignoring all other fields."""
    members = json_values.parse_object("record", exact_numbers=False)
    with_id = compute_once(raw_polls, id=bind(members["id"], json_values.as_string))
    return with_id.filter("id IS NOT NULL").select(DOCUMENT_KEY)


def filter_valid_polls(raw_polls: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse polled rows and keep those with a string `id` and a parseable `last_update`."""
    valid_polls = parse_polls(raw_polls, formats).filter(
        "id IS NOT NULL AND last_update IS NOT NULL"
    )
    return valid_polls.drop("is_object", "kind")


def poll_rejection_reason() -> Column:
    """Return the rejection reason for a parsed poll, or null if it is valid."""
    return (
        when(~col("is_object"), "not_an_object")
        .when(isnull("id"), "no_string_id")
        .when(isnull("last_update"), "unreadable_time")
    )


def validate_polls(polls: DataFrame, registry: Registry) -> DataFrame:
    """Add a rejection `reason` to parsed polls, null for valid rows from registered tenants."""
    reason = when(~col("registered"), "unknown_tenant").otherwise(
        poll_rejection_reason()
    )
    validated = mark_registered(polls, registry).select(
        *polls.columns, reason.alias("reason")
    )
    return validated.drop("is_object", "kind")


def dedup_source_rows(polls: DataFrame) -> DataFrame:
    """Deduplicate valid polls to the last-arriving row per document, with delivery statistics."""
    versions = get_top_row_per_group(
        polls.select(*DOCUMENT_KEY, "last_update", "arrival_no", "record"),
        [*DOCUMENT_KEY, "last_update"],
        "arrival_no",
        count("*").alias("copies"),
    )
    documents = get_top_row_per_group(
        versions,
        DOCUMENT_KEY,
        "arrival_no",
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
        F.max("last_update").alias("newest"),
    )
    out_of_order = (col("newest") > col("last_update")).alias("out_of_order")
    return documents.select(
        *DOCUMENT_KEY,
        "arrival_no",
        "last_update",
        "record",
        "deliveries",
        "versions",
        out_of_order,
    )


def filter_unprocessed_polls(
    latest_polls: DataFrame, processed_polls: DataFrame
) -> DataFrame:
    """Keep each document's latest poll unless it equals or precedes the last processed one.

    Precedence is checked on both arrival number and poll time, since an export may renumber rows.
    """
    last_processed = processed_polls.select(
        *DOCUMENT_KEY, struct(*POLL_COLUMNS).alias("handled")
    )
    is_duplicate = struct(*POLL_COLUMNS) == col("handled")
    is_stale = expr(
        "arrival_no < handled.arrival_no AND polled_at <= handled.polled_at"
    )
    return (
        latest_polls.join(last_processed, DOCUMENT_KEY, "left")
        .filter(~is_true(is_duplicate | is_stale))
        .drop("handled")
    )


def find_new_keys(polls: DataFrame, log: DataFrame) -> DataFrame:
    """Return the polled document keys that are absent from the log, with `first_polled_at`."""
    by_document = polls.filter("id IS NOT NULL").groupBy(DOCUMENT_KEY)
    first_seen = by_document.agg(F.min("polled_at").alias("first_polled_at"))
    return first_seen.join(
        get_document_states(log).select(DOCUMENT_KEY), DOCUMENT_KEY, "left_anti"
    )


def with_document_state(records: DataFrame, log: DataFrame) -> DataFrame:
    """Left join records (one per document) to `get_document_states`; unknown documents get nulls."""
    return records.join(get_document_states(log), DOCUMENT_KEY, "left")


def change_status(only_newer: bool = False) -> Column:
    """Classify rows from `with_document_state` as 'new', 'changed' or 'unchanged'.

    Any different update time is a change, even an earlier one, since restored records must also
    be replicated. `only_newer` requires a later time, for sources that deliver out of order.
    """
    source_update = col("last_update")
    logged_update = col("logged_update")
    is_changed = ~source_update.eqNullSafe(logged_update)
    if only_newer:
        is_changed = is_changed & (
            logged_update.isNull() | is_true(source_update > logged_update)
        )
    is_new = isnull("current_generation")
    return when(is_new, "new").when(is_changed, "changed").otherwise("unchanged")


def with_new_rev(rows: DataFrame, generation: Column) -> DataFrame:
    """Add `generation` and a new `rev` for it to rows that include their document's state.

    The rev suffix incorporates the position of the document's last log row, so a change that
    recurs later still gets a unique rev.
    """
    rev = revisions.mint("generation", *DOCUMENT_KEY, "last_logged", "last_update")
    return rows.withColumn("generation", generation).withColumn("rev", rev)


def capture(
    records: DataFrame,
    log: DataFrame,
    heads: DataFrame,
    only_newer: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Create a sequenced revision for each new or changed record that has an update time.

    `records` must have one row per document. Feed positions are assigned oldest change first.
    """
    update_times = records.filter("last_update IS NOT NULL").select(
        *DOCUMENT_KEY, "last_update"
    )
    classified = with_document_state(update_times, log).withColumn(
        "status", change_status(only_newer)
    )
    changes = classified.filter("status != 'unchanged'")
    new_revs = with_new_rev(changes, coalesce_zero("current_generation") + 1).select(
        *DOCUMENT_KEY,
        "status",
        col("current_rev").alias("previous_rev"),
        "generation",
        "rev",
        "last_update",
    )
    sample_source = update_times if drawn_from is None else drawn_from
    return assign_seq(new_revs, ["last_update", "id"], heads, sample_source)


def detect_successive_changes(polls: DataFrame, states: DataFrame) -> DataFrame:
    """Return the valid rows that represent a change when a backlog is processed in poll order.

    A document's last row in each poll is compared with that of the previous poll or, for the first
    poll, with the document's state. The result includes the state columns.
    """
    deduplicated = get_top_row_per_group(
        polls.select(*DOCUMENT_KEY, "polled_at", "arrival_no", "last_update"),
        [*DOCUMENT_KEY, "polled_at"],
        "arrival_no",
    )
    previous = previous_row("last_update")
    with_previous = over_groups(
        deduplicated, DOCUMENT_KEY, ["polled_at"], drawn_from=polls, before=previous
    )
    previous_update = coalesce("before.last_update", "logged_update")
    with_state = lookup_join(with_previous, states, DOCUMENT_KEY)
    return with_state.filter(~previous_update.eqNullSafe(col("last_update"))).drop(
        "before"
    )


def generate_revisions(polls: DataFrame, log: DataFrame) -> DataFrame:
    """Create a revision for each `detect_successive_changes` row, with consecutive generations."""
    changes = detect_successive_changes(polls, get_document_states(log))
    numbered = over_groups(
        changes, DOCUMENT_KEY, ["polled_at"], drawn_from=polls, step=row_number()
    )
    new_revs = with_new_rev(numbered, coalesce_zero("current_generation") + col("step"))
    return new_revs.select(
        *DOCUMENT_KEY, "generation", "polled_at", "last_update", "rev"
    )


def capture_newer_versions(
    polls: DataFrame, log: DataFrame, heads: DataFrame
) -> DataFrame:
    """Create a sequenced revision for each valid row newer than its document's earlier arrivals.

    Generations and feed positions are independent of batch boundaries. Each document's state is
    sorted ahead of its polled rows, so comparison and numbering share a single shuffle.
    """
    state = struct("current_generation", "last_logged", "logged_update").alias("state")
    states = (
        get_document_states(log)
        .dropna(subset=DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, state)
    )
    polls_and_states = union_by_name([polls.withColumn("is_poll", lit(True)), states])
    order_by = ["arrival_no"]
    previous_max_update = running_max("last_update", inclusive=False)
    timeline = over_groups(
        polls_and_states,
        DOCUMENT_KEY,
        ["is_poll", *order_by],
        polls,
        newest=previous_max_update,
        logged=running_max("state"),
    )
    high_watermark = greatest("newest", "logged_update")
    with_state = timeline.filter("is_poll").select(*polls.columns, "newest", "logged.*")
    changes = with_state.filter(
        high_watermark.isNull() | (col("last_update") > high_watermark)
    )
    numbered = over_groups(
        changes, DOCUMENT_KEY, order_by, drawn_from=polls, step=row_number()
    )
    new_revs = with_new_rev(numbered, coalesce_zero("current_generation") + col("step"))
    entries = new_revs.select(
        *DOCUMENT_KEY, *order_by, "generation", "rev", "last_update"
    )
    return assign_seq(entries, order_by, heads, drawn_from=polls)


def build_tombstones(log: DataFrame, records: DataFrame, heads: DataFrame) -> DataFrame:
    """Create a sequenced tombstone revision for each live document missing from `records`."""
    live_docs = get_document_states(log).filter("NOT current_deleted")
    deleted_docs = live_docs.join(records, DOCUMENT_KEY, "left_anti")
    tombstones = with_new_rev(
        deleted_docs.withColumnRenamed("logged_update", "last_update"),
        coalesce_zero("current_generation") + 1,
    ).select(
        *DOCUMENT_KEY,
        col("current_rev").alias("previous_rev"),
        col("last_update").alias("last_seen"),
        "generation",
        "rev",
    )
    return assign_seq(tombstones, ["id"], heads, drawn_from=log)


def find_missed_changes(
    records: DataFrame, log: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return uncaptured records a scan from the tenant's watermark would miss, with a `cause`."""
    update_times = records.select(*DOCUMENT_KEY, "last_update")
    uncaptured = with_document_state(update_times, log).filter(
        change_status() != "unchanged"
    )
    missed = lookup_join(uncaptured, watermarks, TENANT_KEY).filter(
        "last_update IS NULL OR last_update <= mark"
    )
    cause = (
        when(isnull("last_update"), "no_time")
        .when(isnull("current_rev"), "never_logged")
        .when(col("last_update") < col("logged_update"), "went_back")
        .otherwise("late")
    )
    return missed.select(
        *DOCUMENT_KEY, "last_update", "current_rev", "mark", cause.alias("cause")
    )
