"""Build point-in-time responses for a backlog of read requests.

The log is append-only, so a feed position identifies the state at any point in time. Each request
is first assigned its tenant's feed `head` as of the request, and its response uses only entries up
to that head. Response rows have the request's `EVENT_KEY` and a 1-based `item` number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tidelog.functions import ids
from tidelog.functions.expressions import is_true, coalesce_zero
from tidelog.operators import requests as request_log
from tidelog.operators.backlog_writes import ITEM_KEY, EVENT_KEY
from tidelog.operators.feed import (
    range_join_entries,
    prefilter_entries,
    compute_page_ranges,
)
from tidelog.operators.joins import lookup_join, sift, union_by_name
from tidelog.operators.local_docs import latest_versions, version_key
from tidelog.operators.log import with_positions
from tidelog.operators.ordering import asof_join, over_groups, running_max, running_sum
from tidelog.schemas import DOCUMENT_KEY, POSITION_KEY, REVISION_KEY, TENANT_KEY
from tidelog.sources.scratch import materialize

_REQUEST_COLUMNS = [*EVENT_KEY, *TENANT_KEY, "route", "head"]


def with_head_at_request(
    requests: DataFrame, entries: DataFrame, heads: DataFrame
) -> DataFrame:
    """Add the feed `head` as of each request, including the backlog entries that precede it."""
    head_updates = entries.select(*TENANT_KEY, *ITEM_KEY, col("seq").alias("head"))
    joined = asof_join(
        requests,
        union_by_name([head_updates, heads]),
        TENANT_KEY,
        ITEM_KEY,
        written=True,
    )
    return joined.withColumn("head", coalesce_zero("head"))


def _parse_route_requests(requests: DataFrame, route: str) -> DataFrame:
    return request_log.with_arguments(requests, route).select(
        *_REQUEST_COLUMNS, "arguments"
    )


def _select_response_columns(
    rows: DataFrame, item: Column, outcome: Column, *columns: Column | str
) -> DataFrame:
    return rows.select(
        *_REQUEST_COLUMNS, item.alias("item"), outcome.alias("outcome"), *columns
    )


def build_changes_responses(
    requests: DataFrame, log: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each `_changes` request's page of feed entries, marked 'changed' or 'deleted'."""
    columns = [*POSITION_KEY, "id", "rev", "deleted"]
    feed = union_by_name([with_positions(log).select(columns), entries.select(columns)])
    ranges = compute_page_ranges(
        request_log.feed_reads(_parse_route_requests(requests, "_changes"))
    )
    pages = range_join_entries(ranges, prefilter_entries(ranges, feed))
    outcome = when(col("deleted"), "deleted").otherwise("changed")
    return _select_response_columns(
        pages, col("seq") - col("since"), outcome, "id", "rev", "seq"
    )


def build_revs_diff_responses(
    requests: DataFrame, log: DataFrame, entries: DataFrame
) -> DataFrame:
    """Mark each rev in a `_revs_diff` request as 'known' or 'missing' at request time."""
    offers = materialize(
        request_log.offered_revs(_parse_route_requests(requests, "_revs_diff"))
    )
    existing_revs = log.select(*REVISION_KEY, lit(0).alias("seq"))
    logged_revs = sift(
        union_by_name([existing_revs, entries.select(*REVISION_KEY, "seq")]),
        offers,
        REVISION_KEY,
    )
    first_logged = logged_revs.groupBy(REVISION_KEY).agg(
        F.min("seq").alias("known_from")
    )
    outcome = when(col("known_from") <= col("head"), "known").otherwise("missing")
    joined = lookup_join(offers, first_logged, REVISION_KEY)
    return _select_response_columns(joined, col("item_index") + 1, outcome, "id", "rev")


def build_document_responses(
    requests: DataFrame, states: DataFrame, records: DataFrame, versions: DataFrame
) -> DataFrame:
    """Resolve each replicated id in `_all_docs` and `_bulk_get` requests to 'found' or 'not_found'.

    `versions` holds the backlog's applied events and their bodies. Requests before a document's
    first such event are served from `records`, with the current rev from the log's `states`.
    """
    all_docs_items = request_log.listed_ids(
        _parse_route_requests(requests, "_all_docs")
    )
    bulk_get_items = request_log.requested_pairs(
        _parse_route_requests(requests, "_bulk_get")
    )
    items = materialize(
        union_by_name(
            [all_docs_items.filter(ids.local_id("id").isNull()), bulk_get_items]
        )
    )
    live_rev = when(~col("deleted"), col("rev")).alias("rev")
    sources = [
        states.select(*DOCUMENT_KEY, "current_rev"),
        records.select(*DOCUMENT_KEY, struct("body").alias("record")),
        versions.select(
            *DOCUMENT_KEY,
            *EVENT_KEY,
            struct(*EVENT_KEY, live_rev, "body").alias("version")
        ),
    ]
    timeline = over_groups(
        union_by_name(
            [items, *[sift(source, items, DOCUMENT_KEY) for source in sources]]
        ),
        DOCUMENT_KEY,
        [*EVENT_KEY, "item_index"],
        drawn_from=union_by_name(
            [items.select(DOCUMENT_KEY), versions.select(DOCUMENT_KEY)]
        ),
        first_rev=running_max("current_rev"),
        first_record=running_max("record"),
        latest=running_max("version"),
    )
    resolved_items = timeline.filter("item_index IS NOT NULL").selectExpr(
        "*",
        "IF(latest IS NULL, IF(first_record IS NULL, NULL, first_rev), latest.rev) AS held_rev",
        "IF(latest IS NULL, first_record.body, latest.body) AS body",
    )
    rev = coalesce("rev", "held_rev")
    is_found = is_true(rev == col("held_rev"))
    return _select_response_columns(
        resolved_items,
        col("item_index") + 1,
        when(is_found, "found").otherwise("not_found"),
        "id",
        rev.alias("rev"),
        when(is_found, col("body")).alias("body"),
    )


def build_local_responses(
    requests: DataFrame, local_docs: DataFrame, local_writes: DataFrame
) -> DataFrame:
    """Resolve each local id in `_local` and `_all_docs` requests to 'found' or 'not_found'.

    `local_writes` holds the local documents the backlog wrote, with their new revs and event keys.
    """
    local_items = _parse_route_requests(requests, "_local").select(
        *_REQUEST_COLUMNS,
        lit(0).alias("item_index"),
        ids.to_local_id("arguments").alias("id")
    )
    all_docs_items = request_log.listed_ids(
        _parse_route_requests(requests, "_all_docs")
    )
    initial_versions = latest_versions(local_docs).withColumn(
        "id", ids.to_local_id("id")
    )
    versions = union_by_name(
        [initial_versions, local_writes.withColumnRenamed("body", "doc")]
    )
    resolved_items = asof_join(
        union_by_name(
            [local_items, all_docs_items.filter(ids.local_id("id").isNotNull())]
        ),
        versions.select(*DOCUMENT_KEY, *EVENT_KEY, version_key().alias("version")),
        DOCUMENT_KEY,
        EVENT_KEY,
    )
    outcome = when(isnull("version"), "not_found").otherwise("found")
    body = col("version.doc").alias("body")
    return _select_response_columns(
        resolved_items, col("item_index") + 1, outcome, "id", "version.rev", body
    )


def build_info_responses(
    requests: DataFrame, states: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return a JSON 'summary' of the database's head and document counts for each `info` request.

    Counts are initialized from the log's `states` and updated by the backlog's `versions`.
    """
    info_requests = requests.filter("route = 'info'").select(_REQUEST_COLUMNS)
    initial_counts = states.groupBy(TENANT_KEY).agg(
        count_if(~col("current_deleted")).alias("live"),
        count_if("current_deleted").alias("gone"),
    )
    running_counts = {
        "doc_count": running_sum("live"),
        "doc_del_count": running_sum("gone"),
    }
    timeline = materialize(
        union_by_name(
            [info_requests, initial_counts, _compute_doc_count_deltas(versions)]
        )
    )
    with_counts = over_groups(timeline, TENANT_KEY, EVENT_KEY, **running_counts).filter(
        "route IS NOT NULL"
    )
    summary = struct(col("head").alias("update_seq"), *running_counts)
    return _select_response_columns(
        with_counts, lit(1), lit("summary"), to_json(summary).alias("body")
    )


def _compute_doc_count_deltas(versions: DataFrame) -> DataFrame:
    """Return per-tenant `live` and `gone` (deleted) count deltas for events that change either."""

    def count_delta(deleted: bool) -> Column:
        is_in_state = col("deleted") == deleted
        was_in_state = col("was_deleted") == deleted
        return count_if(is_in_state) - count_if(was_in_state)

    transitions_by_event = versions.filter("NOT deleted <=> was_deleted").groupBy(
        *TENANT_KEY, *EVENT_KEY
    )
    return transitions_by_event.agg(
        count_delta(deleted=False).alias("live"),
        count_delta(deleted=True).alias("gone"),
    )
