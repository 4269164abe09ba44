"""The change feed: a tenant's log, read by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
)

from tidelog.operators.joins import fan_out_join, lookup_join, sift, union_by_name
from tidelog.operators.log import order_column, with_head, with_positions
from tidelog.operators.ordering import (
    over_groups,
    running_max,
    running_min,
    running_sum,
)
from tidelog.schemas import DOCUMENT_KEY, REPLICA_KEY, TENANT_KEY
from tidelog.sources.scratch import materialize

# Range joins bin entries into blocks of 2^7 positions, with 2^13 blocks per segment.
_BLOCK_BITS = 7
_SEGMENT_BITS = 13
_BLOCK_KEY = [*TENANT_KEY, "block"]


def range_join_entries(ranges: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each range to its tenant's entries with `since` < `seq` <= `until`.

    Each range is exploded into the blocks it overlaps, which serve as join keys. The cost scales
    with the output size, and a large tenant is spread over one key per block. Long ranges are
    first split into segments so that separate tasks can explode them.
    """
    matched = fan_out_join(
        _explode_range_blocks(ranges), _with_block(entries), _BLOCK_KEY
    )
    return matched.filter("since < seq AND seq <= until").drop("stretch", "block")


def prefilter_entries(ranges: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a superset of the entries that `range_join_entries` matches, without shuffling them."""
    block_keys = materialize(
        _explode_range_blocks(ranges).select(_BLOCK_KEY).distinct()
    )
    return sift(_with_block(entries), block_keys, _BLOCK_KEY).drop("block")


def _with_block(entries: DataFrame) -> DataFrame:
    return entries.withColumn("block", shiftright("seq", _BLOCK_BITS))


def _explode_range_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `block` that it overlaps."""
    first = shiftright(col("since") + 1, _BLOCK_BITS)
    last = shiftright("until", _BLOCK_BITS)
    segments = sequence(
        shiftright(first, _SEGMENT_BITS), shiftright(last, _SEGMENT_BITS)
    )
    start = shiftleft("stretch", _SEGMENT_BITS)
    blocks = sequence(
        greatest(first, start), least(last, start + (1 << _SEGMENT_BITS) - 1)
    )
    return (
        ranges.filter("since < until")
        .withColumn("stretch", explode(segments))
        .repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("block", explode(blocks))
    )


def compute_page_ranges(reads: DataFrame) -> DataFrame:
    """Add `until`, the page's end position, to reads that have `since`, `page_limit` and `head`."""
    return reads.withColumn("until", least(col("since") + col("page_limit"), "head"))


def get_changes_page(reads: DataFrame, log: DataFrame, heads: DataFrame) -> DataFrame:
    """Join each read to the `seq`, `id`, `rev` and `deleted` of every entry on its page."""
    entries = with_positions(log).select(*TENANT_KEY, "seq", "id", "rev", "deleted")
    return range_join_entries(compute_page_ranges(with_head(reads, heads)), entries)


def response_entry() -> Column:
    """Format a log entry as a feed response struct."""
    return struct("seq", "id", array(struct("rev")).alias("changes"))


def pagination_columns() -> list[Column]:
    """Return `last_seq` (the head) and `next_since` (the resume position) for `compute_page_ranges` rows."""
    return [
        col("head").alias("last_seq"),
        greatest("since", "until").alias("next_since"),
    ]


def _collect_page_results() -> Column:
    """Aggregate a page's entries into an array in feed order."""
    return sort_array(collect_list(response_entry())).alias("results")


def with_page_results(ranges: DataFrame, log: DataFrame) -> DataFrame:
    """Add each page's entries, as `results`, to the output of `compute_page_ranges`.

    Each page is built once, however many reads request it. Only the reader's limit caps its size.
    """
    page_key = [*TENANT_KEY, "since", "until"]
    entries = with_positions(log).select(*TENANT_KEY, "seq", "id", "rev")
    pages = (
        range_join_entries(ranges.select(page_key).distinct(), entries)
        .groupBy(page_key)
        .agg(_collect_page_results())
    )
    return lookup_join(ranges, pages, page_key).withColumn(
        "results", coalesce("results", array())
    )


def paginate_feed(log: DataFrame, page_limit: int) -> DataFrame:
    """Split each tenant's full feed into consecutive pages, each with its `results` and counts."""
    if page_limit < 1:
        raise ValueError("a page needs room for at least one entry")
    order = order_column(log)
    current = log.filter("applied").groupBy(DOCUMENT_KEY).agg(F.max(order).alias(order))
    entries = with_positions(log).join(
        current.select(*TENANT_KEY, order, lit(True).alias("is_current")),
        [*TENANT_KEY, order],
        "left",
    )
    pages = entries.groupBy(
        *TENANT_KEY, expr(f"(seq - 1) div {page_limit:d}").alias("page_no")
    ).agg(
        F.max("seq").alias("next_since"),
        count("*").alias("entries"),
        count("is_current").alias("current_entries"),
        _collect_page_results(),
    )
    return pages.select(
        *TENANT_KEY,
        "page_no",
        (col("page_no") * page_limit).alias("since"),
        "next_since",
        "entries",
        size(array_distinct("results.id")).cast("long").alias("documents"),
        "current_entries",
        "results",
    )


def compute_replica_lag(
    cursors: DataFrame, log: DataFrame, heads: DataFrame
) -> DataFrame:
    """Compute the feed backlog after each replica's `cursor`.

    Cursors are interleaved with the entries and running totals are computed backwards from the head,
    so each entry is read once, not once per replica. A document is pending if its last entry is.
    """
    min_cursors = cursors.groupBy(TENANT_KEY).agg(F.min("cursor").alias("floor"))
    unread = lookup_join(with_positions(log), min_cursors, TENANT_KEY, "inner").filter(
        "seq > floor"
    )
    unread = materialize(
        unread.select(*DOCUMENT_KEY, (-col("seq")).alias("place"), "last_update")
    )
    last_entries = unread.groupBy(DOCUMENT_KEY).agg(F.min("place").alias("place"))
    events = union_by_name(
        [
            unread.select(*TENANT_KEY, "place", "last_update", lit(1).alias("entry")),
            last_entries.select(*TENANT_KEY, "place", lit(1).alias("document")),
            cursors.select(*REPLICA_KEY, "cursor", (-col("cursor") - 1).alias("place")),
        ]
    )
    running_totals = over_groups(
        events,
        TENANT_KEY,
        ["place", "replica"],
        drawn_from=union_by_name([unread, cursors]),
        pending_entries=running_sum("entry"),
        pending_documents=running_sum("document"),
        oldest_pending=running_min("last_update"),
    )
    return with_head(running_totals.filter("replica IS NOT NULL"), heads).select(
        *REPLICA_KEY,
        col("cursor").alias("pull_cursor"),
        "head",
        "pending_entries",
        "pending_documents",
        "oldest_pending",
        (col("cursor") > col("head")).alias("beyond_head"),
    )


def find_skipped_ranges(reads: DataFrame, heads: DataFrame) -> DataFrame:
    """Find reads that start past everything sent to their replica, with the gap's `from_seq` and `to_seq`."""
    replica_reads = reads.filter("replica IS NOT NULL")
    ordered = over_groups(
        compute_page_ranges(with_head(replica_reads, heads)),
        REPLICA_KEY,
        ["received_at", "request_id"],
        drawn_from=replica_reads,
        reached=running_max("until", inclusive=False),
    )
    gaps = ordered.select(
        "request_id",
        *REPLICA_KEY,
        (col("reached") + 1).alias("from_seq"),
        least("since", "head").alias("to_seq"),
    )
    return gaps.filter("from_seq <= to_seq")


def count_current_skipped(gaps: DataFrame, log: DataFrame) -> DataFrame:
    """Add `current_skipped`, the number of current revisions in each gap from `find_skipped_ranges`.

    It is the difference between two running counts, so long or overlapping gaps add no extra cost.
    """
    applied = with_positions(log).filter("applied")
    current = applied.groupBy(DOCUMENT_KEY).agg(F.max("seq").alias("seq"))
    boundaries = stack(lit(2), col("from_seq") - 1, lit(-1), "to_seq", lit(1))
    events = union_by_name(
        [
            current.select(*TENANT_KEY, "seq", lit(1).alias("current")),
            gaps.select("*", boundaries.alias("seq", "sign")),
        ]
    )
    running_counts = over_groups(
        materialize(events),
        TENANT_KEY,
        ["seq", "request_id"],
        so_far=running_sum("current"),
    )
    return (
        running_counts.filter("sign IS NOT NULL")
        .groupBy(gaps.columns)
        .agg(F.sum(col("sign") * col("so_far")).alias("current_skipped"))
    )
