"""Jobs that serve the change feed and maintain its checkpoints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnotnull, lit, when

from tidelog import defaults
from tidelog.functions import revisions
from tidelog.functions.expressions import coalesce_zero
from tidelog.operators import checkpoints, feed
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.operators.log import count_documents, with_head, with_positions
from tidelog.operators.requests import REQUEST_KEY, feed_reads, well_formed
from tidelog.operators.tenants import sum_counts_per_tenant
from tidelog.plans.capture import capture_from_watermarks
from tidelog.plans.requests import open_resumable_output, serve_route
from tidelog.schemas import POSITION_KEY, REVISION_KEY, TENANT_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append


def changes_page(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve all `_changes` requests, returning one row per log entry on each requested page.

    Superseded and unapplied revisions are included, so consecutive pages cover a feed without
    gaps. The rows are written to `pages`.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        entries = feed.get_changes_page(
            feed_reads(requests), gateway.log, gateway.heads
        )
        return output.table(
            "pages", entries.select("request_id", "seq", *REVISION_KEY, "deleted")
        )

    return serve_route(gateway, output, "_changes", handle_requests)


def nest_changes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one nested response per `_changes` request, with the feed head and resume position."""
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        ranges = materialize(
            feed.compute_page_ranges(with_head(feed_reads(requests), gateway.heads))
        )
        log = materialize(with_positions(gateway.log).select(*REVISION_KEY, "seq"))
        _write_responses(output, ranges, feed.range_join_entries(ranges, log))
        return feed.with_page_results(ranges, log).select(
            *REQUEST_KEY, "results", *feed.pagination_columns()
        )

    return serve_route(gateway, output, "_changes", handle_requests)


def capture_and_serve_feed(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Serve `_changes` requests from an up-to-date log: capture, then paginate and checkpoint.

    Each request's position maps to a watermark (`mark`). A tenant's records are scanned from the
    earliest watermark among its requests, or in full if any is null. `clock` must be taken before
    the scan.

    Writes one JSON response per request. Returns each page's entries, with `minted` true for those
    logged by this run. An empty page is returned as one row with `seq` 0.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = open_resumable_output(gateway, output_dir, "_changes")

    def handle_requests(requests: DataFrame) -> DataFrame:
        reads = materialize(
            checkpoints.checkpoint_asof(feed_reads(requests), gateway.checkpoints)
        )
        min_watermark = when(bool_and(isnotnull("mark")), F.min("mark"))
        watermarks = reads.groupBy(TENANT_KEY).agg(min_watermark.alias("mark"))
        captured = capture_from_watermarks(gateway, reads, watermarks, clock).select(
            *POSITION_KEY, "generation"
        )

        ranges = materialize(feed.compute_page_ranges(with_head(reads, gateway.heads)))
        entries = gateway.log.join(captured, POSITION_KEY, "left").select(
            *REVISION_KEY,
            "seq",
            isnotnull("generation").alias("minted"),
            coalesce("generation", revisions.generation("rev")).alias("generation"),
        )
        pages = feed.range_join_entries(
            ranges.select(*REQUEST_KEY, "since", "until"), entries
        )
        entry_columns = ["id", "rev", "generation", "minted"]
        pages = materialize(pages.select("request_id", "seq", *entry_columns))
        _write_responses(output, ranges, pages)

        nonempty_pages = pages.select("request_id").distinct()
        empty_pages = ranges.select("request_id").join(
            nonempty_pages, "request_id", "left_anti"
        )
        result = lookup_join(
            union_by_name([pages, empty_pages]), ranges, ["request_id"], "inner"
        )
        result = result.withColumns(
            {"seq": coalesce_zero("seq"), "last_seq": col("head")}
        )
        return result.select(
            "request_id", "seq", *TENANT_KEY, "mark", *entry_columns, "last_seq"
        )

    return serve_route(gateway, output, "_changes", handle_requests)


def _write_responses(output: Output, ranges: DataFrame, pages: DataFrame) -> None:
    responses = ranges.select(*REQUEST_KEY, *feed.pagination_columns())
    output.json_lists(
        "responses", responses, "request_id", "results", pages, feed.response_entry()
    )


def drain_feed(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    page_limit: int = defaults.PAGE_LIMIT,
) -> DataFrame:
    """Export each registered tenant's full feed as JSON `pages` and return per-page counts."""
    log = Gateway(spark, input_dir, store_dir).registered("revstore")
    pages = materialize(feed.paginate_feed(log, page_limit))
    Output(spark, output_dir).json(
        "pages", pages.drop("entries", "documents", "current_entries")
    )
    return pages.drop("results")


def last_seq(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the head of every registered tenant's feed, or 0 if the feed is empty."""
    gateway = Gateway(spark, input_dir, store_dir)
    return sum_counts_per_tenant(
        gateway.registry, gateway.heads.withColumnRenamed("head", "last_seq")
    )


def db_info(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each registered database's feed head and its live and deleted document counts."""
    gateway = Gateway(spark, input_dir, store_dir)
    counts = count_documents(gateway.log_by_document)
    if not gateway.store.holds("feed_heads"):
        return sum_counts_per_tenant(
            gateway.registry, counts.withColumnRenamed("rows", "update_seq")
        )
    heads = gateway.heads.withColumnRenamed("head", "update_seq")
    return sum_counts_per_tenant(gateway.registry, heads, counts.drop("rows"))


def record_checkpoints(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Record when each registered tenant's current feed head was first reported.

    Returns the full checkpoint table, with `added` true for new rows.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    existing = gateway.checkpoints
    head_checkpoints = checkpoints.build_head_checkpoints(
        gateway.registry, gateway.heads, clock
    )
    added = materialize(checkpoints.filter_new_checkpoints(head_checkpoints, existing))
    gateway.commit({"feed_checkpoints": Append(added)})
    unchanged = existing.withColumn("added", lit(False))
    return unchanged.unionByName(added.withColumn("added", lit(True)))


def checkpoint_asof(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Map each feed request's position to the watermark for scanning the application's records.

    A null `mark` means a full scan.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    reads = feed_reads(well_formed(gateway.requests, "_changes")).select(
        *REQUEST_KEY, "since"
    )
    return checkpoints.checkpoint_asof(reads, gateway.checkpoints)


def skipped_feed_entries(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find undelivered ranges that replicas skipped on resume, and count entries still current."""
    gateway = Gateway(spark, input_dir, store_dir)
    reads = feed_reads(well_formed(gateway.requests, "_changes"))
    return feed.count_current_skipped(
        feed.find_skipped_ranges(reads, gateway.heads), gateway.log
    )
