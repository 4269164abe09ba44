"""Jobs that compute bounded-error approximations from small, reusable sketches."""

import json

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators import sketches
from tidelog.operators.capture import filter_valid_polls
from tidelog.operators.requests import explode_requests
from tidelog.schemas import REVISION_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output


def approx_active_documents(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each database's distinct changed documents per day and trailing week.

    Writes the daily `sketches`, which can be merged over any other date range.
    """
    daily_sketches = sketches.build_daily_sketches(
        Gateway(spark, input_dir, store_dir).log
    )
    return sketches.active_documents(
        Output(spark, output_dir).table("sketches", daily_sketches)
    )


def approx_capture_delay(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each application's latency, in seconds, from a change to the first poll to see it."""
    gateway = Gateway(spark, input_dir, store_dir)
    return sketches.compute_capture_delays(
        filter_valid_polls(gateway.polls), gateway.log
    )


def approx_hot_tenants(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    share: float = 0.002,
) -> DataFrame:
    """Find the databases that account for at least `share` of the log, using constant memory."""
    return sketches.hot_tenants(Gateway(spark, input_dir, store_dir).log, share)


def approx_revs_diff(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Check offered revisions against a Bloom filter of the log; false means definitely missing.

    The filter is written to the output directory and read back for probing. Pass that directory as
    `summary_dir` to reuse the filter without reading the log; it will not include later revisions.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    summary = Output(spark, summary_dir or output_dir)
    metadata_file = summary.folder / "filter.json"
    if not summary_dir:
        num_blocks = sketches.count_filter_blocks(gateway.history.count())
        summary.table(
            "filter", sketches.build_revision_bloom_filter(gateway.history, num_blocks)
        )
        metadata_file.publish(json.dumps({"blocks": num_blocks}))

    offered_revisions = (
        explode_requests(gateway.requests, "_revs_diff").select(REVISION_KEY).distinct()
    )
    bloom_filter = spark.read.parquet(summary.path("filter"))
    return sketches.probe_bloom_filter(
        offered_revisions, bloom_filter, json.loads(metadata_file.read_text())["blocks"]
    )
