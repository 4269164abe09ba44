"""Streaming monitors for gateway traffic, whose logs arrive late and at least once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tidelog import defaults
from tidelog.operators.activity import (
    HOURLY_ROUTE_KEY,
    aggregate_hourly_traffic,
    mark_fulfilled,
)
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    increment_totals,
    prefilter_by_keys,
    union_by_name,
)
from tidelog.operators.log import unlogged
from tidelog.operators.requests import ENVELOPE_COLUMNS, offered_revs, with_arguments
from tidelog.operators.writes import replicated
from tidelog.schemas import REPLICA_KEY, REVISION_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.layouts import ByDocument
from tidelog.sources.store import Append, Change, Upsert
from tidelog.streaming.delivery import Delivery, Replay
from tidelog.streaming.runner import run_stream
from tidelog.streaming.state import first_deliveries

_OFFER_COLUMNS = ["request_id", "id", "rev"]
_ARRIVAL_COLUMNS = [*REVISION_KEY, "pos", "received_at"]


def stream_request_rates(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
) -> DataFrame:
    """Maintain `request_rates`: request counts and payload bytes per database, route and hour.

    Requests are deduplicated. Hourly windows never close, so a late request updates its own hour.
    """
    gateway = Gateway(spark, input_dir, store_dir)

    def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
        request_sizes_df = requests_df.select(
            *ENVELOPE_COLUMNS, octet_length("payload").alias("payload_bytes")
        )
        return first_deliveries(request_sizes_df, ["request_id"])

    def build_changes(requests_df: DataFrame) -> dict[str, Change]:
        deltas_df = aggregate_hourly_traffic(requests_df)
        rates_df = gateway.store.read_or_empty("request_rates", like=deltas_df)
        return {
            "request_rates": Upsert(
                increment_totals(rates_df, deltas_df, HOURLY_ROUTE_KEY),
                HOURLY_ROUTE_KEY,
            )
        }

    source_order = {"sync_requests": "request_id"}
    run_stream(
        gateway,
        "request_rates",
        delivery,
        source_order,
        deduplicate_requests,
        build_changes,
    )
    return gateway.store.read("request_rates")


def stream_unfulfilled_offers(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delivery: Delivery = Replay(),
    deadline: timedelta = defaults.OFFER_DEADLINE,
) -> DataFrame:
    """Detect interrupted pushes: revisions reported missing that didn't arrive within `deadline`.

    An offer stays in `unfulfilled_offers` from when it is first seen until a push that fulfills it
    is processed, regardless of which of the two streams is ahead or by how much.
    """
    gateway = Gateway(spark, input_dir, store_dir)

    def build_events(requests_df: DataFrame, pushed_df: DataFrame) -> DataFrame:
        offers_df = offered_revs(with_arguments(requests_df, "_revs_diff")).select(
            *_OFFER_COLUMNS, *REPLICA_KEY, col("received_at").alias("offered_at")
        )
        return union_by_name(
            [offers_df, replicated(pushed_df).select(*_ARRIVAL_COLUMNS).dropna()]
        )

    def build_changes(events_df: DataFrame) -> dict[str, Change]:
        offers_df = (
            events_df.filter("request_id IS NOT NULL")
            .drop("pos", "received_at")
            .distinct()
        )
        pushes_df = events_df.filter("request_id IS NULL").select(*_ARRIVAL_COLUMNS)
        pending_df = gateway.store.read_or_empty("unfulfilled_offers", like=offers_df)
        stored_pushes_df = pushes_df.limit(0)
        if gateway.store.holds("pushed_revisions"):
            stored_pushes_df = gateway.store.read_around("pushed_revisions", offers_df)

        missing_df = unlogged(
            offers_df,
            prefilter_by_keys(
                gateway.history_around(offers_df), offers_df, REVISION_KEY
            ),
        )
        candidate_pushes_df = prefilter_by_keys(
            stored_pushes_df, offers_df, REVISION_KEY
        )
        matched_df = prefilter_by_keys(pending_df, pushes_df, REVISION_KEY).join(
            pushes_df, REVISION_KEY, "left_semi"
        )
        offer_status_df = mark_fulfilled(
            union_by_name([missing_df, matched_df]).distinct(),
            union_by_name([pushes_df, candidate_pushes_df]).drop("pos"),
            deadline,
        )
        return {
            "unfulfilled_offers": Upsert(
                offer_status_df.withColumnRenamed("fulfilled", REMOVED_COLUMN),
                _OFFER_COLUMNS,
            ),
            "pushed_revisions": Append(pushes_df, ByDocument(order="pos")),
        }

    source_order = {"sync_requests": "request_id", "pushed_docs": "pos"}
    run_stream(gateway, "offers", delivery, source_order, build_events, build_changes)
    return gateway.store.read("unfulfilled_offers").select(
        *_OFFER_COLUMNS, *REPLICA_KEY, "offered_at"
    )
