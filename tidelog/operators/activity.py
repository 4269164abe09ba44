"""Time-based activity aggregations.

Window functions here run on data pre-aggregated to one row per period, so partition size is
bounded by the time range rather than by a tenant's or replica's traffic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    lit,
    stack,
    unix_micros,
    when,
)

from tidelog.functions import revisions
from tidelog.functions.expressions import is_true, coalesce_zero
from tidelog.functions.timestamps import (
    period_number,
    period_start,
    to_micros,
    to_utc_date,
)
from tidelog.operators.joins import lookup_join
from tidelog.operators.writes import OPERATIONS
from tidelog.schemas import REPLICA_KEY, REVISION_KEY, TENANT_KEY

HOURLY_ROUTE_KEY = [*TENANT_KEY, "route", "hour_start"]

_SESSION_STEPS = {
    "feed_reads": ["_changes"],
    "fetches": ["_bulk_get", "_all_docs"],
    "push_steps": ["_revs_diff", "_bulk_docs"],
}


def aggregate_daily_changes(log: DataFrame) -> DataFrame:
    """Count revisions by operation type per tenant and UTC date, with a running total."""
    operation = when(col("applied"), revisions.operation_type("rev", "deleted"))
    daily_counts = (
        log.filter("last_update IS NOT NULL")
        .groupBy(*TENANT_KEY, to_utc_date("last_update").alias("update_date"))
        .agg(
            count("*").alias("revisions"),
            count_distinct("id").alias("documents"),
            *[count_if(operation == op).alias(f"{op}s") for op in OPERATIONS],
            count_if(~col("applied")).alias("losers"),
        )
    )
    cumulative_window = Window.partitionBy(TENANT_KEY).orderBy("update_date")
    return daily_counts.withColumn(
        "running_revisions", F.sum("revisions").over(cumulative_window)
    )


def sessionize_requests(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Group each replica's deduplicated requests into sessions, split on inactivity over `gap`.

    Requests within one period of length `gap` always belong to the same session, so they are
    pre-aggregated and only the periods are sessionized.
    """
    count_columns = ["requests", *_SESSION_STEPS]
    periods = (
        requests.filter("replica IS NOT NULL")
        .groupBy(*REPLICA_KEY, period_number("received_at", gap).alias("period"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("requests"),
            *[
                count_if(col("route").isin(routes)).alias(name)
                for name, routes in _SESSION_STEPS.items()
            ],
        )
    )
    replica_window = Window.partitionBy(REPLICA_KEY).orderBy("period")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(replica_window)
    )
    session_start = when(idle_micros <= to_micros(gap), None).otherwise(col("first_at"))
    return (
        periods.withColumn("opening", session_start)
        .withColumn("started_at", F.max("opening").over(replica_window))
        .groupBy(*REPLICA_KEY, "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
    )


def aggregate_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests by tenant, route and UTC hour. Requires `payload_bytes`."""
    hour = period_start("received_at", timedelta(hours=1)).alias("hour_start")
    return requests.groupBy(*TENANT_KEY, "route", hour).agg(
        count("*").alias("requests"),
        count_if(isnull("replica")).alias("anonymous"),
        coalesce_zero(F.sum("payload_bytes")).alias("payload_bytes"),
    )


def mark_fulfilled(
    offers: DataFrame, arrivals: DataFrame, deadline: timedelta
) -> DataFrame:
    """Add `fulfilled`: whether an offer's rev arrived within `deadline` after `offered_at`.

    Time is bucketed into periods of length `deadline`, so only the last arrival in the offer's
    period and the first in the next need checking. This avoids a range join of offers to arrivals.
    """
    period = period_number("received_at", deadline)
    null = lit(None)
    stacked_periods = stack(
        lit(2), period, "received_at", null, period - 1, null, "received_at"
    )
    arrival_bounds = (
        arrivals.select(
            *REVISION_KEY, stacked_periods.alias("period", "within", "after")
        )
        .groupBy(*REVISION_KEY, "period")
        .agg(F.max("within").alias("last_within"), F.min("after").alias("first_after"))
    )
    bucketed_offers = offers.withColumn("period", period_number("offered_at", deadline))
    delay_micros = unix_micros("first_after") - unix_micros("offered_at")
    is_fulfilled = (col("last_within") >= col("offered_at")) | (
        delay_micros <= to_micros(deadline)
    )
    joined = lookup_join(bucketed_offers, arrival_bounds, [*REVISION_KEY, "period"])
    return joined.select(*offers.columns, is_true(is_fulfilled).alias("fulfilled"))
