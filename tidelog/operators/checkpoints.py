"""Feed checkpoints, which map a feed position to the time it was first reported."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from tidelog.functions.expressions import coalesce_zero
from tidelog.functions.timestamps import to_micros
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.operators.log import with_head
from tidelog.operators.ordering import asof_join
from tidelog.schemas import POSITION_KEY, TENANT_KEY
from tidelog.sources.scratch import materialize

# Maximum number of applications needing a full scan that a pushdown filter may list.
_MAX_LISTED_APPS = 1_000


def get_scan_watermarks(checkpoints: DataFrame, heads: DataFrame) -> DataFrame:
    """Return each tenant's watermark (`mark`): its last non-null checkpoint time up to the head."""
    timestamped = with_head(checkpoints.filter("checkpoint_ts IS NOT NULL"), heads)
    by_tenant = timestamped.filter("seq <= head").groupBy(TENANT_KEY)
    return by_tenant.agg(max_by("checkpoint_ts", "seq").alias("mark"))


def get_scan_start_times(
    watermarks: DataFrame, tenants: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each distinct tenant's exclusive scan `start` time, or null for a full scan."""
    start = timestamp_micros(unix_micros("mark") - to_micros(lookback)).alias("start")
    return (
        tenants.select(TENANT_KEY)
        .distinct()
        .join(watermarks, TENANT_KEY, "left")
        .select(*TENANT_KEY, start)
    )


def scan_changed_since(
    records: DataFrame,
    watermarks: DataFrame,
    tenants: DataFrame,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return records updated after their tenant's watermark minus `lookback`, or all if it has none.

    The lookback catches rows committed some time after they were timestamped. Records with a null
    update time and records outside the given `tenants` are never returned.

    The earliest start time and the applications with a tenant that has no watermark are pushed down
    to the scan as literals, so the source can skip old files.
    """
    start_micros = unix_micros("mark") - to_micros(lookback)
    watermarks = materialize(
        tenants.select(TENANT_KEY).distinct().join(watermarks, TENANT_KEY, "left")
    )
    bounds = watermarks.groupBy(when(isnull("mark"), col("appid"))).agg(
        F.min(start_micros)
    )
    starts_by_app = dict(bounds.take(_MAX_LISTED_APPS + 1))
    if len(starts_by_app) <= _MAX_LISTED_APPS:
        earliest_start = timestamp_micros(
            lit(starts_by_app.pop(None, None)).cast("long")
        )
        records = records.filter(
            (col("last_update") > earliest_start) | col("appid").isin(*starts_by_app)
        )
    with_watermark = lookup_join(
        records.filter("last_update IS NOT NULL"), watermarks, TENANT_KEY, "inner"
    )
    return with_watermark.filter(
        isnull("mark") | (unix_micros("last_update") > start_micros)
    )


def checkpoint_asof(cursors: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add `checkpoint_seq` and `mark` from the last timestamped checkpoint at or before `since`."""
    history = checkpoints.filter("checkpoint_ts IS NOT NULL").select(
        *TENANT_KEY,
        col("seq").alias("since"),
        col("seq").alias("checkpoint_seq"),
        col("checkpoint_ts").alias("mark"),
    )
    return asof_join(cursors, history, TENANT_KEY, ["since"])


def get_positions_asof(checkpoints: DataFrame, as_of: datetime) -> DataFrame:
    """Return each tenant's `snapshot_seq`: the highest position reported at or before `as_of`."""
    reported = checkpoints.filter(col("checkpoint_ts") <= lit(as_of))
    return reported.groupBy(TENANT_KEY).agg(F.max("seq").alias("snapshot_seq"))


def build_head_checkpoints(
    tenants: DataFrame, heads: DataFrame, checkpoint_ts: datetime
) -> DataFrame:
    """Build a checkpoint for each tenant in `tenants` at its highest head, defaulting to 0."""
    tenants_and_heads = union_by_name(
        [tenants.select(*TENANT_KEY, lit(True).alias("wanted")), heads]
    )
    max_heads = tenants_and_heads.groupBy(TENANT_KEY).agg(
        F.max("wanted").alias("wanted"), coalesce_zero(F.max("head")).alias("seq")
    )
    return max_heads.filter("wanted").select(
        *POSITION_KEY, lit(checkpoint_ts).alias("checkpoint_ts")
    )


def filter_new_checkpoints(reported: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the reported checkpoints whose position is not yet stored (first write wins)."""
    return reported.join(checkpoints, POSITION_KEY, "left_anti")
