"""Jobs that query revision history and report on the log and gateway traffic."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidelog import defaults
from tidelog.functions import revisions
from tidelog.operators import activity, audits, checkpoints, log
from tidelog.operators.requests import ENVELOPE_COLUMNS
from tidelog.schemas import POSITION_KEY, REVISION_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.scratch import materialize


def assign_seq(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each `global_seq` of an exported log to its tenant's gap-free feed position."""
    return log.with_positions(Gateway(spark, input_dir).log).select(
        "global_seq", *POSITION_KEY
    )


def current_revisions(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each document's current revision (its last applied log row), including tombstones."""
    entries = Gateway(spark, input_dir, store_dir).log_by_document
    current = log.current_revisions(log.with_positions(entries))
    generation = revisions.generation("rev").alias("generation")
    return current.select(
        *REVISION_KEY, generation, "seq", "deleted", "last_update", "revisions"
    )


def revision_intervals(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the validity interval of each document revision as a range of feed positions."""
    return log.get_revision_intervals(Gateway(spark, input_dir, store_dir).log)


def snapshot_at_time(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    time: datetime = defaults.SNAPSHOT_TIME,
) -> DataFrame:
    """Return each live document's revision as seen by a fully synced replica as of `time`.

    Feed positions come from checkpoints, because row update timestamps are unreliable for this.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    positions = materialize(checkpoints.get_positions_asof(gateway.checkpoints, time))
    return log.get_snapshot(gateway.history, positions)


def change_volume(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each database's daily creates, updates, deletes and lost conflicts, and its growth."""
    return activity.aggregate_daily_changes(Gateway(spark, input_dir, store_dir).log)


def sync_sessions(
    spark: SparkSession, input_dir: str, gap: timedelta = defaults.SESSION_GAP
) -> DataFrame:
    """Sessionize each replica's requests and count feed reads, fetches and pushes per session."""
    requests = Gateway(spark, input_dir).requests.select(ENVELOPE_COLUMNS).distinct()
    return activity.sessionize_requests(requests, gap)


def audit_revision_log(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return log entries that fail integrity checks, with one row per `finding`.

    Row-level findings are 'unregistered', 'malformed_rev' and 'no_time'. Findings relative to the
    document's previous applied row are 'generation_back', 'generation_repeat', 'time_back' and
    'resurrected'.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return audits.audit_log(gateway.log, gateway.registry)


def audit_checkpoints(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return checkpoints that would make a capture rescan or miss changes, one row per `finding`.

    Findings are 'unregistered', 'no_time', 'out_of_range' (the position is outside the feed) and
    'time_back' (a lower position has a later timestamp).
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return audits.audit_checkpoints(
        gateway.checkpoints, gateway.heads, gateway.registry
    )
