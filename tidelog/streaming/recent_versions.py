"""Deduplication of polled record versions using watermark-bounded state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, isnull, unix_micros, when

from tidelog.functions.timestamps import to_micros
from tidelog.operators import capture
from tidelog.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    union_by_name,
    get_top_row_per_group,
)
from tidelog.schemas import DOCUMENT_KEY
from tidelog.sources.store import Store
from tidelog.streaming.state import track_seen_keys

VERSION_KEY = [*DOCUMENT_KEY, "last_update"]
DELIVERY_COLUMNS = [*VERSION_KEY, "arrival_no", "polled_at"]


class RecentVersions:
    """Track the versions whose update times fall within a trailing window of roughly twice `delay`."""

    def __init__(self, delay: timedelta, formats: Sequence[str] = ()):
        if delay <= timedelta(0):
            raise ValueError("the delay must be positive")
        self._limit = to_micros(delay)
        self._formats = formats
        age_micros = unix_micros("polled_at") - unix_micros("last_update")
        self._untimely = when(age_micros >= self._limit, "too_old").when(
            age_micros < -self._limit, "too_new"
        )

    def follow(self, polled_df: DataFrame) -> DataFrame:
        """Return the stream of valid polls, unioned with the deduplication state of their versions."""
        valid_df = capture.filter_valid_polls(polled_df, self._formats)
        timely_df = valid_df.filter(self._untimely.isNull()).select(DELIVERY_COLUMNS)
        watermarked_df = timely_df.withWatermark(
            "last_update", f"{2 * self._limit} microseconds"
        )
        return union_by_name([valid_df, track_seen_keys(watermarked_df, VERSION_KEY)])

    def new(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch's first on-time delivery of each version not already in state."""
        return batch_df.filter("is_new").select(DELIVERY_COLUMNS)

    def unjudged(self, batch_df: DataFrame) -> DataFrame:
        """Return the polls that can't be checked against the state, with the reason in `outcome`."""
        polls_df = batch_df.filter("is_new IS NULL")
        state_df = batch_df.filter("is_new IS NOT NULL")
        # Spark silently drops late rows, so detect them by their versions' absence from `state_df`.
        joined_df = lookup_join(
            polls_df.drop("is_new"),
            state_df.select(*VERSION_KEY, "is_new"),
            VERSION_KEY,
        )
        outcome = coalesce(self._untimely, when(isnull("is_new"), "behind_watermark"))
        return (
            joined_df.withColumn("outcome", outcome)
            .filter("outcome IS NOT NULL")
            .drop("is_new")
        )


def get_first_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the earliest-arriving row for each version."""
    return get_top_row_per_group(deliveries_df, VERSION_KEY, bitwise_not("arrival_no"))


def exclude_stored_versions(
    store: Store, table: str, deliveries_df: DataFrame
) -> DataFrame:
    """Return the deliveries whose version isn't in the stored table. Small lookups avoid a full scan."""
    if not store.holds(table):
        return deliveries_df
    stored_df = prefilter_by_keys(
        store.read_around(table, deliveries_df), deliveries_df, VERSION_KEY
    )
    return deliveries_df.join(stored_df, VERSION_KEY, "left_anti")
