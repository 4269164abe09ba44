"""Stateful operators for streams written in update output mode.

These are aggregations, so Spark partially aggregates each partition before the shuffle and even a
hot key costs only one row per task. The state holds one small entry per key indefinitely or, if a
key column has a watermark, until the watermark passes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct


def track_seen_keys(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """For each key in a micro-batch, emit its first-seen row, with `is_new` set if it is from this batch.

    Ties within a batch go to the smallest row, comparing non-key columns from left to right. Keys
    behind the watermark produce no output.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    state_df = timestamped_df.groupBy(key_cols).agg(
        F.min(struct("batch_time", *value_cols)).alias("first"),
        F.max("batch_time").alias("last_time"),
    )
    is_new = (col("batch_time") == col("last_time")).alias("is_new")
    return state_df.select("*", "first.*").select(*stream_df.columns, is_new)


def first_deliveries(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream, emitting one row per key in the micro-batch where it first appears."""
    return track_seen_keys(stream_df, key_cols).filter("is_new").drop("is_new")
