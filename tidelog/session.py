"""Spark session setup."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# IN filters up to this size are pushed down to Parquet as individual keys, enabling page skipping.
MAX_IN_FILTER_KEYS = 128

_REQUIRED_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_KEYS),
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions across tasks even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Keeps streaming state on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the Spark settings that the operators require. Jobs call this automatically."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster size are left to spark-submit."""
    default_settings = {
        "spark.app.name": "tidelog",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure(
        SparkSession.builder.config(
            map=default_settings | (settings or {})
        ).getOrCreate()
    )


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 32
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
