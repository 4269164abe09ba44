"""Spark session setup for running this package's Python code on executors."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from tidelog.session import configure
from tidelog.sources.scratch import get_shared_folder

T = TypeVar("T")

# Cap Arrow batches by bytes: text lengths vary too much for a row limit to bound worker memory.
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Configure the session and ship this package to executors so they don't need it installed."""
    configure(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            folder = get_shared_folder(spark).fresh("code")
            archive = folder / "tidelog-modules.zip"
            archive.publish(_zip_library())
            folder.remove_on_exit()
            spark.sparkContext.addPyFile(archive.path)
            _prepared_contexts.add(spark.sparkContext)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model or index. The caller is responsible for limiting its size."""
    prepare_executors(spark)
    return spark.sparkContext.broadcast(model)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
