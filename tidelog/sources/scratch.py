"""Intermediate tables in the cluster's shared storage, where they survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidelog.sources.files import Location

_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_codec: ContextVar[str | None] = ContextVar("codec", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """This library's corner of the folder that `spark.checkpoint.dir` names.

    A session on one machine may leave that unset, and then its warehouse folder serves.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return Location(spark, folder) / "tidelog"


def materialize(
    rows: DataFrame,
    target_session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute rows once by writing them to a scratch table, and return that table.

    This truncates the lineage and gives the optimizer the actual size, so that a small result is
    broadcast and a large one isn't. The table lasts until the enclosing `scratch_scope` exits, or
    until the application ends if there is none. The result belongs to `target_session`, which
    defaults to the session of `rows`.
    """
    spark = target_session or rows.sparkSession
    folder = get_shared_folder(spark).fresh("scratch")
    create_writer(rows).parquet(folder.path, partitionBy=list(partition_by) or None)
    scope = _scoped_locations.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Required for long-running streams."""
    scratch_folders: list[Location] = []
    token = _scoped_locations.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for folder in scratch_folders:
            folder.remove()


@contextmanager
def compressed_with(codec: str) -> Iterator[None]:
    """Set the Parquet codec for intermediate and stored tables written in this context."""
    token = _codec.set(codec)
    try:
        yield
    finally:
        _codec.reset(token)


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the enclosing `compressed_with` codec, or the session default."""
    codec = _codec.get()
    return rows.write.option("compression", codec) if codec else rows.write
