"""Delivery modes for streaming input tables: directory monitoring and ordered replay."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, zip_longest
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    least,
    lit,
    percentile_approx,
    size,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelog.schemas import TABLES
from tidelog.session import run_in_parallel
from tidelog.sources.files import Location
from tidelog.sources.tables import InputTables, ensure_min_partitions

Sink = Callable[[DataFrame, int], None]

# Each replay partition is split into one file per core, unless that yields fewer rows per file than this.
MIN_FILE_ROWS = 5_000


@dataclass(frozen=True)
class StreamSources:
    """The source tables of a streaming job, each mapped to its arrival-order column.

    `folder` is the job's private directory for data that must persist across restarts. If `in_turn`
    is set, tables are replayed sequentially: each one finishes before the next starts.
    """

    inputs: InputTables
    order: dict[str, str]
    folder: Location
    in_turn: bool = False


@dataclass(frozen=True)
class Follow:
    """Stream new files from each input table's directory.

    Without an `interval`, the job processes the files added since its last run and exits. With one,
    such as "30 seconds", it runs continuously. `max_files` limits the files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None

    def stream(self, sources: StreamSources, table: str) -> DataFrame:
        inputs = sources.inputs
        file_format = inputs.format(table)
        # Spark requires a plain path to be a directory, whereas a glob also matches a single file.
        pattern = inputs.folder / f"{{{table}.{file_format}}}"
        reader = inputs.spark.readStream.option("mode", "FAILFAST")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(pattern.path, file_format, TABLES[table].ddl)

    def run(self, sources: StreamSources, writer: DataStreamWriter, sink: Sink) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with running(writer.trigger(**trigger).foreachBatch(sink)) as query:
            query.awaitTermination()


@dataclass(frozen=True)
class Replay:
    """Replay static tables through a streaming job, in order, as `batches` micro-batches.

    Use this to backfill from files that aren't in arrival order. Each table is partitioned at
    quantiles of its order column, so rows with the same value stay together. More partitions are
    used if they would exceed `batch_bytes`. Rows already staged for the store are skipped by table
    key, so a later run delivers only new rows, even if the files have been rewritten.
    """

    batches: int = 3
    batch_bytes: int = 64 << 30

    def stream(self, sources: StreamSources, table: str) -> DataFrame:
        inbox_dir = _get_inbox_dir(sources, table)
        inbox_dir.make_folder()
        reader = inbox_dir.spark.readStream.schema(TABLES[table].ddl)
        return reader.parquet(inbox_dir.path, recursiveFileLookup=True)

    def run(self, sources: StreamSources, writer: DataStreamWriter, sink: Sink) -> None:
        """Process all staged partitions in a single query, so its state is loaded only once.

        Each batch ends by moving the next partitions into the inbox directories, so the query never
        lists an incomplete one. Partitions moved by an earlier run are processed first, and only once.
        """
        staging_tasks = [
            partial(self._staged_parts, sources, table) for table in sources.order
        ]
        pending = run_in_parallel(sources.inputs.spark, *staging_tasks)
        schedule = zip(chain(*pending)) if sources.in_turn else zip_longest(*pending)

        def enqueue_next_batch() -> None:
            for table, partition_dir in filter(None, next(schedule, ())):
                partition_dir.move_to(_get_inbox_dir(sources, table).fresh("part"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df, batch_id)
            enqueue_next_batch()

        if any(
            (_get_inbox_dir(sources, table) / "*").last_match()
            for table in sources.order
        ):
            Follow().run(sources, writer, sink)
        if any(pending):
            enqueue_next_batch()
            replay_writer = writer.trigger(processingTime="0 seconds")
            with running(replay_writer.foreachBatch(process_batch)) as query:
                query.processAllAvailable()

    def _staged_parts(
        self, sources: StreamSources, table: str
    ) -> list[tuple[str, Location]]:
        """Stage any rows not yet staged and return all undelivered partitions in order."""
        inputs = sources.inputs
        replay_dir = _get_replay_dir(sources, table)
        df = inputs.read(table)
        stage_dirs = (replay_dir / "stage-*").matches()
        if stage_dirs:
            reader = inputs.spark.read.schema(df.schema)
            staged_df = reader.parquet(replay_dir.path, recursiveFileLookup=True)
            df = df.join(staged_df, TABLES[table].key, "left_anti").select(df.columns)
        num_batches = max(
            self.batches, ceil(inputs.location(table).size() / self.batch_bytes)
        )
        order_col = col(sources.order[table]).cast("long")
        probabilities = [(i + 1) / num_batches for i in range(num_batches)]
        quantiles = percentile_approx(order_col, probabilities, 100 * num_batches)
        bounds, row_count = df.select(quantiles, count("*")).first()
        if bounds:
            range_index = size(F.filter(lit(bounds), lambda bound: bound < order_col))
            partition_col = format_string(
                "%06d", least(range_index, lit(num_batches - 1))
            )
            temp_dir = sources.folder.fresh("draft")
            partitioned_df = (
                df if stage_dirs else ensure_min_partitions(df)
            ).withColumn("part", partition_col)
            # With sorted input, few tasks write each partition. Cap the file size to keep reads parallel.
            num_files = num_batches * inputs.spark.sparkContext.defaultParallelism
            rows_per_file = max(ceil(row_count / num_files), MIN_FILE_ROWS)
            writer = partitioned_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.partitionBy("part").parquet(temp_dir.path)
            temp_dir.move_to(replay_dir / f"stage-{len(stage_dirs):09d}")
        return [
            (table, partition_dir)
            for partition_dir in (replay_dir / "stage-*/part=*").matches()
        ]


@contextmanager
def running(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the context exits."""
    query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def _get_replay_dir(sources: StreamSources, table: str) -> Location:
    """Return the directory holding all of a table's replay rows, both staged and delivered."""
    return sources.folder / f"replay/{table}"


def _get_inbox_dir(sources: StreamSources, table: str) -> Location:
    return _get_replay_dir(sources, table) / "inbox"


Delivery = Follow | Replay
