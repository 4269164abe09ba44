"""Input tables: one file or directory per table, named NAME.parquet or NAME.json (JSON Lines)."""

import re
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelog.schemas import TABLES
from tidelog.session import run_in_parallel
from tidelog.sources.evolution import TypeConflictError
from tidelog.sources.files import Location
from tidelog.sources.layouts import should_use_lookup, push_down_id_filter
from tidelog.sources.periods import (
    PERIOD_END_COLUMN,
    PeriodPartitionedTable,
    get_partition_columns,
)


class InvalidInput(ValueError):
    """Raised when a job's input fails validation. The job has made no changes."""


class InputTables:
    """Reads the tables of an input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._opened: dict[str, DataFrame] = {}
        self._by_period: dict[str, PeriodPartitionedTable | None] = {}
        self._checked: dict[str, list[str]] = {}
        self._fingerprints: dict[str, str] = {}

    def format(self, name: str) -> str:
        """Return 'json' if the table exists only as JSON Lines, otherwise 'parquet'."""
        parquet_path = self.folder / f"{name}.parquet"
        json_path = self.folder / f"{name}.json"
        return "json" if not parquet_path.exists() and json_path.exists() else "parquet"

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.{self.format(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared.

        An application's typed table merges the schemas of all its files, with nulls where a file
        lacks a column. The file listing is cached, so all steps of a job see the same rows.
        """
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def read_around(self, name: str, documents: DataFrame | None) -> DataFrame:
        """Read a superset of a table's rows for `documents`, or all rows if that is None.

        Large tables use `push_down_id_filter` to skip as much data as their files allow.
        """
        if documents is None:
            return self.read(name)
        if partitioned_table := self.by_period(name):
            return partitioned_table.around(documents)
        df = self.read(name)
        return (
            push_down_id_filter(df, documents)
            if should_use_lookup([self.location(name)])
            else df
        )

    def _open(self, name: str) -> DataFrame:
        load = partial(
            self.spark.read.load, self.location(name).path, self.format(name)
        )
        if name in TABLES:
            partitioned_table = self.by_period(name)
            return (
                partitioned_table.read()
                if partitioned_table
                else load(TABLES[name].ddl, mode="FAILFAST")
            )
        try:
            return load(mode="FAILFAST", mergeSchema=name.startswith("app_"))
        except Py4JJavaError as error:
            if conflict := re.search(
                r"\[CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE] (.*?)\. ", str(error)
            ):
                raise TypeConflictError(
                    f"the files of {name} disagree on a column: {conflict[1]}"
                ) from error
            raise

    def by_period(self, name: str) -> PeriodPartitionedTable | None:
        """Return the records table if it is partitioned by update period, otherwise None."""
        if name == "app_records" and name not in self._by_period:
            location = self.location(name)
            partition_columns = get_partition_columns(location)
            open_table = partial(
                PeriodPartitionedTable,
                location,
                self.format(name),
                TABLES[name].ddl,
                partition_columns,
            )
            self._by_period[name] = (
                open_table() if PERIOD_END_COLUMN in partition_columns else None
            )
        return self._by_period.get(name)

    def has_files(self, name: str) -> bool:
        return self.location(name).exists() and bool(self.read(name).inputFiles())

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint of a table's files, cached on the first call."""
        if name not in self._fingerprints:
            self._fingerprints[name] = self.location(name).fingerprint()
        return self._fingerprints[name]

    def refresh(self) -> None:
        """Invalidate the caches so that the next read of each table lists its files again."""
        self._opened.clear()
        self._by_period.clear()
        self._fingerprints.clear()

    def check(self, *names: str) -> None:
        """Raise `InvalidInput` unless the tables have all their declared columns and types.

        Without this check a missing column would silently be read as nulls. JSON has no schema to
        validate up front; a malformed line fails at read time.
        """
        errors_per_table = run_in_parallel(
            self.spark, *[partial(self._problems, name) for name in names]
        )
        if errors := list(chain.from_iterable(errors_per_table)):
            raise InvalidInput("; ".join(errors))
        self._checked |= {name: self.read(name).inputFiles() for name in names}

    def check_read(self) -> None:
        """Run `check` on the declared tables read so far, unless their files already passed it."""
        files = {
            name: self.read(name).inputFiles()
            for name in [*self._opened]
            if name in TABLES
        }
        self.check(
            *[
                name
                for name in files
                if files[name] not in ([], self._checked.get(name))
            ]
        )

    def _problems(self, name: str) -> list[str]:
        if not self.location(name).exists():
            return [f"{name} is missing from {self.folder}"]
        if self.format(name) == "json":
            return []
        actual_types = dict(self.spark.read.parquet(self.location(name).path).dtypes)
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromDDL(TABLES[name].ddl)
        }
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column, "").removesuffix("_ntz") != expected_type
        ]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a freshly read table has at least one partition per core, for expensive per-row work.

    Spark splits files by compressed size, so a moderately sized table of JSON gets only a few
    tasks. A large table already has enough partitions and isn't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
