"""Job output files for downstream systems: responses, exports, quarantined rows and models."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    concat,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    when,
)

from tidelog.functions import json_values
from tidelog.sources.files import Location
from tidelog.sources.scratch import get_shared_folder


class Output:
    """The output folder of one job run. Defaults to a new folder in shared storage.

    Nothing is overwritten. Writing to an existing name fails unless the run `resumes` the same
    task that the folder was created for. In that case each output is written atomically, and
    outputs completed by an earlier attempt are kept.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, resumes: str | None = None
    ):
        self.spark = spark
        self.folder = (
            Location(spark, folder)
            if folder
            else get_shared_folder(spark).fresh("output")
        )
        self._resumes = bool(folder and resumes)
        if self._resumes:
            task_marker = self.folder / "_task"
            if not task_marker.exists() and not (self.folder / "[^_.]*").last_match():
                task_marker.publish(resumes)
            if not task_marker.exists() or task_marker.read_text() != resumes:
                raise FileExistsError(f"{folder} holds the output of another task")

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        if not self._resumes:
            write_fn(self.path(name))
        elif not (self.folder / name).exists():
            staging_folder = self.folder.fresh("_draft")
            write_fn(staging_folder.path)
            staging_folder.move_to(self.folder / name)

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Write rows as Parquet with the given writer `options`, and return the written table."""
        self._write(
            name, rows.write.options(**options).partitionBy(*partition_by).parquet
        )
        written_df = self.spark.read.schema(rows.schema).parquet(self.path(name))
        return written_df.select(rows.columns) if partition_by else written_df

    def json(self, name: str, rows: DataFrame, keep_nulls: bool = True) -> None:
        """Write rows as JSON Lines. Parsed documents become nested JSON, not quoted strings."""
        self._write(
            name,
            rows.select(json_values.to_json_text(struct("*"), keep_nulls)).write.text,
        )

    def json_lists(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        array_field: str,
        items: DataFrame,
        item: Column,
    ) -> None:
        """Write rows like `json`, adding `array_field` with each row's items ordered by `seq`.

        The arrays are never held in memory. The JSON is written in fragments from a sort that can
        spill to disk, with a space instead of a newline between fragments.
        """
        json_prefix = json_values.to_json_prefix(struct("*"), array_field)
        envelope = stack(
            lit(2), lit(0), concat(json_prefix, lit("[")), lit(2), lit("]}")
        )
        item_json_df = items.withColumns(
            {"part": lit(1), "text": json_values.to_json_text(item)}
        )
        fragments_df = item_json_df.select(key, "part", "seq", "text").unionByName(
            rows.select(key, envelope.alias("part", "text")), allowMissingColumns=True
        )
        previous_part = lag("part").over(Window.partitionBy(key).orderBy("part", "seq"))
        # The low 33 bits of this ID are the row index within a task, and therefore within a file.
        is_first_in_file = monotonically_increasing_id() % (1 << 33) == 0
        separator = (
            when(expr("part = 1 AND before = 1"), ",")
            .when(expr("part = 0 AND NOT starts_file"), "\n")
            .otherwise("")
        )
        sorted_df = fragments_df.withColumn("before", previous_part).withColumn(
            "starts_file", is_first_in_file
        )
        writer = sorted_df.select(concat(separator, "text")).write.option(
            "maxRecordsPerFile", 0
        )
        self._write(name, writer.option("lineSep", " ").text)
