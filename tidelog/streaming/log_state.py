"""Keep each document's latest log entries in keyed streaming state to avoid per-batch lookups.

The log is fed to the stream as a second source, in numbered *seeds*: a full snapshot first, then
periodic increments with the entries appended since by any job. Spark's state store keeps two entries
per document, the latest and the latest applied, and emits them in each batch that references the
document. The batch then adds the few log directories not yet covered by a seed in the state.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from tidelog.operators.joins import union_by_name
from tidelog.operators.log import history_of
from tidelog.schemas import DOCUMENT_KEY, TABLES
from tidelog.sources.files import Location
from tidelog.sources.gateway import Gateway

# Number of new log directories that triggers an incremental seed.
FOLDERS_PER_SEED = 8

# `epoch` is the ID of the latest seed containing a full snapshot. State from earlier epochs is
# invalid, because a log rewrite may have removed documents.
_ENTRY_COLUMNS = ["epoch", "seq", "rev", "last_update", "deleted", "applied"]


class LogState:
    """Manage the state seeds, stored in `folder`, for one stream writing to a gateway's store."""

    def __init__(self, gateway: Gateway, folder: Location):
        self._gateway, self._folder = gateway, folder

    def seed(self) -> None:
        """Write a seed if the log was rewritten or has grown enough since the last one."""
        store = self._gateway.store
        if not store.holds("revstore"):
            return
        latest_seed = (self._folder / "seeds/*").last_match()
        seed_id = int(latest_seed.name) + 1 if latest_seed else 0
        log_dirs = store.folders("revstore")
        coverage = self._covered_by(latest_seed) or {"epoch": seed_id, "folders": []}
        if (
            coverage["folders"]
            and len({*log_dirs} - {*coverage["folders"]}) < FOLDERS_PER_SEED
        ):
            return
        entries_df = store.read_beyond("revstore", coverage["folders"])
        # A sentinel row with no document key signals to the sink that this seed has been loaded.
        sentinel_df = store.spark.range(1, numPartitions=1).select(
            lit(seed_id).alias("seed")
        )
        temp_dir = self._folder.fresh("draft")
        union_by_name(
            [entries_df.withColumn("epoch", lit(coverage["epoch"])), sentinel_df]
        ).write.parquet(temp_dir.path)
        (temp_dir / "_covers").publish(json.dumps(coverage | {"folders": log_dirs}))
        (self._folder / "seeds").make_folder()
        temp_dir.move_to(self._folder / f"seeds/{seed_id:09d}")

    def follow(self, documents_df: DataFrame) -> DataFrame:
        """Return a stream with the `state` of the documents in each input micro-batch."""
        seeds_dir = self._folder / "seeds"
        seeds_dir.make_folder()
        schema = f"{TABLES['revstore'].ddl}, seq long, epoch int, seed int"
        reader = seeds_dir.spark.readStream.schema(schema)
        seeds_df = reader.parquet(seeds_dir.path, recursiveFileLookup=True)
        events_df = union_by_name(
            [seeds_df, documents_df.select(*DOCUMENT_KEY, lit(True).alias("asked"))]
        )
        entry = struct(_ENTRY_COLUMNS)
        batch_time = col("batch_time")
        timestamped_df = events_df.withColumn("batch_time", current_timestamp())
        state_df = timestamped_df.groupBy(DOCUMENT_KEY).agg(
            array(F.max(entry), F.max(when(col("applied"), entry))).alias("entries"),
            F.max("seed").alias("seed"),
            (F.max(when(col("asked"), batch_time)) == F.max(batch_time)).alias("asked"),
        )
        output_df = state_df.filter("asked OR seed IS NOT NULL")
        return output_df.select(struct(*DOCUMENT_KEY, "entries", "seed").alias("state"))

    def history(self, batch_df: DataFrame, documents_df: DataFrame) -> DataFrame:
        """Return the log entries needed to capture changes to the documents, using the batch's state rows."""
        state_df = batch_df.filter("state IS NOT NULL").select("state.*")
        [seed_id] = state_df.agg(F.max("seed")).first()
        if (
            seed_id is not None
            and not (marker_dir := self._folder / f"in_state/{seed_id:09d}").exists()
        ):
            marker_dir.make_folder()
        latest_marker = (self._folder / "in_state/*").last_match()
        coverage = self._covered_by(
            latest_marker and self._folder / f"seeds/{latest_marker.name}"
        )
        if not coverage:
            return self._gateway.history_of(documents_df)
        seeded_df = state_df.select(*DOCUMENT_KEY, inline("entries")).filter(
            f"epoch = {coverage['epoch']}"
        )
        log_tail_df = self._gateway.store.read_beyond("revstore", coverage["folders"])
        return union_by_name(
            [seeded_df.drop("epoch"), history_of(log_tail_df, documents_df)]
        )

    def _covered_by(self, seed: Location | None) -> dict | None:
        """Return the `epoch` and log `folders` covered up to a seed, or None if the log was since rewritten."""
        coverage = json.loads((seed / "_covers").read_text()) if seed else None
        is_valid = (
            coverage
            and coverage["folders"][0] == self._gateway.store.folders("revstore")[0]
        )
        return coverage if is_valid else None
