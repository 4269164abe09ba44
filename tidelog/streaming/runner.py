"""Run streaming queries that write to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidelog.sources.files import Location
from tidelog.sources.gateway import Gateway, derived
from tidelog.sources.scratch import materialize, scratch_scope
from tidelog.sources.store import Change
from tidelog.streaming.delivery import Delivery, StreamSources


def get_stream_folder(gateway: Gateway, stream_name: str) -> Location:
    """Return the directory for a stream's checkpoint and other data that must persist across restarts."""
    return gateway.store.folder / f"_streams/{stream_name}"


def run_stream(
    gateway: Gateway,
    stream_name: str,
    delivery: Delivery,
    source_order: dict[str, str],
    transform: Callable[..., DataFrame],
    build_changes: Callable[[DataFrame], dict[str, Change]],
    in_turn: bool = False,
    after_commit: Callable[[], None] = lambda: None,
) -> None:
    """Stream input tables through `transform`, committing the result of `build_changes` per micro-batch.

    `source_order` maps each table to its arrival-order column. `transform` receives one stream per
    table and may be stateful, in which case each batch contains the updated rows.

    Spark redelivers a batch if the query stopped before checkpointing it. To make commits idempotent,
    the batch ID is committed along with its changes, and already committed batches are skipped.
    """
    sources = StreamSources(
        gateway.inputs, source_order, get_stream_folder(gateway, stream_name), in_turn
    )
    last_batch_key = f"last_batch/{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = build_changes(batch_df)
        # A stream that writes to the log can deduplicate against it. Any other would double-count,
        # so its tables are flagged as derived.
        derived_flags = (
            {} if "revstore" in changes else dict.fromkeys(map(derived, changes), True)
        )
        gateway.commit(
            changes, derived_flags | {last_batch_key: batch_id}, bucket_log=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gateway.inputs.refresh()
        with scratch_scope():
            # Even a skipped batch must be materialized, because that is what advances Spark's state.
            materialized_df = materialize(batch_df, gateway.spark)
            if batch_id > gateway.store.notes.get(last_batch_key, -1):
                commit_batch(materialized_df, batch_id)
                after_commit()

    gateway.inputs.check(
        *[table for table in source_order if gateway.inputs.has_files(table)]
    )
    stream_df = transform(*[delivery.stream(sources, table) for table in source_order])
    checkpoint_path = (sources.folder / "checkpoint").path
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    delivery.run(sources, writer, process_batch)

    if last_batch_key not in gateway.store.notes:
        commit_batch(gateway.spark.createDataFrame([], stream_df.schema), -1)
