"""Read-only jobs that preview conflict resolution for pushed revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidelog.functions import revisions
from tidelog.operators import audits, capture, documents, writes
from tidelog.plans.writes import get_accepted_edits
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY
from tidelog.sources.gateway import Gateway


def _get_pushed_edits(gateway: Gateway) -> DataFrame:
    return writes.extract_edits(gateway.pushes)


def parse_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each pushed revision into generation and suffix, flagging malformed ones."""
    pushed = Gateway(spark, input_dir).pushes
    return pushed.select(
        "pos",
        "rev",
        revisions.is_well_formed("rev").alias("well_formed"),
        revisions.generation("rev").alias("generation"),
        revisions.suffix("rev").alias("suffix"),
    )


def classify_writes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each edit as a create, update or delete, as the application would receive it."""
    return writes.classify_writes(_get_pushed_edits(Gateway(spark, input_dir))).select(
        "pos", *REVISION_KEY, "op"
    )


def batch_winners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each document's highest revision per pushed batch; tombstones get no priority."""
    return writes.select_batch_winners(_get_pushed_edits(Gateway(spark, input_dir)))


def stored_generation(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each document's highest logged generation, the minimum for an edit to be applied."""
    return writes.get_stored_generations(Gateway(spark, input_dir, store_dir).log)


def gate_writes(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check whether pushed documents may overwrite stored ones, under both tie-breaking rules."""
    gateway = Gateway(spark, input_dir, store_dir)
    return writes.check_write_conflicts(_get_pushed_edits(gateway), gateway.log)


def conflict_report(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find concurrent edits: logged or pending revisions of a document that share a generation.

    A conflict is flagged `is_open` until the document has a higher generation.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    return audits.find_conflicts(gateway.log, _get_pushed_edits(gateway))


def overwritten_app_edits(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect lost updates, where a winning edit would overwrite an uncaptured record change."""
    gateway = Gateway(spark, input_dir, store_dir)
    timestamped_records = gateway.records.filter("last_update IS NOT NULL")
    edits_with_records = (
        get_accepted_edits(gateway).drop("body").join(timestamped_records, DOCUMENT_KEY)
    )
    return edits_with_records.filter(capture.change_status() != "unchanged").select(
        *DOCUMENT_KEY,
        "pos",
        "rev",
        "replica",
        col("deleted").alias("deletes"),
        col("last_update").alias("app_update"),
        col("body").alias("lost_body"),
        (col("last_update") > col("received_at")).alias("app_is_later"),
    )


def push_field_diff(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview the fields each document's winning edit would add, remove or change on write-back.

    Values are compared as JSON, ignoring whitespace, escaping and key order; 1.0 equals 1.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    winners = writes.select_winning_edits(_get_pushed_edits(gateway)).filter(
        "NOT deleted"
    )
    return documents.diff_fields(winners, gateway.records)
