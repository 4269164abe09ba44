"""Jobs that convert between typed rows, schemaless records and replicable documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from tidelog.functions.json_values import (
    parse_object,
    to_json_text,
    to_json_with_raw_member,
)
from tidelog.operators import documents, writes
from tidelog.operators.log import current_revisions
from tidelog.operators.requests import explode_pushed_documents, well_formed
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize
from tidelog.sources.tables import ensure_min_partitions


def to_documents(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export live records as JSON `documents` with their id, current revision and update time.

    Other fields pass through unchanged. Records whose body is not a JSON object go to `quarantine`.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)
    live_revs = (
        current_revisions(gateway.log).filter("NOT deleted").select(REVISION_KEY)
    )
    converted = documents.to_documents(
        gateway.records.join(live_revs, DOCUMENT_KEY, "left")
    )
    converted = materialize(
        converted.withColumn("body", when(isnull("doc"), col("body")))
    )
    exported = converted.filter("rev IS NOT NULL AND doc IS NOT NULL")
    invalid_records = converted.filter("doc IS NULL").select(
        *DOCUMENT_KEY, "last_update", "body"
    )
    json_lines = exported.select(
        to_json_with_raw_member(struct(*TENANT_KEY), "doc", "doc")
    )
    run_in_parallel(
        spark,
        lambda: json_lines.write.text(output.path("documents")),
        lambda: output.table("quarantine", invalid_records),
    )
    return exported.select(*REVISION_KEY, "members", "doc")


def from_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each edit in the raw push requests to a JSON application `record`.

    `_id` is renamed to `id`. The revision and tombstone flag are removed from the JSON and used to
    derive `op`.
    """
    pushed = explode_pushed_documents(
        well_formed(Gateway(spark, input_dir).requests, "_bulk_docs")
    )
    record = to_json_text(documents.as_record(parse_object("body"), col("id")))
    return writes.classify_writes(writes.extract_edits(pushed)).select(
        "request_id", "doc_index", *REVISION_KEY, "op", record.alias("record")
    )


def rows_to_json(
    spark: SparkSession, input_dir: str, table: str = "app_teams"
) -> DataFrame:
    """Serialize a typed table of any schema to JSON bodies; equal rows produce identical bytes."""
    rows = Gateway(spark, input_dir).table(table)
    return rows.select(*DOCUMENT_KEY, documents.row_as_json(rows).alias("body"))


def body_schema_profile(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile each collection's fields and JSON types to detect schema drift before mapping."""
    return documents.profile_schema(
        ensure_min_partitions(Gateway(spark, input_dir, store_dir).records)
    )
