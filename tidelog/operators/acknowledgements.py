"""Per-document acknowledgements for pushed batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
    when,
)

from tidelog.operators import writes
from tidelog.operators.joins import union_by_name
from tidelog.operators.local_docs import version_local_writes
from tidelog.operators.log import with_head
from tidelog.operators.ordering import asof_join
from tidelog.schemas import TENANT_KEY


def resolve_document_results(docs_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Add `route` and `error` (null if accepted) to the documents of `_bulk_docs` requests.

    `sent_rev` preserves the submitted revision. For stored local documents, `rev` is the newly
    assigned revision.
    """
    routed_df = writes.route_writes(docs_df).withColumn("sent_rev", col("rev"))
    local_df = version_local_writes(
        routed_df.filter("route = 'local'"), ["request_id", "doc_index"]
    )
    non_local_df = writes.with_save_errors(
        routed_df.filter("route != 'local'"), replies_df
    )
    non_local_error = (
        when(col("route") == "unauthorized", "unauthorized")
        .when(~writes.is_valid_document(), "invalid")
        .otherwise(col("error"))
    )
    local_error = when(~col("ok"), "invalid")
    return union_by_name(
        [
            local_df.withColumn("error", local_error),
            non_local_df.withColumn("error", non_local_error),
        ]
    )


def collect_batch_results(
    batches_df: DataFrame, doc_results_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Add `status` and per-document `results`, in document order, to each parsed request.

    Batches of edits that the application did not save get status 503 and null results.
    """
    result = struct(
        isnull("error").alias("ok"),
        "id",
        col("sent_rev").alias("rev"),
        "error",
        when(col("route") == "local", col("rev")).alias("new_rev"),
    )
    sorted_results = sort_array(
        collect_list(struct("doc_index", result.alias("result")))
    )["result"]
    batch_results_df = doc_results_df.groupBy("batch_id").agg(
        sorted_results.alias("results")
    )
    save_failed = ~col("arguments.new_edits") & (
        isnull("status") | (col("status") >= 400)
    )
    return (
        batches_df.join(batch_results_df, "batch_id", "left")
        .join(replies_df.select("batch_id", "status"), "batch_id", "left")
        .withColumns(
            {
                "status": when(save_failed, 503).otherwise(200),
                "results": when(~save_failed, coalesce("results", array())),
            }
        )
        .drop("arguments")
    )


def with_batch_last_seq(
    batches_df: DataFrame, entries_df: DataFrame, heads_df: DataFrame
) -> DataFrame:
    """Add `last_seq`, the tenant's latest sequence number as of each `batch_id` (inclusive)."""
    joined_df = asof_join(
        batches_df,
        entries_df.select(*TENANT_KEY, "batch_id", "seq"),
        TENANT_KEY,
        ["batch_id"],
    )
    last_seq = coalesce("seq", "head").alias("last_seq")
    return with_head(joined_df, heads_df).select(*batches_df.columns, last_seq)
