"""Responses in the replication protocol's nested schemas, one row per output JSON object.

A record whose body is not a JSON object is still served, as a metadata-only document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tidelog.functions import json_values
from tidelog.operators.documents import as_document, as_record
from tidelog.operators.requests import REQUEST_KEY
from tidelog.operators.writes import OPERATIONS
from tidelog.schemas import TENANT_KEY


def collect_request_items(
    requests: DataFrame, rows: DataFrame, item: Column
) -> DataFrame:
    """Return every request with a sorted, possibly empty list of its `items`."""
    items_by_request = rows.groupBy("request_id").agg(
        sort_array(collect_list(item)).alias("items")
    )
    joined = requests.select(REQUEST_KEY).join(items_by_request, "request_id", "left")
    return joined.withColumn("items", coalesce("items", array()))


def revs_diff_responses(requests: DataFrame, diffs: DataFrame) -> DataFrame:
    """Build one response per request, with `results` mapping each id to its `missing` revs."""
    entry = struct("id", struct("missing"))
    request_items = collect_request_items(requests, diffs, entry)
    return request_items.select(
        *REQUEST_KEY, map_from_entries("items").alias("results")
    )


def all_docs_responses(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Build one response per request: `offset`, `total_rows` and `rows` (id, key, value._rev, doc)."""

    def build_row(item: Column) -> Column:
        return struct(
            item.id.alias("id"),
            item.id.alias("key"),
            struct(item.rev.alias("_rev")).alias("value"),
            _record_to_document(item.id, item).alias("doc"),
        )

    request_items = collect_request_items(
        requests, documents, struct("id", "rev", "last_update", "body")
    )
    return request_items.select(
        *REQUEST_KEY,
        lit(0).alias("offset"),
        size("items").alias("total_rows"),
        transform("items", build_row).alias("rows"),
    )


def bulk_get_responses(grouped_results: DataFrame) -> DataFrame:
    """Build `docs` per request and id. Each entry sets `ok` or `error` and leaves the other null."""

    def build_entry(result: Column) -> Column:
        error = struct(
            "id", *[result[name].alias(name) for name in ("rev", "error", "reason")]
        )
        return struct(
            when(result.error.isNull(), _record_to_document(col("id"), result)).alias(
                "ok"
            ),
            when(result.error.isNotNull(), error).alias("error"),
        )

    return grouped_results.select(
        *REQUEST_KEY, "id", transform("docs", build_entry).alias("docs")
    )


def bulk_get_replies(requests: DataFrame, grouped_results: DataFrame) -> DataFrame:
    """Build one response per request, with `served` and `not_found` revision counts and `results`.

    `results` has one {id, docs} struct per id. Ids with a served revision sort first.
    """

    def build_result(group: Column) -> Column:
        def build_entry(result: Column) -> Column:
            error = struct(result.error.alias("error"), result.reason.alias("reason"))
            return struct(
                when(
                    result.error.isNull(), _record_to_document(group.id, result)
                ).alias("ok"),
                when(result.error.isNotNull(), error).alias("error"),
            )

        return struct(
            group.id.alias("id"), transform(group.docs, build_entry).alias("docs")
        )

    is_unserved = col("docs")[0].error.isNotNull().alias("unserved")
    rev_results = flatten("items.docs")
    not_found_count = size(array_compact(rev_results.error)).cast("long")
    return collect_request_items(
        requests, grouped_results, struct(is_unserved, "id", "docs")
    ).select(
        *REQUEST_KEY,
        (size(rev_results) - not_found_count).alias("served"),
        not_found_count.alias("not_found"),
        transform("items", build_result).alias("results"),
    )


def bulk_docs_responses(write_results: DataFrame) -> DataFrame:
    """Build each request's `results` or `error`, reporting the new revs of local documents."""

    def apply_new_rev(result: Column) -> Column:
        return result.withField("rev", coalesce(result.new_rev, result.rev)).dropFields(
            "new_rev"
        )

    error = when(isnull("results"), "save_failed").alias("error")
    return write_results.select(
        *REQUEST_KEY,
        "status",
        transform("results", apply_new_rev).alias("results"),
        error,
    )


def local_doc_responses(local_docs: DataFrame) -> DataFrame:
    """Return each request's local `doc` with its `_id` and `_rev` restored."""
    members = json_values.parse_object("doc")
    document = json_values.with_members(members, _id=col("id"), _rev=col("rev"))
    return local_docs.select(*REQUEST_KEY, document.alias("doc"))


def build_save_requests(bundles: DataFrame) -> DataFrame:
    """Build the `create`, `update` and `delete` record lists to send to each bundle's `endpoint`."""

    def build_record(write: Column) -> Column:
        return as_record(json_values.parse_object(write.body), write.id)

    operation_columns = [transform(op, build_record).alias(op) for op in OPERATIONS]
    return bundles.select(*TENANT_KEY, "bundle_no", "endpoint", *operation_columns)


def _record_to_document(document_id: Column, record: Column) -> Column:
    members = json_values.parse_object(record.body)
    return as_document(members, document_id, record.rev, record.last_update)
