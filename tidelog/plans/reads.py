"""Jobs that serve document lookups by id and by revision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, isnotnull, lit, struct, transform

from tidelog import defaults
from tidelog.functions import json_values
from tidelog.functions.ids import to_local_id
from tidelog.operators import links, local_docs, reads, responses
from tidelog.operators.requests import (
    REQUEST_KEY,
    explode_requests,
    explode_offered_revs,
    well_formed,
)
from tidelog.plans.requests import serve_route
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize


def _look_up_keys(gateway: Gateway, requests: DataFrame) -> DataFrame:
    keys = reads.explode_requested_ids(requests)
    return reads.all_docs(
        requests, gateway.records_around(keys), gateway.history_around(keys)
    )


def _look_up_pairs(gateway: Gateway, requests: DataFrame) -> DataFrame:
    pairs = reads.explode_requested_revs(requests)
    return reads.bulk_get(
        pairs, gateway.records_around(pairs), gateway.history_around(pairs)
    )


def revs_diff(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the revisions offered by replicas that are missing from the log, in request order.

    Returns one row per request and id, and writes one JSON response per request.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        history = gateway.history_around(explode_offered_revs(requests))
        diffs = materialize(reads.revs_diff(requests, history))
        output.json("responses", responses.revs_diff_responses(requests, diffs))
        return diffs.select("request_id", "id", *TENANT_KEY, "offered", "missing")

    return serve_route(gateway, output, "_revs_diff", handle_requests)


def all_docs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve `_all_docs` requests with each document's current record and revision.

    Returns one row per request and id that has both, and writes one JSON response per request.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        docs = materialize(_look_up_keys(gateway, requests))
        output.json("responses", responses.all_docs_responses(requests, docs))
        return docs.select(
            "request_id", "id", *TENANT_KEY, "rev", "last_update", "body", "total_rows"
        )

    return serve_route(gateway, output, "_all_docs", handle_requests)


def nest_all_docs(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one nested row per `_all_docs` request, with `total_rows` and `rows` sorted by id."""
    gateway = Gateway(spark, input_dir, store_dir)
    requests = materialize(
        well_formed(gateway.registered("sync_requests"), "_all_docs")
    )
    docs = _look_up_keys(gateway, requests)
    nested = responses.collect_request_items(
        requests, docs, struct("id", "rev", "body")
    )
    return nested.selectExpr(
        *REQUEST_KEY, "bigint(size(items)) AS total_rows", "items AS rows"
    )


def bulk_get(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve `_bulk_get` requests with the record if the rev is current, or a not-found error.

    Returns one row per request and distinct (id, rev) pair, and writes the responses as JSON.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        results = materialize(_look_up_pairs(gateway, requests))
        groups = reads.group_by_document(results)
        output.json("responses", responses.bulk_get_responses(groups), keep_nulls=False)
        return results.select(
            "request_id", "id", "rev", *TENANT_KEY, "ok", "error", "reason", "body"
        )

    return serve_route(gateway, output, "_bulk_get", handle_requests)


def nest_bulk_get(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve `_bulk_get` requests with one result array per document, the served revision first."""
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        results = _look_up_pairs(gateway, requests)
        groups = materialize(reads.group_by_document(results))
        output.json("responses", responses.bulk_get_responses(groups), keep_nulls=False)
        fields = ("rev", "body", "error", "reason")
        docs = transform("docs", lambda doc: struct(*[doc[f].alias(f) for f in fields]))
        return groups.select("request_id", "id", *TENANT_KEY, docs.alias("docs"))

    return serve_route(gateway, output, "_bulk_get", handle_requests)


def answer_bulk_get(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one JSON `reply` per `_bulk_get` request, including empty requests."""
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        results = _look_up_pairs(gateway, requests)
        replies = responses.bulk_get_replies(requests, reads.group_by_document(results))
        results_json = json_values.to_json_text("results", keep_nulls=False)
        replies = materialize(replies.withColumn("results", results_json))
        lines = replies.select(
            json_values.to_json_with_raw_member(
                struct(*REQUEST_KEY), "results", "results"
            )
        )
        lines.write.text(output.path("responses"))
        reply = concat(lit('{"results":'), "results", lit("}"))
        return replies.select(*REQUEST_KEY, "served", "not_found", reply.alias("reply"))

    return serve_route(gateway, output, "_bulk_get", handle_requests)


def get_local_docs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up the latest version of the local document for each `_local` request."""
    gateway = Gateway(spark, input_dir, store_dir)
    output = Output(spark, output_dir)

    def handle_requests(requests: DataFrame) -> DataFrame:
        keys = requests.select(*REQUEST_KEY, to_local_id("arguments").alias("id"))
        results = local_docs.get_local_docs(keys, gateway.local_docs)
        output.json(
            "responses",
            responses.local_doc_responses(results.filter("rev IS NOT NULL")),
        )
        return results.select(
            *REQUEST_KEY, "id", isnotnull("rev").alias("found"), "rev", "doc"
        )

    return serve_route(gateway, output, "_local", handle_requests)


def split_local_keys(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify `_all_docs` keys as local or replicated, and look up the local documents."""
    gateway = Gateway(spark, input_dir, store_dir)
    keys = explode_requests(gateway.requests, "_all_docs")
    return local_docs.split_local_keys(keys, gateway.local_docs).select(
        "request_id", "item_index", *DOCUMENT_KEY, "is_local", "local_id", "rev", "doc"
    )


def fetch_by_keys(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fetch the record for each distinct document in `_all_docs` and `_bulk_get` requests."""
    gateway = Gateway(spark, input_dir, store_dir)
    items = explode_requests(gateway.requests, "_all_docs", "_bulk_get")
    return reads.fetch_by_keys(items, gateway.records_around(items))


def fetch_linked_records(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    link_members: Sequence[str] = defaults.LINK_MEMBERS,
) -> DataFrame:
    """Fetch the requested records and all transitively linked records, with their minimum `hops`.

    A partial replica loaded from the result has every record that its own records link to.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    root_keys = explode_requests(gateway.requests, "_all_docs")
    reachable_keys = links.reachable(
        root_keys, links.extract_links(gateway.records, link_members)
    )
    return reachable_keys.join(gateway.records, DOCUMENT_KEY)


def filter_current_revs(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Filter the requested revisions to current ones, since only those need a body fetched."""
    gateway = Gateway(spark, input_dir, store_dir)
    pairs = materialize(
        reads.explode_requested_revs(well_formed(gateway.requests, "_bulk_get"))
    )
    return reads.filter_current_revs(pairs, gateway.history_around(pairs)).select(
        pairs.columns
    )


def unserved_requests(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the requested revisions that can't be served, with the reason for each."""
    gateway = Gateway(spark, input_dir, store_dir)
    pairs = materialize(
        reads.explode_requested_revs(well_formed(gateway.requests, "_bulk_get"))
    )
    records = gateway.records_around(pairs)
    history = gateway.history_around(pairs)
    return reads.unserved_requests(pairs, records, history)
