"""Jobs that validate and parse the raw request log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidelog.operators import requests, tenants
from tidelog.operators.requests import ENVELOPE_COLUMNS, REQUEST_KEY
from tidelog.schemas import TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize


def open_resumable_output(
    gateway: Gateway, output_dir: str | None, route: str
) -> Output:
    """Open the output for a job that also commits, and so must be resumable if interrupted."""
    resume_key_parts = [
        route,
        gateway.store.folder.qualified(),
        gateway.inputs.fingerprint("sync_requests"),
    ]
    return Output(
        gateway.spark, output_dir, resumes="\n".join(map(str, resume_key_parts))
    )


def serve_route(
    gateway: Gateway,
    output: Output,
    route: str,
    handler: Callable[[DataFrame], DataFrame],
    *extra_columns: str,
) -> DataFrame:
    """Return the result of `handler` for a route's valid requests, and quarantine the rest.

    The handler receives the request key, typed `arguments` and `extra_columns` from the request log.
    """
    validated = materialize(
        requests.validate_route_requests(gateway.requests, gateway.registry, route)
    )
    is_valid = col("verdict") == "ok"
    results, _ = run_in_parallel(
        gateway.spark,
        lambda: handler(
            validated.filter(is_valid).select(*REQUEST_KEY, *extra_columns, "arguments")
        ),
        lambda: output.table(
            "quarantine", validated.filter(~is_valid).drop("arguments")
        ),
    )
    return results


def validate_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests and split them into `servable` (partitioned by route) and `quarantine`.

    `verdict` is 'unknown_route', 'unknown_tenant', 'malformed' or 'ok'. A single element with the
    wrong JSON type makes the whole request malformed.
    """
    gateway = Gateway(spark, input_dir)
    output = Output(spark, output_dir)
    validated = materialize(
        requests.validate_requests(gateway.requests, gateway.registry)
    )
    run_in_parallel(
        spark,
        lambda: output.table(
            "servable", validated.filter("verdict = 'ok'"), partition_by=["route"]
        ),
        lambda: output.table("quarantine", validated.filter("verdict != 'ok'")),
    )
    return validated.select(*REQUEST_KEY, "route", "copies", "verdict")


def resolve_tenants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each request's application endpoint in the registry, and flag unknown databases."""
    gateway = Gateway(spark, input_dir)
    request_keys = gateway.requests.select(REQUEST_KEY).distinct()
    resolved = tenants.resolve_tenants(request_keys, gateway.registry)
    return resolved.select(*REQUEST_KEY, col("registered").alias("found"), "endpoint")


def explode_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode read requests' id lists, revision maps and (id, rev) pairs into indexed rows."""
    request_log = Gateway(spark, input_dir).requests
    items = requests.explode_requests(
        request_log, "_all_docs", "_bulk_get", "_revs_diff"
    )
    return items.select("request_id", "id", "item_index", *TENANT_KEY, "route", "rev")


def unpack_bulk_docs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw `_bulk_docs` requests into a `documents` table with id, rev and tombstone columns.

    Malformed requests are written to `quarantine`.
    """
    output = Output(spark, output_dir)
    parsed = materialize(
        requests.parse_requests(Gateway(spark, input_dir).requests, "_bulk_docs")
    )
    documents = requests.explode_pushed_documents(
        parsed.select(*ENVELOPE_COLUMNS, "arguments")
    ).select(
        "request_id",
        "doc_index",
        *TENANT_KEY,
        "new_edits",
        "id",
        "rev",
        "deleted",
        "members",
        "body",
    )
    written, _ = run_in_parallel(
        spark,
        lambda: output.table("documents", documents),
        lambda: output.table(
            "quarantine", parsed.filter("arguments IS NULL").drop("arguments")
        ),
    )
    return written
