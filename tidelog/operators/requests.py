"""Request log deduplication, per-route validation and argument parsing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    map_values,
    posexplode,
    transform_values,
    when,
)

from tidelog import defaults
from tidelog.functions import json_values
from tidelog.functions.expressions import bind, compute_once, parse_unsigned_long
from tidelog.operators.documents import split_document
from tidelog.operators.joins import union_by_name
from tidelog.operators.tenants import Registry, mark_registered, resolve_tenants
from tidelog.schemas import TENANT_KEY

REQUEST_KEY = ["request_id", *TENANT_KEY]
ENVELOPE_COLUMNS = [*REQUEST_KEY, "replica", "received_at", "route"]
RAW_ARGUMENT_COLUMNS = ["since", "page_limit", "payload"]


def _parse_count_argument(name: str, default: int) -> Column:
    text = coalesce(name, lit(""))
    return when(text == "", default).otherwise(parse_unsigned_long(text))


def _struct_if_complete(**fields: Column) -> Column:
    """Return a struct of the fields, or null if any field is null."""
    row = F.struct(*[value.alias(name) for name, value in fields.items()])
    return bind(
        row,
        lambda struct: when(
            array_min(array(*[struct[f].isNotNull() for f in fields])), struct
        ),
    )


def _parse_page_arguments() -> Column:
    since = _parse_count_argument("since", 0)
    limit = _parse_count_argument("page_limit", defaults.PAGE_LIMIT)
    page = F.struct(since.alias("since"), limit.alias("page_limit"))
    return when(since.isNotNull() & limit.isNotNull(), page)


def _parse_string_array(value: Column) -> Column:
    return json_values.as_array(value, json_values.as_string)


def _parse_all_docs_payload() -> Column:
    payload = when(col("payload") != "", col("payload")).otherwise("[]")
    return _parse_string_array(json_values.parse(payload, exact_numbers=False))


def _parse_revs_diff_payload() -> Column:
    members = json_values.parse_object("payload", exact_numbers=False)
    revs_by_id = transform_values(members, lambda _, revs: _parse_string_array(revs))
    return bind(
        revs_by_id, lambda parsed: when(forall(map_values(parsed), isnotnull), parsed)
    )


def _parse_bulk_get_payload() -> Column:
    def parse_id_and_rev(element: Column) -> Column:
        return bind(
            json_values.as_object(element),
            lambda members: _struct_if_complete(
                id=json_values.as_string(members["id"]),
                rev=json_values.as_string(members["rev"]),
            ),
        )

    members = json_values.parse_object("payload", exact_numbers=False)
    return json_values.as_array(members["docs"], parse_id_and_rev)


def _parse_bulk_docs_payload() -> Column:
    def parse_document(element: Column) -> Column:
        return bind(
            json_values.as_object(element),
            lambda members: when(members.isNotNull(), split_document(members)),
        )

    def parse_batch(members: Column) -> Column:
        new_edits = members["new_edits"]
        return _struct_if_complete(
            new_edits=when(new_edits.isNull(), True).otherwise(
                json_values.as_boolean(new_edits)
            ),
            docs=json_values.as_array(members["docs"], parse_document),
        )

    return bind(json_values.parse_object("payload"), parse_batch)


# Each route's parser returns its typed arguments, or null if the request is malformed.
_ARGUMENT_PARSERS: dict[str, Callable[[], Column]] = {
    "info": lambda: lit(True),
    "_local": lambda: col("payload"),
    "_changes": _parse_page_arguments,
    "_revs_diff": _parse_revs_diff_payload,
    "_all_docs": _parse_all_docs_payload,
    "_bulk_get": _parse_bulk_get_payload,
    "_bulk_docs": _parse_bulk_docs_payload,
}
ROUTES = tuple(_ARGUMENT_PARSERS)


def with_arguments(requests: DataFrame, route: str) -> DataFrame:
    """Filter to one route and add typed `arguments`, which are null for malformed requests."""
    return compute_once(
        requests.filter(col("route") == route), arguments=_ARGUMENT_PARSERS[route]()
    )


def parse_requests(requests: DataFrame, route: str) -> DataFrame:
    """Deduplicate a route's requests and parse them using `with_arguments`.

    The log has at-least-once delivery, and duplicates are exact copies.
    """
    deduplicated = requests.filter(col("route") == route).dropDuplicates(["request_id"])
    return with_arguments(deduplicated, route)


def well_formed(requests: DataFrame, route: str) -> DataFrame:
    """Return a route's deduplicated, well-formed requests with their typed `arguments`."""
    parsed = parse_requests(requests, route)
    return parsed.filter("arguments IS NOT NULL").select(*ENVELOPE_COLUMNS, "arguments")


def validate_route_requests(
    requests: DataFrame, registry: DataFrame, route: str
) -> DataFrame:
    """Deduplicate a route's requests and add typed `arguments` and a validation `verdict`."""
    parsed = resolve_tenants(parse_requests(requests, route), registry)
    verdict = _validation_verdict(isnotnull("arguments"))
    return parsed.select(*ENVELOPE_COLUMNS, *RAW_ARGUMENT_COLUMNS, "arguments", verdict)


def validate_requests(requests: DataFrame, registry: Registry) -> DataFrame:
    """Deduplicate requests for all routes and add a `copies` count and a validation `verdict`."""
    deduplicated = requests.groupBy(*ENVELOPE_COLUMNS, *RAW_ARGUMENT_COLUMNS).agg(
        count("*").alias("copies")
    )
    is_well_formed = coalesce(
        *[
            when(col("route") == route, parser().isNotNull())
            for route, parser in _ARGUMENT_PARSERS.items()
        ]
    )
    return mark_registered(deduplicated, registry).select(
        *deduplicated.columns, _validation_verdict(is_well_formed)
    )


def _validation_verdict(is_well_formed: Column) -> Column:
    return (
        when(~col("route").isin(*ROUTES), "unknown_route")
        .when(~col("registered"), "unknown_tenant")
        .when(~is_well_formed, "malformed")
        .otherwise("ok")
        .alias("verdict")
    )


def feed_reads(requests: DataFrame) -> DataFrame:
    """Flatten parsed `_changes` arguments into numeric `since` and `page_limit` columns."""
    return requests.select("*", "arguments.*").drop("arguments")


def listed_ids(requests: DataFrame) -> DataFrame:
    """Explode parsed `_all_docs` requests into one row per `item_index` and `id`."""
    items = posexplode("arguments").alias("item_index", "id")
    return requests.select("*", items).drop("arguments")


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Explode parsed `_bulk_get` requests into one row per `item_index`, `id` and `rev`."""
    items = requests.select("*", posexplode("arguments").alias("item_index", "pair"))
    return items.select("*", "pair.*").drop("arguments", "pair")


def explode_offered_revs(requests: DataFrame) -> DataFrame:
    """Explode parsed `_revs_diff` requests into one row per `id`, with its list of `revs`."""
    return requests.select("*", explode("arguments").alias("id", "revs")).drop(
        "arguments"
    )


def offered_revs(requests: DataFrame) -> DataFrame:
    """Explode parsed `_revs_diff` requests into one row per `id`, `item_index` and `rev`."""
    items = posexplode("revs").alias("item_index", "rev")
    return explode_offered_revs(requests).select("*", items).drop("revs")


def explode_pushed_documents(requests: DataFrame) -> DataFrame:
    """Explode parsed `_bulk_docs` requests into one flattened document row per `doc_index`."""
    items = requests.select(
        "*",
        "arguments.new_edits",
        posexplode("arguments.docs").alias("doc_index", "doc"),
    )
    return items.select("*", "doc.*").drop("arguments", "doc")


def explode_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Explode well-formed requests for the given read routes into one row per listed id or rev."""
    explode_fns = {
        "_all_docs": listed_ids,
        "_bulk_get": requested_pairs,
        "_revs_diff": offered_revs,
    }
    return union_by_name(
        explode_fns[route](well_formed(requests, route)) for route in routes
    )
