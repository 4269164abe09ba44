"""Document lookups by id and by revision.

Revisions are resolved first and bodies are joined last to minimize shuffling of the bodies.
Lists are only collected per request, so their size is bounded by the request's payload.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tidelog.functions import ids
from tidelog.functions.expressions import is_true
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.operators.log import get_document_states, history_of, unlogged
from tidelog.operators.requests import REQUEST_KEY, explode_offered_revs, offered_revs
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY


def get_requested_documents(items: DataFrame) -> DataFrame:
    """Return one row per requested document, with its count of distinct `requests`."""
    return items.groupBy(DOCUMENT_KEY).agg(
        count_distinct("request_id").alias("requests")
    )


def fetch_by_keys(items: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records for the documents from `get_requested_documents`."""
    return records.join(get_requested_documents(items), DOCUMENT_KEY)


def revs_diff(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the `offered` rev count and the `missing` revs per parsed `_revs_diff` request and id."""
    offered_counts = explode_offered_revs(requests).select(
        *REQUEST_KEY, "id", size("revs").alias("offered")
    )
    missing_revs = unlogged(offered_revs(requests), log).select(
        *REQUEST_KEY, "id", struct("item_index", "rev").alias("miss")
    )
    return (
        union_by_name([offered_counts, missing_revs])
        .groupBy(*REQUEST_KEY, "id")
        .agg(
            F.max("offered").cast("long").alias("offered"),
            sort_array(collect_list("miss"))["rev"].alias("missing"),
        )
    )


def _get_current_revs(log: DataFrame, items: DataFrame) -> DataFrame:
    states = get_document_states(history_of(log, items)).filter(
        "current_rev IS NOT NULL"
    )
    return states.select(*DOCUMENT_KEY, col("current_rev").alias("rev"))


def explode_requested_ids(requests: DataFrame) -> DataFrame:
    """Explode each parsed `_all_docs` request into one row per distinct replicated `id`."""
    requested_ids = requests.select(
        *REQUEST_KEY, explode(array_distinct("arguments")).alias("id")
    )
    return requested_ids.filter(ids.local_id("id").isNull())


def all_docs(requests: DataFrame, records: DataFrame, log: DataFrame) -> DataFrame:
    """Return each parsed `_all_docs` request's replicated ids that have a record and a current rev."""
    keys = explode_requested_ids(requests)
    matched = lookup_join(
        keys,
        _get_current_revs(log, keys).join(records, DOCUMENT_KEY),
        DOCUMENT_KEY,
        "inner",
    )
    return matched.withColumn(
        "total_rows", count("*").over(Window.partitionBy("request_id"))
    )


def explode_requested_revs(requests: DataFrame) -> DataFrame:
    """Explode each parsed `_bulk_get` request into one row per distinct (`id`, `rev`) pair."""
    return requests.select(*REQUEST_KEY, inline(array_distinct("arguments")))


def filter_current_revs(requested_revs: DataFrame, log: DataFrame) -> DataFrame:
    """Keep the rows whose `rev` is the document's current revision."""
    return lookup_join(
        requested_revs,
        _get_current_revs(log, requested_revs),
        REVISION_KEY,
        "left_semi",
    )


def bulk_get(
    requested_revs: DataFrame, records: DataFrame, log: DataFrame
) -> DataFrame:
    """Add an `ok` flag to each requested revision, with its record or an `error` and `reason`.

    The log stores no bodies, so only a current revision that still has a record can be served.
    """
    servable = (
        _get_current_revs(log, requested_revs)
        .join(records, DOCUMENT_KEY)
        .withColumn("ok", lit(True))
    )
    is_missing = isnull("ok")
    return lookup_join(requested_revs, servable, REVISION_KEY).withColumns(
        {
            "ok": ~is_missing,
            "error": when(is_missing, "not_found"),
            "reason": when(is_missing, "deleted"),
        }
    )


def group_by_document(results: DataFrame) -> DataFrame:
    """Collect `bulk_get` results into a `docs` list per request and id, served revision first."""
    result = struct("error", "rev", "reason", "last_update", "body")
    return results.groupBy(*REQUEST_KEY, "id").agg(
        sort_array(collect_list(result)).alias("docs")
    )


def unserved_requests(
    requested_revs: DataFrame, records: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the distinct revisions `bulk_get` cannot serve, with a `cause` and `requests` count."""
    request_counts = requested_revs.groupBy(REVISION_KEY).agg(
        count("*").alias("requests")
    )
    history = history_of(log, requested_revs)
    logged_revs = (
        history.select(REVISION_KEY).distinct().withColumn("logged", lit(True))
    )
    record_keys = records.select(*DOCUMENT_KEY, lit(True).alias("has_record"))
    states = get_document_states(history).join(record_keys, DOCUMENT_KEY, "left")
    cause = (
        when(isnull("last_logged"), "unknown_id")
        .when(isnull("logged"), "unknown_rev")
        .when(~col("rev").eqNullSafe(col("current_rev")), "not_current")
        .when(is_true("has_record"), None)
        .when(col("current_deleted"), "deleted")
        .otherwise("no_record")
    )
    joined = lookup_join(
        request_counts.join(logged_revs, REVISION_KEY, "left"), states, DOCUMENT_KEY
    )
    return joined.select(*REVISION_KEY, cause.alias("cause"), "requests").filter(
        "cause IS NOT NULL"
    )
