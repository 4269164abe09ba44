"""Convert between application records and the documents that replicas exchange.

A record has an `id`. A document has `_id` instead, plus `_rev` and optionally `_deleted`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    map_zip_with,
    size,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from tidelog.functions import ids, json_values
from tidelog.functions.expressions import bind, compute_once, is_true
from tidelog.functions.timestamps import format_iso, to_utc_ntz
from tidelog.functions.typed_json import convert_json_value, to_canonical_json
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.sources.scratch import materialize

_METADATA_FIELDS = ("_id", "_rev", "_deleted")


def as_document(
    members: Column, document_id: Column, rev: Column, last_update: Column
) -> Column:
    """Convert a parsed body to a document. The given values override any already in the body."""
    timestamp = concat(format_iso(to_utc_ntz(last_update)), lit("Z"))
    return json_values.with_members(
        members, "id", _id=document_id, _rev=rev, last_update=timestamp
    )


def as_record(members: Column, document_id: Column) -> Column:
    """Convert a parsed body to an application record, adding `id` and dropping revision metadata."""
    return json_values.with_members(members, *_METADATA_FIELDS, id=document_id)


def split_document(members: Column) -> Column:
    """Split a parsed document into a struct of `id`, `rev`, `deleted` and the remaining `body`.

    The struct's `members` field is the number of top-level members in the body.
    """
    return bind(
        json_values.without_members(members, *_METADATA_FIELDS),
        lambda body: struct(
            json_values.as_string(members["_id"]).alias("id"),
            json_values.as_string(members["_rev"]).alias("rev"),
            is_true(json_values.as_boolean(members["_deleted"])).alias("deleted"),
            size(body).alias("members"),
            json_values.to_json_text(body).alias("body"),
        ),
    )


def to_documents(records: DataFrame) -> DataFrame:
    """Add the JSON document, `doc`, and its `members` count to records that have a `rev`.

    Both are null if the body isn't a JSON object.
    """
    document = bind(
        json_values.parse_object("body"),
        lambda body: when(
            body.isNotNull(),
            as_document(body, col("id"), col("rev"), col("last_update")),
        ),
    )
    return compute_once(records, document=document).select(
        *records.columns,
        array_size(map_keys("document")).alias("members"),
        json_values.to_json_text("document").alias("doc"),
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Replace `doc` with the `split_document` columns, which are null if it isn't a JSON object."""
    parts = bind(
        json_values.parse_object("doc"),
        lambda members: when(members.isNotNull(), split_document(members)),
    )
    return (
        compute_once(documents, parts=parts).select("*", "parts.*").drop("doc", "parts")
    )


def row_as_json(table: DataFrame) -> Column:
    """Serialize all columns of a typed table except the tenant key as a canonical JSON object."""
    return to_canonical_json(
        [field for field in table.schema if field.name not in TENANT_KEY]
    )


def union_table_changes(tables: dict[str, DataFrame], since: datetime) -> DataFrame:
    """Union the rows updated after `since` as JSON records. Each table needs `id` and `last_update`."""
    return union_by_name(
        table.filter(col("last_update") > lit(since)).select(
            *TENANT_KEY,
            lit(name).alias("table_name"),
            "id",
            "last_update",
            json_values.to_json_text(struct("*").dropFields(*TENANT_KEY)).alias(
                "record"
            ),
        )
        for name, table in tables.items()
    )


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add `typed`, the JSON `body` cast to the schema, and a `reason` for rows that don't conform."""
    members = col("members")
    converted = {
        field.name: convert_json_value(members[field.name], field.dataType)
        for field in schema
    }
    type_errors = [
        when(
            ~converted[field.name].fits,
            f"{field.name} is not {field.dataType.simpleString()}",
        )
        for field in schema
    ]
    reason = coalesce(when(members.isNull(), "body is not a JSON object"), *type_errors)
    return compute_once(rows, members=json_values.parse_object("body")).select(
        *rows.columns,
        struct(*[field.value.alias(name) for name, field in converted.items()]).alias(
            "typed"
        ),
        reason.alias("reason"),
    )


def diff_fields(edits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the top-level members 'added', 'removed' or 'changed', given one edit per document."""
    stored = records.select(*DOCUMENT_KEY, col("body").alias("stored_body"))
    pairs = compute_once(
        edits.join(stored, DOCUMENT_KEY).filter("body != stored_body"),
        new=json_values.parse_object("body"),
        old=json_values.parse_object("stored_body"),
    )
    changes = map_zip_with(
        "old",
        "new",
        lambda _, old, new: when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~json_values.json_equals(old, new), "changed"),
    )
    members = pairs.select(
        *DOCUMENT_KEY, "rev", explode(changes).alias("member_name", "change")
    )
    return members.filter("change IS NOT NULL").select(
        *DOCUMENT_KEY, "member_name", "rev", "change"
    )


def profile_schema(records: DataFrame) -> DataFrame:
    """Count records and tenants per collection, member name and JSON type."""
    body = json_values.parse_object("body", exact_numbers=False)
    types = transform_values(body, lambda _, value: json_values.json_type(value))
    # Emit an extra null-member row per object, so the same pass also computes the record totals.
    members = concat(map_entries(types), array(lit(None)))
    group_cols = ["collection", "member_name", "json_type"]
    counts = (
        records.select(
            *TENANT_KEY,
            ids.collection("id").alias("collection"),
            inline(members).alias("member_name", "json_type"),
        )
        .groupBy(group_cols)
        .agg(count("*").alias("records"), count_distinct(*TENANT_KEY).alias("tenants"))
    )
    counts = materialize(counts)
    totals = counts.filter("json_type IS NULL").select(
        "collection", col("records").alias("total")
    )
    return lookup_join(
        counts.filter("json_type IS NOT NULL"), totals, ["collection"]
    ).select(
        *group_cols,
        "records",
        "tenants",
        (col("records") / col("total")).alias("share"),
    )
