"""Convert schemaless records to typed columns, one per top-level field and value kind.

A field whose kind changes gets a second column instead of a wider type, so no value is coerced.
The kinds are 'string', 'boolean', 'integer' (64-bit, written without a fraction or exponent),
'double' (other numbers) and 'json' (arrays and objects, serialized as text).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    is_variant_null,
    lit,
    lower,
    map_filter,
    regexp_replace,
    sha2,
    struct,
    substring,
    transform_values,
    when,
)

from tidelog.functions import ids, json_values
from tidelog.functions.expressions import bind
from tidelog.operators.joins import lookup_join
from tidelog.schemas import DOCUMENT_KEY

SPARK_TYPE_BY_KIND = {
    "string": "string",
    "boolean": "boolean",
    "integer": "long",
    "double": "double",
    "json": "string",
}

ROW_KEY = ["collection", *DOCUMENT_KEY]
FIXED_COLUMNS = [*ROW_KEY, "arrival_no", "last_update"]
COLUMN_KEY = ["collection", "field", "kind"]


class TypedColumn(NamedTuple):
    name: str
    field: str
    kind: str


def parse_typed_members(record: Column | str) -> Column:
    """Parse a record's non-null fields into a map from field name to `kind` and `text`."""

    def typed_struct(kind: Column | str, text: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("text"))

    def parse_number(literal: Column) -> Column:
        is_integer = literal.rlike(r"\A-?\d+\z") & literal.try_cast("long").isNotNull()
        return typed_struct(when(is_integer, "integer").otherwise("double"), literal)

    def parse_value(value: Column) -> Column:
        return bind(
            json_values.json_type(value),
            lambda kind: when(
                kind == "number", parse_number(json_values.as_number_literal(value))
            )
            .when(
                kind.isin("array", "object"),
                typed_struct("json", json_values.to_json_text(value)),
            )
            .otherwise(typed_struct(kind, value.cast("string"))),
        )

    fields = json_values.without_members(
        json_values.parse_object(record), "id", "last_update"
    )
    non_null = map_filter(
        fields, lambda _, value: value.isNotNull() & ~is_variant_null(value)
    )
    return transform_values(non_null, lambda _, value: parse_value(value))


def with_members(polls: DataFrame) -> DataFrame:
    """Add `collection` and `members` (from `parse_typed_members`) to valid polled rows."""
    members = parse_typed_members("record")
    return polls.withColumns({"collection": ids.collection("id"), "members": members})


def column_name(field: Column, kind: Column) -> Column:
    """Build the name `<field>_<kind>`, with a hash suffix unless the field is a plain lowercase name.

    Spark and most catalogs treat column names as case-insensitive and dots as path separators.
    """
    sanitized = substring(regexp_replace(lower(field), "[^a-z0-9]+", "_"), 1, 40)
    digest = when(
        (sanitized != field) | (field == ""), substring(sha2(field, 256), 1, 16)
    )
    return concat_ws("_", sanitized, kind, digest)


def infer_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """List each `collection`, `field` and `kind` in `with_members` output, with its column `name`."""
    members = rows.select(
        "collection", *extra_cols, explode("members").alias("field", "value")
    )
    distinct_fields = members.select(
        "collection", "field", "value.kind", *extra_cols
    ).distinct()
    return distinct_fields.withColumn("name", column_name(col("field"), col("kind")))


def to_typed_rows(rows: DataFrame, columns: Sequence[TypedColumn]) -> DataFrame:
    """Convert the output of `with_members` to rows with the given typed columns."""

    def extract_value(column: TypedColumn) -> Column:
        member = col("members")[column.field]
        return when(member["kind"] == column.kind, member["text"]).cast(
            SPARK_TYPE_BY_KIND[column.kind]
        )

    return rows.select(
        *FIXED_COLUMNS,
        *[extract_value(column).alias(column.name) for column in columns],
    )


def unpivot_to_cells(
    table: DataFrame, catalog: DataFrame, columns: Sequence[TypedColumn]
) -> DataFrame:
    """Unpivot each typed row to one row per column of its collection, with the value in `<kind>_value`."""
    names = {
        kind: [column.name for column in columns if column.kind == kind]
        for kind in SPARK_TYPE_BY_KIND
    }
    indices = [
        array_position(lit(["", *names[kind]]), col("name")) - 2
        for kind in SPARK_TYPE_BY_KIND
    ]
    indexed_catalog = catalog.withColumn("place", greatest(*indices).cast("int"))
    by_kind = [
        array(names[k]).cast(f"array<{SPARK_TYPE_BY_KIND[k]}>").alias(k)
        for k in SPARK_TYPE_BY_KIND
    ]
    cells = lookup_join(
        table.select(*ROW_KEY, *by_kind), indexed_catalog, ["collection"], "inner"
    )
    values = [
        when(col("kind") == k, get(k, "place")).alias(f"{k}_value")
        for k in SPARK_TYPE_BY_KIND
    ]
    return cells.select(
        *DOCUMENT_KEY, "field", "kind", "collection", "added_on", *values
    )
