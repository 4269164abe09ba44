"""Additive schema evolution: columns can be added at any depth, but cannot change type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tidelog.functions.typed_json import column_named


class TypeConflictError(ValueError):
    """Raised when a column has different types in two versions of a schema."""


def merge_types(existing: DataType, incoming: DataType, path: str) -> DataType:
    """Merge two types recursively, appending new `incoming` fields after the `existing` ones.

    Field names are case-insensitive, as in Spark. `path` identifies the field in error messages.
    """
    match existing, incoming:
        case StructType(), StructType():
            fields = {field.name.lower(): field for field in existing}
            for field in incoming:
                base_field = fields.get(field.name.lower(), field)
                merged_type = merge_types(
                    base_field.dataType, field.dataType, f"{path}.{base_field.name}"
                )
                fields[field.name.lower()] = StructField(base_field.name, merged_type)
            return StructType(list(fields.values())).toNullable()
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_types(existing.elementType, incoming.elementType, f"{path}[]")
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                merge_types(existing.valueType, incoming.valueType, f"{path}[]"),
            )
    if existing != incoming:
        raise TypeConflictError(
            f"{path} is {existing.simpleString()} but comes as {incoming.simpleString()}"
        )
    return existing


def conform_to_schema(rows: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Project `rows` onto `schema`, dropping extra columns and filling missing ones with null."""
    merge_types(schema, rows.schema, path)
    source_columns = {name.lower() for name in rows.columns}
    columns = [
        (
            column_named(f.name)
            if f.name.lower() in source_columns
            else lit(None).cast(f.dataType)
        )
        for f in schema
    ]
    return rows.select(columns).toDF(*schema.names).to(schema.toNullable())
