"""Conversions between the rows of typed tables and schemaless JSON bodies, for any schema."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    col,
    element_at,
    forall,
    is_variant_null,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidelog.functions import json_values
from tidelog.functions.expressions import is_true
from tidelog.functions.timestamps import format_iso, json_to_timestamp, to_utc_ntz


def column_named(name: str) -> Column:
    """A column by its exact name, even one with a point or a backtick in it."""
    return col("`" + name.replace("`", "``") + "`")


def to_canonical_json(fields: list[StructField]) -> Column:
    """The given columns as a JSON object whose text is the same for equal rows.

    Members follow the order of the schema and map entries that of their keys. Nulls are written
    at every depth, and times in UTC without trailing zeros.
    """
    members = [
        _canonicalize(column_named(f.name), f.dataType).alias(f.name) for f in fields
    ]
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def _canonicalize(value: Column, kind: DataType) -> Column:
    match kind:
        case TimestampType():
            return _canonicalize(to_utc_ntz(value), TimestampNTZType())
        case TimestampNTZType():
            return format_iso(value)
        case ArrayType():
            return transform(
                value, lambda element: _canonicalize(element, kind.elementType)
            )
        case StructType():
            fields = [
                _canonicalize(value[f.name], f.dataType).alias(f.name) for f in kind
            ]
            return when(value.isNotNull(), struct(*fields))
        case MapType():
            keys = array_sort(map_keys(value))
            return map_from_arrays(
                transform(
                    keys, lambda key: _canonicalize(key, kind.keyType).cast("string")
                ),
                transform(
                    keys,
                    lambda key: _canonicalize(element_at(value, key), kind.valueType),
                ),
            )
    return value


class ConversionResult(NamedTuple):
    """A JSON value converted to a column type, and whether that was possible."""

    value: Column
    fits: Column


def convert_json_value(value: Column, kind: DataType) -> ConversionResult:
    """Convert a parsed JSON value to a column type without coercion or loss.

    A null or absent value fits every type. Members that a struct lacks are ignored.
    """
    converted, parts_fit = _convert(value, kind)
    missing = value.isNull() | is_variant_null(value)
    return ConversionResult(
        converted, missing | is_true(converted.isNotNull() & parts_fit)
    )


def _convert(value: Column, kind: DataType) -> ConversionResult:
    match kind:
        case ArrayType():
            elements = value.try_cast("array<variant>")
            return ConversionResult(
                transform(
                    elements,
                    lambda item: convert_json_value(item, kind.elementType).value,
                ),
                forall(
                    elements,
                    lambda item: convert_json_value(item, kind.elementType).fits,
                ),
            )
        case MapType(keyType=StringType()):
            members = json_values.as_object(value)
            return ConversionResult(
                transform_values(
                    members,
                    lambda _, item: convert_json_value(item, kind.valueType).value,
                ),
                forall(
                    map_values(members),
                    lambda item: convert_json_value(item, kind.valueType).fits,
                ),
            )
        case StructType():
            members = json_values.as_object(value)
            fields = {
                f.name: convert_json_value(members[f.name], f.dataType) for f in kind
            }
            row = struct(*[field.value.alias(name) for name, field in fields.items()])
            all_fit = reduce(and_, [field.fits for field in fields.values()])
            return ConversionResult(when(members.isNotNull(), row), all_fit)
    return ConversionResult(_convert_scalar(value, kind), lit(True))


def _convert_scalar(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType():
            return json_values.as_string(value)
        case BooleanType():
            return json_values.as_boolean(value)
        case IntegralType():
            return _cast_if_matches(
                json_values.as_number_literal(value), r"-?\d+", kind
            )
        case DecimalType():
            within_scale = rf"-?\d+(\.\d{{0,{kind.scale}}}0*)?"
            return _cast_if_matches(
                json_values.as_number_literal(value), within_scale, kind
            )
        case FloatType() | DoubleType():
            return json_values.as_number_literal(value).try_cast(kind)
        case DateType():
            return _cast_if_matches(
                json_values.as_string(value), r"\d{4}-\d\d-\d\d", kind
            )
        case TimestampType():
            return json_to_timestamp(value)
        case TimestampNTZType():
            return to_utc_ntz(json_to_timestamp(value))
    raise TypeError(
        f"JSON values can't be written to a column of type {kind.simpleString()}"
    )


def _cast_if_matches(text: Column, pattern: str, kind: DataType) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))
