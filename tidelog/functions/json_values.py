"""Strict and lossless access to schemaless JSON, built on Spark's VARIANT type.

Spark's parser needs two workarounds for documents that must replicate unchanged. It normalizes
numbers (9.0 becomes 9, a 40-digit integer a double), so `parse` encodes each number literal as a
tagged string and `to_json_text` restores it. It also ignores trailing content after the first
value, so `parse` checks that there is none. Parsed values are only valid within the job that
parsed them and are always persisted as text.

The accessors never coerce types: each returns null for a value of any other JSON type.
"""

from collections.abc import Callable
from secrets import token_urlsafe

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    instr,
    isnotnull,
    length,
    lit,
    ltrim,
    map_concat,
    map_filter,
    map_from_arrays,
    parse_json,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tidelog.functions.expressions import bind
from tidelog.functions.ids import strip_prefix

_OBJECT_SCHEMA = "map<string, variant>"

# Randomly generated per job and never persisted, so input strings can't spoof a tagged number.
_NUMBER_TAG = f"#{token_urlsafe(12)}#"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?=\s*+[,\]}}])'

# Spark options for reading and writing timestamps as ISO 8601 in UTC with microsecond precision.
TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse(text: Column | str, exact_numbers: bool = True) -> Column:
    """Parse a JSON string into a variant, returning null unless the whole string is valid JSON.

    Disabling `exact_numbers` makes parsing twice as fast, for callers that don't output numbers.
    """
    return _parse_as("variant", text, exact_numbers)


def parse_object(text: Column | str, exact_numbers: bool = True) -> Column:
    """Parse a JSON object into a map of its top-level fields; return null for any other input."""
    return _parse_as(_OBJECT_SCHEMA, text, exact_numbers)


def _parse_as(data_type: str, text: Column | str, exact_numbers: bool) -> Column:
    prefix = concat(lit("["), text, lit(","))
    if exact_numbers:
        prefix = regexp_replace(prefix, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    # A string won't contain its own hash, so the sentinel is at index 1 only for single-value input.
    sentinel = xxhash64(text)
    return bind(
        try_parse_json(concat(prefix, sentinel, lit("]"))),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "long") == sentinel,
            try_variant_get(pair, "$[0]", data_type),
        ),
    )


def to_json_text(value: Column | str, keep_nulls: bool = True) -> Column:
    """Serialize a struct, array or map to JSON, including parsed values nested at any depth.

    `keep_nulls` applies to struct fields only; nulls inside parsed values are always kept.
    """
    text = to_json(
        value, TIME_FORMATS | {"ignoreNullFields": str(not keep_nulls).lower()}
    )
    return regexp_replace(text, f'"{_NUMBER_TAG}({_NUMBER})"', "$1")


def to_json_with_raw_member(
    fields: Column, name: str, json_text: Column | str
) -> Column:
    """Serialize a struct with `to_json_text` and append a field whose value is already JSON."""
    return concat(to_json_prefix(fields, name), json_text, lit("}"))


def to_json_prefix(fields: Column, name: str) -> Column:
    """Serialize a struct with `to_json_text`, leaving the object open after an extra key `name`."""
    return regexp_replace(to_json_text(fields), r"\}\z", f',"{name}":')


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object'; null if missing."""
    scalar_type = when(
        value.cast("string").startswith(_NUMBER_TAG), "number"
    ).otherwise("string")
    return bind(
        substring_index(schema_of_variant(value), "<", 1),
        lambda variant_type: when(variant_type == "STRING", scalar_type)
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type.isNotNull(), "number"),
    )


def exact_member(text: Column | str, members: Column, name: str) -> Column:
    """Return a field at full precision from an object parsed without `exact_numbers`.

    Only numbers with an exponent or over 38 digits lose precision and require reparsing `text`.
    """
    is_inexact = schema_of_variant(members[name]) == "DOUBLE"
    return when(is_inexact, parse_object(text)[name]).otherwise(members[name])


def as_object(value: Column) -> Column:
    """Return a JSON object as a map from field names to values."""
    return value.try_cast(_OBJECT_SCHEMA)


def as_array(value: Column, converter: Callable[[Column], Column]) -> Column:
    """Apply `converter` to each element of a JSON array; return null if any result is null."""
    elements = transform(
        value.try_cast("array<variant>"), lambda element: converter(element)
    )
    return bind(elements, lambda x: when(forall(x, isnotnull), x))


def as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string."""
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return bind(text, lambda x: when(~x.startswith(_NUMBER_TAG), x))


def scalar_text(value: Column) -> Column:
    """Return a JSON string or number as text. The caller must check its `json_type`."""
    return replace(value.cast("string"), lit(_NUMBER_TAG))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def as_number_literal(value: Column) -> Column:
    """Return the original literal of a JSON number. Requires parsing with `exact_numbers`."""
    return strip_prefix(value.cast("string"), _NUMBER_TAG)


def split_number_literal(literal: Column) -> Column:
    """Split a number literal into `negative`, `digits` and `point`: +/-0.digits * 10^point.

    `digits` has no leading or trailing zeros, so equal values have equal parts, except for zero,
    whose digits are empty.
    """
    unsigned = ltrim(replace(literal, lit("E"), lit("e")), lit("-"))
    mantissa = substring_index(unsigned, "e", 1)
    exponent = when(
        unsigned.contains("e"), substring_index(unsigned, "e", -1)
    ).otherwise("0")
    digits = replace(mantissa, lit("."))
    leading_zeros = length(digits) - length(ltrim(digits, lit("0")))
    integer_digits = length(substring_index(mantissa, ".", 1))
    return struct(
        literal.startswith("-").alias("negative"),
        btrim(digits, lit("0")).alias("digits"),
        (exponent.try_cast("decimal(30, 0)") + (integer_digits - leading_zeros)).alias(
            "point"
        ),
    )


def json_equals(left: Column, right: Column) -> Column:
    """Check JSON equality, ignoring formatting and key order and comparing numbers by value."""
    return (to_json(left) == to_json(right)) | (
        _canonicalize(left) == _canonicalize(right)
    )


def _canonicalize(value: Column) -> Column:
    """Serialize a value with sorted keys, split it before each number and normalize the numbers."""

    def normalize_number(parts: Column) -> Column:
        normalized = concat_ws(":", parts.negative, parts.digits, parts.point)
        return when(parts.digits == "", "0").otherwise(normalized)

    def normalize_segment(segment: Column, index: Column) -> Column:
        number = bind(
            split_number_literal(substring_index(segment, '"', 1)), normalize_number
        )
        remainder = substr(segment, instr(segment, '"'))
        return when(index == 0, segment).otherwise(concat(number, remainder))

    return transform(split(to_json(value), f'"{_NUMBER_TAG}'), normalize_segment)


def without_members(members: Column | str, *names: str) -> Column:
    """Drop the named fields from a parsed object."""
    return map_filter(members, lambda name, _: ~name.isin(*names))


def with_members(members: Column | str, *drop_keys: str, **updates: Column) -> Column:
    """Drop `drop_keys` from a parsed object and set each field in `updates` to a string or null.

    A null input is treated as an empty object.
    """
    json_null = parse_json(lit("null"))
    values = [coalesce(text.cast("variant"), json_null) for text in updates.values()]
    update_map = map_from_arrays(lit(list(updates)), array(*values))
    return coalesce(
        map_concat(update_map, without_members(members, *drop_keys, *updates)),
        update_map,
    )
