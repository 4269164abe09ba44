"""Parsing and formatting of application update timestamps, and UTC date arithmetic.

All functions are independent of the session and system time zones.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    from_json,
    get,
    get_json_object,
    left,
    length,
    lit,
    pmod,
    replace,
    rpad,
    rtrim,
    struct,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from tidelog.functions import json_values
from tidelog.functions.expressions import bind, coalesce_zero
from tidelog.functions.free_times import ORDERS, parse_free_form_micros

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_MONTH = "|".join(_MONTHS)
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:[0-5]\d"

# Built-in formats: 2025-03-04T09:05:00.5-05:00, Tue, 04 Mar 2025 09:05:00 GMT and Mar 4 2025.
_ISO = rf"\A\d{{4}}-\d\d-\d\d(?:[T ]{_TIME}(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
_HTTP = rf"\A[A-Za-z]{{3}}, \d\d (?:{_MONTH}) \d{{4}} {_TIME} GMT\z"
_MONTH_FIRST = rf"\A(?:{_MONTH}) \d\d? \d{{4}}(?: {_TIME})?\z"

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def json_to_timestamp(value: Column) -> Column:
    """Convert a parsed JSON value to a timestamp, or null if it is invalid."""
    return parse_timestamp(json_values.json_type(value), json_values.scalar_text(value))


def parse_timestamp(
    json_type: Column, text: Column, formats: Sequence[str] = ()
) -> Column:
    """Parse a timestamp from a JSON value's type and text, returning null if it is invalid.

    Numbers are epoch seconds. Strings are tried against the built-in formats, then `formats` (see
    `parse_with_formats`). The time zone defaults to UTC and the time to midnight. Fractional
    seconds are truncated to microseconds.
    """
    micros = when(json_type == "number", _epoch_micros(text)).when(
        json_type == "string",
        when(text.rlike(_ISO), _iso_micros(text))
        .when(text.rlike(_HTTP), _named_month_micros(text, day=2, month=3, year=4))
        .when(
            text.rlike(_MONTH_FIRST), _named_month_micros(text, month=1, day=2, year=3)
        ),
    )
    if formats:
        fallback = parse_with_formats(when(json_type == "string", text), formats)
        micros = coalesce(micros, unix_micros(fallback))
    return micros_to_timestamp(micros)


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = F.filter(
        array(micros), lambda x: x.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS)
    )
    return timestamp_micros(get(in_range, 0))


def parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp with the first matching Spark datetime pattern; null if none matches.

    Uses Spark's JSON reader because its default time zone can be set to UTC. Pass `day_first` or
    `month_first` instead of a pattern to accept any free-form date, preferring that order.
    """
    json_text = to_json(struct(text.alias("at")))

    def parse_with_pattern(pattern: str) -> Column:
        if pattern in ORDERS:
            return micros_to_timestamp(parse_free_form_micros(text, pattern))
        return from_json(json_text, "at timestamp", _utc_format_options(pattern))["at"]

    return coalesce(*map(parse_with_pattern, formats))


def format_timestamp(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC with a datetime pattern, or as ISO 8601 for a free-form order."""
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX" if pattern in ORDERS else pattern
    return get_json_object(
        to_json(struct(timestamp.alias("at")), _utc_format_options(pattern)), "$.at"
    )


def _utc_format_options(pattern: str) -> dict[str, str]:
    return {
        "timestampFormat": pattern,
        "timeZone": "UTC",
        "enableDateTimeParsingFallback": "false",
    }


def _epoch_micros(literal: Column) -> Column:
    """Convert epoch seconds to microseconds by shifting digits; a double would lose precision."""

    def shift_decimal_point(seconds: Column) -> Column:
        width = seconds.point + 6
        magnitude = when((seconds.digits == "") | (width <= 0), 0).when(
            width <= 18, rpad(seconds.digits, width.cast("int"), "0").cast("long")
        )
        return magnitude * when(seconds.negative, -1).otherwise(1)

    return bind(json_values.split_number_literal(literal), shift_decimal_point)


def _iso_micros(text: Column) -> Column:
    offset = substring(text, -6, 6)
    has_offset = offset.like("+__:__") | offset.like("-__:__")
    offset_minutes = when(
        has_offset, offset.try_cast("interval hour to minute").cast("long")
    )
    local_time = (
        when(has_offset, left(text, length(text) - 6))
        .when(length(text) == 10, concat(text, lit(" 00:00:00")))
        .otherwise(rtrim(text, lit("Z")))
    )
    return _utc_micros(local_time) - coalesce_zero(offset_minutes) * 60_000_000


def _named_month_micros(text: Column, day: int, month: int, year: int) -> Column:
    """Parse a date from tokens at the given 1-based positions. The time follows the year."""
    padded_text = concat(text, lit(" 00:00:00"))

    def get_token(position: int) -> Column:
        return substring_index(substring_index(padded_text, " ", position), " ", -1)

    month_number = find_in_set(get_token(month), lit(",".join(_MONTHS)))
    date_text = concat_ws("-", get_token(year), month_number, get_token(day))
    return _utc_micros(concat_ws(" ", date_text, get_token(year + 1)))


def _utc_micros(local_time: Column) -> Column:
    return unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period (see `period_number`)."""
    return timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC date and time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_iso(timestamp_ntz: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ISO 8601, without trailing zeros in the fractional seconds."""
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))
