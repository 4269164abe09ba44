"""Parse free-form timestamps without a format pattern.

The time of day and time zone are extracted from anywhere in the string. After removing weekdays
and filler words, the remainder must be a year, a month and a day. Missing fields never default to
the current date, and strings with extra tokens are rejected, so parsing is deterministic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    get,
    isnotnull,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    size,
    split,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tidelog.functions.expressions import bind, coalesce_zero

# The two possible field orders for an ambiguous date such as 03/04/2025.
DAY_FIRST, MONTH_FIRST = ORDERS = ("day_first", "month_first")

# English month names; prefixes of three or more letters also match.
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# UTC offsets in hours for email header (RFC 5322) and continental European time zone names.
_ZONE_OFFSET_HOURS = {
    **{"z": 0, "ut": 0, "utc": 0, "gmt": 0},
    **{
        "est": -5,
        "edt": -4,
        "cst": -6,
        "cdt": -5,
        "mst": -7,
        "mdt": -6,
        "pst": -8,
        "pdt": -7,
    },
    **{"wet": 0, "west": 1, "cet": 1, "cest": 2, "eet": 2, "eest": 3},
}
_ZONE_PATTERN = "|".join(_ZONE_OFFSET_HOURS)

# Regex replacements that add separators to compact formats and strip a comment after an offset.
_NORMALIZATION_RULES = [
    (r"(?U)\s+", " "),
    (r"\A ?(\d{4})(\d\d)(\d\d)[t ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1-$2-$3 $4:$5:$6"),
    (r"\A ?(\d{4})(\d\d)(\d\d)[t ]?(\d\d)(\d\d)(?!\d)", "$1-$2-$3 $4:$5"),
    (r"\A ?(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3"),
    (r"(?<=\d)t(?=\d)|(?<=/\d{4}):|(?<=[+-]\d{4}) \([^()]*\) ?\z", " "),
]

_TIME_PATTERN = (
    r"\A(?<before>[^|]*?)(?<![\d:+-])(?<hour>\d\d?)"
    r"(?::(?<minute>[0-5]\d)(?::(?<second>[0-5]\d)(?:[.,](?<fraction>\d++))?)?|(?= ?[ap]\.?m\b))"
    r"(?![\d:])(?: ?(?<half>[ap])\.?m\b\.?)?"
    rf"(?<year> \d{{4}}(?= (?:[+-]|(?:{_ZONE_PATTERN})\b)))?(?: ?(?<zone>{_ZONE_PATTERN})\b)?"
    r"(?: ?(?<sign>[+-])(?<hours>[01]?\d|2[0-3])(?::?(?<minutes>[0-5]\d))?(?!\d))?"
    r"(?<after>[^|]*)\z"
)
_FIELDS = (
    "before hour minute second fraction half year zone sign hours minutes after".split()
)

_FILLER_PATTERN = (
    r"\b(?:(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tues?|wed|thu|thurs?|fri|sat|sun"
    r"|at|of|on|the)\b|(?<=\d)(?:st|nd|rd|th)\b"
)

# No real timestamp is longer than this, and regex matching on long invalid input would be slow.
_MAX_CHARS = 200

_MICROS_PER_SECOND = 1_000_000


def parse_timestamp_candidates(text: Column) -> Column:
    """Parse a string in each of the `ORDERS`, returning a struct of epoch microseconds.

    The candidates are equal if the month is named or the year comes first. A candidate is null if
    its date is invalid, and both are null if the string is unparseable. The time zone defaults to
    UTC and the time to midnight. `GMT+0100` is UTC+1, and two-digit years map to 1969-2068.
    """
    normalized = lower(when((length(text) <= _MAX_CHARS) & ~text.contains("|"), text))
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    # Without a time of day the pattern doesn't match, so the whole string becomes the first field.
    delimited = regexp_replace(
        normalized, _TIME_PATTERN, "|".join(f"${{{name}}}" for name in _FIELDS)
    )
    return bind(
        split(delimited, r"\|"), lambda groups: when(isnotnull(groups), _read(groups))
    )


def parse_free_form_micros(text: Column, order: str) -> Column:
    """Parse a string to epoch microseconds, trying `order` first; null if both orders fail."""
    return bind(
        parse_timestamp_candidates(text),
        lambda parsed: coalesce(*[parsed[o] for o in (order, *ORDERS)]),
    )


def _read(groups: Column) -> Column:
    fields = {name: get(groups, index) for index, name in enumerate(_FIELDS)}
    date_text = concat_ws(" ", fields["before"], fields["year"], fields["after"])
    cleaned = regexp_replace(date_text, _FILLER_PATTERN, " ")
    words = regexp_extract_all(cleaned, lit(r"[a-z]+|\d+|[^ ,./-]"), 0)
    parts = struct(
        bind(words, _parse_date_candidates).alias("days"),
        _micros_since_midnight(fields).alias("clock"),
    )

    def to_epoch_micros(parsed: Column) -> Column:
        return struct(
            [
                (parsed.days[o] * (86_400 * _MICROS_PER_SECOND) + parsed.clock).alias(o)
                for o in ORDERS
            ]
        )

    return bind(parts, to_epoch_micros)


def _micros_since_midnight(fields: dict[str, Column]) -> Column:
    """Return microseconds since midnight UTC on the parsed date, or null for an invalid time."""

    def get_number(name: str) -> Column:
        return coalesce_zero(fields[name].try_cast("long"))

    hour_24 = get_number("hour") % 12 + when(fields["half"] == "p", 12).otherwise(0)
    hour = when(
        fields["half"].isin("a", "p"), when(get_number("hour").between(1, 12), hour_24)
    )
    hour = hour.when(get_number("hour") < 24, get_number("hour"))

    zone_offsets = map_from_arrays(
        lit([*_ZONE_OFFSET_HOURS]), lit([*_ZONE_OFFSET_HOURS.values()])
    )
    abs_offset = 60 * get_number("hours") + get_number("minutes")
    utc_offset = when(fields["sign"] == "+", abs_offset).when(
        fields["sign"] == "-", -abs_offset
    )
    utc_offset = utc_offset.otherwise(
        60 * coalesce_zero(try_element_at(zone_offsets, fields["zone"]))
    )

    seconds = 60 * (60 * hour + get_number("minute") - utc_offset) + get_number(
        "second"
    )
    return seconds * _MICROS_PER_SECOND + coalesce_zero(
        rpad(fields["fraction"], 6, "0").try_cast("long")
    )


def _parse_date_candidates(words: Column) -> Column:
    """Parse three date tokens into days since the epoch for each of the `ORDERS`."""
    first, middle, last = (
        when(size(words) == 3, get(words, index)) for index in range(3)
    )
    century = when(length(last) != 2, "").when(last >= "69", "19").otherwise("20")
    year = concat(century, last)
    candidates = {
        DAY_FIRST: _to_epoch_days(year, middle, first),
        MONTH_FIRST: _to_epoch_days(year, first, middle),
    }
    named_month_date = when(
        concat(first, middle).rlike("[a-z]"), coalesce(*candidates.values())
    )
    return bind(
        coalesce(_to_epoch_days(first, middle, last), named_month_date),
        lambda unambiguous: struct(
            [coalesce(unambiguous, candidates[o]).alias(o) for o in ORDERS]
        ),
    )


def _to_epoch_days(year: Column, month: Column, day: Column) -> Column:
    month_number = find_in_set(
        left(month, lit(3)), lit(",".join(n[:3] for n in _MONTH_NAMES))
    )
    is_month_name = get(lit(_MONTH_NAMES), month_number - 1).startswith(month)
    date_text = concat_ws(
        "-",
        year,
        when(is_month_name, month_number.cast("string")).otherwise(month),
        day,
    )
    matched_date = regexp_extract(date_text, r"\A\d{4}-\d\d?-\d\d?\z", 0)
    return unix_date(matched_date.try_cast("date"))
