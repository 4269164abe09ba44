"""Helpers that avoid re-evaluating expensive expressions.

Catalyst inlines an expression wherever it is used, including in pushed-down filters, so a JSON
string would otherwise be parsed again for every field access.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    inline,
    lit,
    ltrim,
    octet_length,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and projections reuse instead of recomputing."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_cols))))


def coalesce_zero(column: Column | str) -> Column:
    """Cast a count or position to bigint, replacing nulls (e.g. from an outer join) with 0."""
    return coalesce(column, lit(0)).cast("long")


def is_true(flag: Column | str) -> Column:
    """Return the boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def parse_unsigned_long(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits, which always fits a bigint; otherwise return null."""
    only_digits = ltrim(text, lit("0123456789")) == ""
    return when(only_digits & octet_length(text).between(1, 18), text.try_cast("long"))
