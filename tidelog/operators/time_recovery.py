"""Fallback parsing for update timestamps that do not match the standard formats.

An application formats its timestamps consistently, so a tenant's unambiguous dates (25/02/2025)
determine how to parse its ambiguous ones (03/04/2025). If the order cannot be inferred, the value
stays null: a wrong guess would be logged as a change, while a quarantined row can be captured later.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    rpad,
    unix_micros,
    when,
)

from tidelog.functions.expressions import compute_once, is_true
from tidelog.functions.free_times import (
    DAY_FIRST,
    MONTH_FIRST,
    ORDERS,
    parse_timestamp_candidates,
)
from tidelog.functions.timestamps import micros_to_timestamp, to_micros
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.schemas import TENANT_KEY
from tidelog.sources.scratch import materialize

# Values of `reading` that indicate a successfully recovered timestamp.
RECOVERED_FORMATS = ("epoch", "free_form", *ORDERS)

# Matches epoch seconds, milliseconds, microseconds and nanoseconds for the years 2001 to 2286.
_EPOCH_PATTERN = r"\A[1-9]\d{9}(?:\.\d+|(?:\d{3}){0,3})\z"

# Clock skew or a missing time zone can put a timestamp this far ahead of the poll that observed it.
_FUTURE_TOLERANCE = timedelta(days=1)


def recover_times(polls: DataFrame) -> DataFrame:
    """Fill null `last_update` values in `parse_polls_with_time_text` output and add a parse status.

    The status, `reading`, is 'standard' if the value was already set. Recovered values are 'epoch'
    (quoted or in a sub-second unit), 'free_form' (an unambiguous date), or 'day_first'/'month_first'
    (inferred from the tenant's other dates). The value stays null if the order cannot be inferred
    ('ambiguous'), it is over a day after its poll ('future'), or parsing fails ('unreadable').

    Each row is parsed once, and only ambiguous rows are joined to their tenant's date order.
    """
    unparsed = when(isnull("last_update"), col("time_text"))
    epoch = when(
        unparsed.rlike(_EPOCH_PATTERN), rpad(replace(unparsed, lit(".")), 16, "0")
    )
    candidates = parse_timestamp_candidates(when(col("kind") == "text", unparsed))
    parsed = compute_once(polls, epoch=epoch.try_cast("long"), free=candidates)
    parsed = materialize(parsed.select(*polls.columns, "epoch", "free.*"))

    is_ambiguous = is_true(col(DAY_FIRST) != col(MONTH_FIRST))
    ambiguous_rows = lookup_join(
        parsed.filter(is_ambiguous), infer_date_orders(parsed), TENANT_KEY
    )
    date_order = col("date_order")
    resolved_micros = coalesce(
        *[when(date_order == name, col(name)) for name in ORDERS]
    )
    micros = when(is_ambiguous, resolved_micros).otherwise(coalesce("epoch", *ORDERS))
    rows = compute_once(
        union_by_name([parsed.filter(~is_ambiguous), ambiguous_rows]),
        found=micros_to_timestamp(micros),
    )

    rows = rows.withColumn("reading", _parse_status(is_ambiguous))
    recovered_time = when(col("reading").isin(*RECOVERED_FORMATS), col("found"))
    filled = rows.withColumn("last_update", coalesce("last_update", recovered_time))
    return filled.select(*polls.columns, "reading")


def infer_date_orders(parsed: DataFrame) -> DataFrame:
    """Infer each tenant's `date_order` from dates valid in only one order, if they all agree."""
    unambiguous_rows = parsed.filter(isnull(DAY_FIRST) != isnull(MONTH_FIRST))
    observed_order = when(isnull(MONTH_FIRST), DAY_FIRST).otherwise(MONTH_FIRST)
    consistent_order = when(
        F.min(observed_order) == F.max(observed_order), F.min(observed_order)
    )
    return (
        unambiguous_rows.groupBy(TENANT_KEY)
        .agg(consistent_order.alias("date_order"))
        .dropna()
    )


def _parse_status(is_ambiguous: Column) -> Column:
    micros_after_poll = unix_micros("found") - unix_micros("polled_at")
    return (
        when(isnotnull("last_update"), "standard")
        .when(micros_after_poll > to_micros(_FUTURE_TOLERANCE), "future")
        .when(is_ambiguous & isnull("date_order"), "ambiguous")
        .when(isnull("found"), "unreadable")
        .when(is_ambiguous, col("date_order"))
        .when(isnotnull("epoch"), "epoch")
        .otherwise("free_form")
    )
