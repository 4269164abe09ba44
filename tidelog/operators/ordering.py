"""Skew-resistant window functions over ordered groups of any size.

A standard window sends each group to a single task, and one tenant or document may account for a
third of a table. `over_groups` samples the rows, splits oversized groups into contiguous slices
and evaluates the window per slice. State that crosses slice boundaries, such as the number of
preceding rows, is computed from one summary row per slice. The table is still shuffled only once,
and sampling affects only the slice boundaries, never the result.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tidelog.functions.expressions import coalesce_zero
from tidelog.operators.joins import row_count_cache, union_by_name
from tidelog.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.tidelog.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Slice boundaries and summaries are broadcast, so these two limits cap the number of slices.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 50_000

_SAMPLES_PER_SLICE = 32


class WindowMeasure(NamedTuple):
    """A window function and the logic to combine its results across a group's slices."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    from_summaries: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a running integer sum that includes the current row and treats null as 0."""
    return _running_measure(
        F.sum,
        coalesce_zero(value),
        True,
        lambda local, carry: local + coalesce_zero(carry),
    )


def running_max(value: Column | str, inclusive: bool = True) -> WindowMeasure:
    """Return a running maximum that ignores nulls and includes the current row if `inclusive`."""
    return _running_measure(F.max, value, inclusive, greatest)


def running_min(value: Column | str) -> WindowMeasure:
    """Return a running minimum that ignores nulls and includes the current row."""
    return _running_measure(F.min, value, True, least)


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct, null for a group's first row."""
    return _offset_measure(lag, max_by, struct(*columns))


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct, null for a group's last row."""
    return _offset_measure(lead, min_by, struct(*columns))


def _running_measure(
    total: Callable, value: Column | str, inclusive: bool, merge: Callable
) -> WindowMeasure:
    start = Window.unboundedPreceding
    end = 0 if inclusive else -1
    return WindowMeasure(
        within_slice=lambda window: total(value).over(window.rowsBetween(start, end)),
        summary=lambda _: total(value),
        from_summaries=lambda summary, window: total(summary).over(
            window.rowsBetween(start, -1)
        ),
        merge=merge,
    )


def _offset_measure(
    offset_fn: Callable, boundary_agg: Callable, row: Column
) -> WindowMeasure:
    return WindowMeasure(
        within_slice=offset_fn(row).over,
        summary=lambda sort_key: boundary_agg(row, sort_key),
        from_summaries=lambda summary, window: offset_fn(summary).over(window),
        merge=coalesce,
    )


def over_groups(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    drawn_from: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order`.

    `order` should be unique within a group, because ties are never split across slices. If `rows`
    is expensive to compute, set `drawn_from` to a cheaper table whose groups are at least as large.
    Group sizes are then estimated from that table, and `rows` is computed only once.
    """
    budget = _slice_budget(rows)
    slice_size = _estimate_slice_size(
        rows if drawn_from is None else drawn_from, keys, budget
    )
    if slice_size is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: m.within_slice(window) for name, m in measures.items()}
        )

    if drawn_from is not None:
        rows = materialize(rows)
    sort_key = struct(*order)
    boundaries = _compute_slice_boundaries(rows, keys, sort_key, slice_size, budget)
    sliced = _assign_slices(rows, boundaries, keys, sort_key, budget)
    carryover = _compute_slice_carryover(
        sliced.filter("_is_cut"), keys, sort_key, measures
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.withColumns(
            {name: m.within_slice(window) for name, m in measures.items()}
        )
        .join(broadcast(carryover), [*keys, "_slice"], "left")
        .select(
            *rows.columns,
            *[
                m.merge(col(n), col(f"_carried_{n}")).alias(n)
                for n, m in measures.items()
            ],
        )
    )


def _slice_budget(rows: DataFrame) -> int:
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(_SLICES_PER_PARTITION * num_tasks, _MAX_SLICES)


def _estimate_slice_size(rows: DataFrame, keys: list[str], budget: int) -> float | None:
    """Estimate a slice size that fits the largest groups in `budget`, or None if all are small.

    Only the `budget` largest groups can exceed this size, so the rest do not need to be split.
    """
    min_rows = _min_slice_rows(rows)
    group_sizes = _estimate_largest_groups(rows, keys, min_rows, budget)
    return max(min_rows, sum(group_sizes.values()) / budget) if group_sizes else None


def build_group_size_filters(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Build filters that separate the groups that may need slicing, if any, from the rest.

    Consecutive `over_groups` calls on the same keys share one shuffle unless a group is sliced.
    Running them on each subset separately limits the repeated shuffles to the large groups.
    """
    large_groups = _estimate_largest_groups(
        rows, keys, _min_slice_rows(rows) // 4, _slice_budget(rows)
    )
    if not large_groups:
        return [lit(True)]
    is_large = xxhash64(*keys).isin(*large_groups)
    return [is_large, ~is_large]


def _min_slice_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )


def _estimate_largest_groups(
    rows: DataFrame, keys: list[str], threshold: int, limit: int
) -> dict[int, float]:
    """Return estimated row counts, by key hash, for the `limit` largest groups above `threshold`."""
    if row_count_cache.get(rows, threshold + 1) <= threshold:
        return {}
    fraction = min(1.0, _SAMPLES_PER_SLICE / _min_slice_rows(rows))
    sample_counts = rows.select(keys).sample(fraction, seed=0).groupBy(keys).count()
    sizes = sample_counts.filter(col("count") > threshold * fraction).select(
        xxhash64(*keys), "count"
    )
    return {
        key: count / fraction for key, count in sizes.orderBy(desc("count")).take(limit)
    }


def _compute_slice_boundaries(
    rows: DataFrame, keys: list[str], sort_key: Column, slice_size: float, budget: int
) -> DataFrame:
    """Compute the ascending sort keys at which to split each large group.

    The result is materialized so that retried tasks use the same boundaries.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_size)
    step = int(min(slice_size, _SAMPLES_PER_SLICE))
    samples = sort_array(collect_list(sort_key))
    boundaries = F.filter(samples, lambda _, index: (index > 0) & (index % step == 0))
    groups = rows.sample(fraction, seed=1).groupBy(keys).agg(boundaries.alias("_cuts"))
    return materialize(
        groups.filter(size("_cuts") > 0).orderBy(-size("_cuts")).limit(budget)
    )


def _assign_slices(
    rows: DataFrame,
    boundaries: DataFrame,
    keys: list[str],
    sort_key: Column,
    budget: int,
) -> DataFrame:
    """Add `_slice`, the count of the group's boundaries at or before each row, by binary search."""
    sliced = rows.join(broadcast(boundaries), keys, "left").withColumn("_slice", lit(0))
    for power in range(budget.bit_length(), -1, -1):
        candidate = col("_slice") + (1 << power)
        should_advance = try_element_at("_cuts", candidate) <= sort_key
        slice_index = when(should_advance, candidate).otherwise(col("_slice"))
        # The explode prevents Catalyst from inlining each step into the next three times.
        sliced = sliced.withColumn("_slice", explode(array(slice_index)))
    return sliced.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: list[str],
    sort_key: Column,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the value carried over from the group's other slices, per slice and measure."""
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *[measure.summary(sort_key).alias(name) for name, measure in measures.items()]
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    return summaries.select(
        *keys,
        "_slice",
        *[
            m.from_summaries(col(n), window).alias(f"_carried_{n}")
            for n, m in measures.items()
        ],
    )


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    keys: list[str],
    order: list[str],
    written: bool = False,
) -> DataFrame:
    """Join each probe row to the maximum history row in its group at or before it in `order`.

    History rows are compared left to right on the columns outside `keys` and `order`. Those columns
    are added to the result and are null when there is no match. The inputs are unioned and sorted
    rather than joined pairwise, so the work is linear in the group size. The union is read several
    times, so it is materialized first unless `written` marks the inputs as already materialized.
    """
    value_columns = [name for name in history.columns if name not in (*keys, *order)]
    events = union_by_name(
        [
            history.select(*keys, *order, struct(*value_columns).alias("_row")),
            # History rows have a null `_probe` and sort first. The hash lets tied probes span slices.
            probes.withColumn("_probe", xxhash64(*probes.columns)),
        ]
    )
    events = events if written else materialize(events)
    matched = over_groups(events, keys, [*order, "_probe"], _match=running_max("_row"))
    return matched.filter(isnotnull("_probe")).select(*probes.columns, "_match.*")
