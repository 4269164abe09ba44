"""Compact, mergeable sketches used in place of full log scans."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    expr,
    from_json,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    unix_date,
    unix_micros,
    xxhash64,
)

from tidelog.functions.expressions import is_true
from tidelog.functions.timestamps import to_utc_date
from tidelog.operators.joins import lookup_join
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY, TENANT_KEY

# A theta sketch retains the 2^13 smallest hashes. It is exact up to that many ids, then within ~1%.
# Unlike HyperLogLog, its estimate depends only on the set of ids, not on input order or duplicates.
_THETA_LOG_ENTRIES = 13

_QUANTILE_ACCURACY = 10_000

# Number of tasks that partially merge frequent-items sketches before the final single-task merge.
_MERGE_GROUPS = 64

# Each Bloom filter block has four 64-bit words and holds 16 revs, each setting 2 bits per word.
# This costs 2.5 bytes per rev, including the block index, for a false positive rate of about 0.15%.
_FILTER_WORDS = [f"word_{index}" for index in range(4)]
_REVS_PER_BLOCK = 16


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Compute a `revisions` count and a theta `sketch` of ids per tenant and UTC date."""
    daily_groups = log.filter("last_update IS NOT NULL").groupBy(
        *TENANT_KEY, to_utc_date("last_update").alias("update_date")
    )
    # Hash the ids first, because the sketch would otherwise ignore an empty id.
    sketch = theta_sketch_agg(xxhash64("id"), _THETA_LOG_ENTRIES)
    return daily_groups.agg(count("*").alias("revisions"), sketch.alias("sketch"))


def active_documents(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct id counts from `build_daily_sketches` output."""
    weekly_window = (
        Window.partitionBy(TENANT_KEY)
        .orderBy(unix_date("update_date"))
        .rangeBetween(-6, 0)
    )
    weekly_sketch = theta_union_agg("sketch", _THETA_LOG_ENTRIES).over(weekly_window)
    return sketches.select(
        *TENANT_KEY,
        "update_date",
        "revisions",
        theta_sketch_estimate("sketch").alias("documents_day"),
        theta_sketch_estimate(weekly_sketch).alias("documents_week"),
    )


def compute_capture_delays(polls: DataFrame, log: DataFrame) -> DataFrame:
    """Compute per-application quantiles of the seconds from an unlogged change to its first poll."""
    change_key = [*DOCUMENT_KEY, "last_update"]
    first_seen = polls.groupBy(change_key).agg(F.min("polled_at").alias("seen_at"))
    unlogged = first_seen.join(
        log.select(change_key).distinct(), change_key, "left_anti"
    )
    delay_seconds = (unix_micros("seen_at") - unix_micros("last_update")) / 1e6
    quantiles = percentile_approx(delay_seconds, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return unlogged.groupBy("appid").agg(
        count("*").alias("changes"),
        *[
            quantiles[index].alias(f"p{p}_seconds")
            for index, p in enumerate((50, 90, 99))
        ],
        F.max(delay_seconds).alias("max_seconds"),
    )


def hot_tenants(log: DataFrame, min_share: float) -> DataFrame:
    """Return all tenants with at least `min_share` of the log's rows, and none below half of that.

    A frequent-items sketch with m counters has a maximum error of 3.5/m of all rows, which here is
    `min_share` / 8. The sketch size depends only on `min_share`, and no log rows are shuffled.
    """
    num_counters = ceil(28 / min_share)
    top_k = ceil(2 / min_share)
    tenant_json = to_json(array(*TENANT_KEY))
    partial_sketches = log.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("part")
    ).agg(
        call_function("approx_top_k_accumulate", tenant_json, lit(num_counters)).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that an empty log, which has no sketch to estimate from, yields no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr("approx_top_k_combine(sketch)").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
    )
    key_values = from_json("item", "array<string>")
    return estimates.filter(
        col("count") >= 0.75 * min_share * col("total_rows")
    ).select(
        *[key_values[index].alias(name) for index, name in enumerate(TENANT_KEY)],
        col("count").alias("estimated_rows"),
        "total_rows",
    )


def count_filter_blocks(row_count: int) -> int:
    """Return the number of blocks `build_revision_bloom_filter` needs for `row_count` log rows."""
    return max(1, ceil(row_count / _REVS_PER_BLOCK))


def build_revision_bloom_filter(log: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter of the logged revs, as a table with one row per block.

    The filter scales to any size because it is built with an aggregation and probed with a join.
    """
    return log.groupBy(_bloom_block_index(num_blocks)).agg(
        *[bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
    )


def probe_bloom_filter(
    revs: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `maybe_logged` from the revision Bloom filter. False means the rev is definitely absent."""
    word_matches = [
        col(word).bitwiseAND(mask) == mask for word, mask in _bloom_bit_masks().items()
    ]
    probed = lookup_join(
        revs.select("*", _bloom_block_index(num_blocks)), bloom_filter, ["block"]
    )
    return probed.select(
        *revs.columns, is_true(least(*word_matches)).alias("maybe_logged")
    )


def _bloom_block_index(num_blocks: int) -> Column:
    return pmod(xxhash64(*REVISION_KEY), lit(num_blocks)).alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Return a rev's two-bit mask per word. Each bit position comes from six bits of a second hash."""
    salted_hash = xxhash64(lit("bits"), *REVISION_KEY)

    def build_mask(index: int) -> Column:
        position = shiftright(salted_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: build_mask(2 * i).bitwiseOR(build_mask(2 * i + 1))
        for i, word in enumerate(_FILTER_WORDS)
    }
