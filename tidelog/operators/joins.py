"""Joins and aggregations that handle heavily skewed keys."""

from collections.abc import Iterable
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidelog.functions.expressions import is_true
from tidelog.sources.scratch import materialize

# Flag column that marks a keyed change as a delete.
REMOVED_COLUMN = "_removed"

# At most 16 MB of key hashes are broadcast, unless this setting overrides the limit.
MAX_BROADCAST_KEYS_SETTING = "spark.tidelog.maxBroadcastKeys"
_DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

# Bloom filter sizing: keys per 64-bit word, and bits that each key sets within a single word.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 3

# Estimated size, in hashes, of a row with a few key columns. Used to check the broadcast limit.
_HASHES_PER_ROW = 8

# The hottest keys get one salt per `_ROWS_PER_SALT` rows. Their salt counts are broadcast.
_ROWS_PER_SALT = 1_000
_MAX_SALTS = 50_000
_MAX_SALTED_KEYS = 10_000

# Approximate number of rows from each side per grid cell in a many-to-many join.
_GRID_CELL_SIZE = 128

# Cached row counts, so that later steps on the same batch don't have to count it again.
row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table.

    Spark broadcasts the table if its measured size is small, and otherwise splits the skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which isn't the case
    for a side that was just grouped by the same keys. Adding the key hash to the join keys gives
    each side its own shuffle, and lets the sort compare a number before it compares strings.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def fan_out_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Perform a salted inner join in which each row matches many rows of the table.

    Spark detects skew from a join's input size, but here the cost is in the output. Rows with the
    hottest keys are therefore salted, and the matching table rows are replicated once per salt.
    """
    key_hash = xxhash64(*keys).alias("_hot_key")
    required_salts = least(ceil(count("*") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    skewed_keys = (
        rows.groupBy(key_hash).agg(required_salts.alias("_salts")).filter("_salts > 1")
    )
    hot_keys = broadcast(
        skewed_keys.orderBy(desc("_salts"), "_hot_key").limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "_hot_key", "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    # Broadcasting either side would put all of a key's salts back into one task.
    return lookup_join(
        salted_rows, replicated_table.hint("merge"), [*keys, "_salt"], "inner"
    ).drop("_salt")


def many_to_many_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Perform an inner join in which a key may have many rows on both sides.

    Each key's cross product is split into a grid of small cells, distributed over a fixed number
    of partitions. Spark would otherwise coalesce those partitions, because their input is small.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(keys).agg(ceil(count("*") / _GRID_CELL_SIZE).alias(name))

    grids = count_buckets(left, "_down").join(count_buckets(right, "_across"), keys)
    cell_key = ["_down", "_across"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_cell(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            lookup_join(df, grids, keys, "inner")
            .withColumn(hash_axis, pmod(xxhash64(*df.columns), hash_axis))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
            .repartition(num_partitions, *keys, *cell_key)
        )

    right_cells = partition_by_cell(right, "_across", "_down").hint("merge")
    return (
        partition_by_cell(left, "_down", "_across")
        .join(right_cells, [*keys, *cell_key])
        .drop(*cell_key)
    )


def prefilter_by_keys(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Prefilter a large table, keeping at least every row whose key occurs in `rows`.

    If `rows` is small enough, its key hashes are broadcast and the table is filtered during the
    scan. Otherwise the table is returned unfiltered, since filtering would cost an extra shuffle.
    """
    if _counted(rows) > _max_broadcast_keys(rows):
        return table
    key_hashes = broadcast(rows.select(xxhash64(*keys).alias("_wanted")))
    return table.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def sift(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Like `prefilter_by_keys`, but for any number of `rows`; the Bloom filter allows false positives."""
    return (
        flag_candidates(table, rows, keys, "_is_wanted")
        .filter("_is_wanted")
        .drop("_is_wanted")
    )


def flag_candidates(
    table: DataFrame, rows: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Add a flag column that is true if the key occurs in `rows`, with occasional false positives.

    The table is checked against a broadcast Bloom filter to avoid shuffling it. Once the filter
    reaches its maximum size, more rows only increase the false positive rate.
    """
    num_words = min(
        _counted(rows) // _KEYS_PER_WORD + 1, _max_broadcast_keys(rows) // 2
    )
    if not num_words:
        return table.withColumn(flag_col, lit(True))
    key_hash = xxhash64(*keys).alias("_bloom_hash")
    word_index = pmod(shiftright("_bloom_hash", 6 * _BITS_PER_KEY), lit(num_words))
    bit_offsets = (
        f"int(shiftright(_bloom_hash, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bitmask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    words = rows.select(key_hash).groupBy(word_index.alias("_bloom_word"))
    bloom = broadcast(words.agg(bit_or(bitmask).alias("_bloom_bits")))
    probed = table.select("*", key_hash).join(
        bloom, word_index == col("_bloom_word"), "left"
    )
    all_bits_set = is_true(bitmask.bitwiseAND(col("_bloom_bits")) == bitmask)
    return probed.withColumn(flag_col, all_bits_set).drop(
        "_bloom_hash", "_bloom_word", "_bloom_bits"
    )


def materialize_keys(rows: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame of keys, with a broadcast hint if it fits the limit."""
    materialized = materialize(rows)
    can_broadcast = materialized.count() * _HASHES_PER_ROW < _max_broadcast_keys(
        materialized
    )
    return broadcast(materialized) if can_broadcast else materialized


def _max_broadcast_keys(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    return int(conf.get(MAX_BROADCAST_KEYS_SETTING, str(_DEFAULT_MAX_BROADCAST_KEYS)))


def _counted(rows: DataFrame) -> int:
    if rows not in row_count_cache:
        row_count_cache[rows] = rows.count()
    return row_count_cache[rows]


def get_top_row_per_group(
    rows: DataFrame, keys: list[str], rank: Column | str, *aggs: Column
) -> DataFrame:
    """Return the row with the highest `rank` in each group, plus any extra group aggregates.

    Unlike a window function, this partially aggregates skewed groups before the shuffle.
    """
    value_cols = [f"`{name}`" for name in rows.columns if name not in keys]
    top_rows = rows.groupBy(keys).agg(
        max_by(struct(*value_cols), rank).alias("_top"), *aggs
    )
    return top_rows.select(*keys, "_top.*", *top_rows.columns[len(keys) + 1 :])


def merge_changes(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Apply one change per key: delete the row if `REMOVED_COLUMN` is true, otherwise upsert it."""
    columns = [f"`{name}`" for name in table.columns]
    unchanged = table.join(changes.select(key), key, "left_anti").select(columns)
    return unchanged.unionByName(changes.filter(~col(REMOVED_COLUMN)).select(columns))


def drop_noop_changes(
    table: DataFrame, changes: DataFrame, key: list[str]
) -> DataFrame:
    """Drop keyed changes that upsert an identical row or delete a row that doesn't exist."""
    values = struct(*_comparable_columns(table.drop(*key)))
    existing = prefilter_by_keys(table, changes, key).select(
        *key, values.alias("_held")
    )
    is_noop = when(~col(REMOVED_COLUMN), values).eqNullSafe(col("_held"))
    return changes.join(existing, key, "left").filter(~is_noop).drop("_held")


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the keys of the groups whose rows differ between two tables with the same columns.

    Sums 64-bit row hashes per group, negating those on the right, so only partial sums are shuffled.
    """
    columns = _comparable_columns(left)
    digest = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
    signed_digests = left.select(*keys, digest.alias("_digest")).union(
        right.select(*keys, -digest)
    )
    checksum_diffs = signed_digests.groupBy(keys).agg(
        F.sum("_digest").alias("_balance")
    )
    return checksum_diffs.filter("_balance != 0").select(keys)


def _comparable_columns(table: DataFrame) -> list[Column]:
    """Return the columns with nested types as JSON, as Spark can't compare maps and skips nulls in hashes."""
    micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": f"{micros_format}XXXXX",
        "timestampNTZFormat": micros_format,
    }

    def to_comparable(name: str, dtype: str) -> Column:
        return (
            to_json(f"`{name}`", json_options).alias(name)
            if "<" in dtype
            else col(f"`{name}`")
        )

    return [to_comparable(name, dtype) for name, dtype in table.dtypes]


def increment_totals(totals: DataFrame, deltas: DataFrame, key: list[str]) -> DataFrame:
    """Return updated totals for the keys in `deltas`. Both inputs have one row of numbers per key."""
    combined = totals.join(deltas, key, "left_semi").unionByName(deltas)
    return combined.groupBy(key).agg(
        *[F.sum(c).alias(c) for c in deltas.columns if c not in key]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
