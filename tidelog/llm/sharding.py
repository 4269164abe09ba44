"""Shard assignment with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Shards populate a lookup table round-robin, each taking the next free slot in its own permutation
of the slots. Slot counts therefore differ by at most one between shards, and adding or removing a
shard reassigns few of the other shards' slots. Assigning a row costs one hash and one lookup in
the broadcast table, using only built-in Spark functions.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from tidelog.sources.output import Output

# Cap the lookup table size because it is broadcast. 100 slots per shard keep imbalance within 1%.
DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_003


def build_lookup_table(
    shard_ids: Iterable[int], num_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard ID for each slot, determined only by the set of shards and `num_slots`."""
    shard_ids = sorted(set(shard_ids))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % n == 0 for n in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(shard_ids) <= num_slots:
        raise ValueError(f"there must be between 1 and {num_slots} shards")
    table: list[int | None] = [None] * num_slots
    round_robin = cycle(
        [
            (shard_id, _iter_slot_permutation(shard_id, num_slots))
            for shard_id in shard_ids
        ]
    )
    for shard_id, permutation in islice(round_robin, num_slots):
        table[next(slot for slot in permutation if table[slot] is None)] = shard_id
    return table


def _iter_slot_permutation(shard_id: int, num_slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order.

    `num_slots` is prime, so any stride visits every slot.
    """
    quotient, offset = divmod(
        int.from_bytes(sha256(str(shard_id).encode()).digest()), num_slots
    )
    stride = 1 + quotient % (num_slots - 1)
    return ((offset + i * stride) % num_slots for i in range(num_slots))


def assign_shards(
    rows: DataFrame,
    key: Column | str,
    shard_ids: Iterable[int],
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `slot` and `shard` columns derived from each row's key, without a shuffle.

    Rows with the same key, including duplicates, go to the same shard, as do all rows with a null
    key. Other columns are ignored, and empty input produces empty output. Existing `slot` and
    `shard` columns are overwritten.
    """
    shard_by_slot = split(
        lit(",".join(map(str, build_lookup_table(shard_ids, num_slots)))), ","
    ).cast("array<int>")
    lookup_df = rows.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    hashed_df = rows.withColumn(
        "slot", pmod(xxhash64(key), num_slots).cast("int")
    ).drop("shard")
    sharded_df = hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    )
    return sharded_df.drop(lookup_df["slot"])


def write_shards(
    sharded_df: DataFrame, output: Output, name: str = "shards"
) -> DataFrame:
    """Write the result of `assign_shards` as Parquet partitioned by shard, and read it back.

    Rebalancing keeps the file count per shard low, while splitting shards skewed by a hot key
    across tasks.
    """
    path = output.path(name)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
