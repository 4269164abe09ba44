"""Pseudorandom numbers derived from a row's key, deterministic across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, conv, lit, sha2, substring

from tidelog.functions.expressions import bind

RANDOM_RANGE = 1 << 32


def seeded_random_ints(key: Column, seed: int, count: int) -> Column:
    """Return an array of `count` (at most eight) pseudorandom integers below `RANDOM_RANGE`.

    The values are the leading 32-bit words of the SHA-256 digest of `<seed>:<key>`. A null key is
    treated as an empty string.
    """

    def digest_to_ints(digest: Column) -> Column:
        hex_words = [substring(digest, 8 * i + 1, 8) for i in range(count)]
        return array([conv(hex_word, 16, 10).cast("long") for hex_word in hex_words])

    return bind(
        sha2(concat_ws("", lit(f"{seed}:"), key.cast("string")), 256), digest_to_ints
    )
