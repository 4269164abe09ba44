"""Parquet file layouts optimized for data skipping.

A layout writes rows to a new folder and reads any number of such folders as one table. When
`around` is given, a read returns all rows matching its keys and may also return others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.session import MAX_IN_FILTER_KEYS
from tidelog.sources.files import Location
from tidelog.sources.scratch import create_writer

TENANT_BUCKETS_SETTING = "spark.tidelog.tenantBuckets"
_DEFAULT_TENANT_BUCKETS = 8

# Defaults to the session's number of shuffle partitions.
DOCUMENT_BUCKETS_SETTING = "spark.tidelog.documentBuckets"

# Maximum number of document keys collected to the driver for predicate pushdown.
MAX_PUSHED_KEYS_SETTING = "spark.tidelog.maxPushedKeys"
_DEFAULT_MAX_PUSHED_KEYS = 10_000

# Below this table size, a full scan is faster than collecting a batch's keys.
MIN_LOOKUP_BYTES_SETTING = "spark.tidelog.minLookupBytes"
_DEFAULT_MIN_LOOKUP_BYTES = 16 << 20

# Parquet evaluates the whole filter per row group, so larger key sets are split across scans.
KEYS_PER_SCAN = 2_048

# A bucket is skewed if it is at least this many bytes and at least twice the average size.
HEAVY_BUCKET_BYTES_SETTING = "spark.tidelog.heavyBucketBytes"
_DEFAULT_HEAVY_BUCKET_BYTES = 256 << 20

# Large groups are split across write tasks in ranges of 2^16 consecutive `order` values.
_RUN_BITS = 16

# Maximum number of files per task when groups are written without a shuffle.
_MAX_FILES_PER_TASK = 16

# Row count and approximate size of a Parquet page. A lookup reads one page per key.
PAGE_ROWS = 256
_PAGE_BYTES = 8_000

_GROUP_BUCKET_COLUMN = "tenant_bucket"
_KEY_COLUMN = "document_key"
_HASH_COLUMN = "_document_hash"
_HASH_BITS = 44

# The id filter is pushed down only if no id exceeds this length.
_MAX_PUSHED_ID_BYTES = 1_000


def get_bloom_filter_options(column: str) -> dict[str, object]:
    """Return writer options that add a Bloom filter on `column` to each row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        # A false positive on any key in a batch reads the row group, so the default 1% is too high.
        f"parquet.bloom.filter.fpp#{column}": 0.0001,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.candidates.number": 11,
        f"parquet.enable.dictionary#{column}": False,
        # Keep the keys per row group within the capacity of a maximum-size Bloom filter.
        "parquet.block.size": 32 << 20,
    }


def _get_lookup_write_options(column: str) -> dict[str, object]:
    return get_bloom_filter_options(column) | {
        "parquet.page.row.count.limit": PAGE_ROWS
    }


def should_use_lookup(folders: list[Location]) -> bool:
    """Return whether the folders are large enough to prefer a key lookup over a full scan."""
    min_bytes = folders[0].spark.conf.get(
        MIN_LOOKUP_BYTES_SETTING, str(_DEFAULT_MIN_LOOKUP_BYTES)
    )
    return sum(folder.size() for folder in folders) >= int(min_bytes)


def push_down_id_filter(table: DataFrame, documents: DataFrame) -> DataFrame:
    """Prefilter `table` by document id. The result may include rows of other documents.

    If the ids are few and short enough, they are pushed down so that the scan can skip row groups
    using statistics, dictionaries or Bloom filters.
    """
    max_keys = min(_get_max_pushed_keys(table.sparkSession), KEYS_PER_SCAN)
    hex_id = when(octet_length("id") <= _MAX_PUSHED_ID_BYTES, F.hex("id"))
    ids = (
        documents.filter("id IS NOT NULL").select(hex_id).distinct().take(max_keys + 1)
    )
    if len(ids) > max_keys or (None,) in ids:
        return table
    literals = ", ".join(f"CAST(X'{hex_digits}' AS STRING)" for (hex_digits,) in ids)
    return table.filter(f"id IN ({literals})" if ids else "false")


def _get_max_pushed_keys(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_PUSHED_KEYS_SETTING, str(_DEFAULT_MAX_PUSHED_KEYS)))


@dataclass(frozen=True)
class Layout:
    """Default layout, with no partitioning or sorting."""

    def sized(self, spark: SparkSession) -> Layout:
        """Return this layout with its session-dependent settings resolved to fixed values."""
        return self

    def write(self, rows: DataFrame, folder: Location) -> None:
        create_writer(rows).parquet(folder.path)

    def write_gathered(self, rows: DataFrame, folder: Location) -> None:
        """Write rows that are already clustered by tenant in evenly sized partitions."""
        self.write(rows, folder)

    def read(
        self,
        schema: StructType,
        folders: list[Location],
        around: DataFrame | None = None,
    ) -> DataFrame:
        reader = folders[0].spark.read.schema(schema)
        return reader.parquet(*map(str, folders), recursiveFileLookup=True)

    def is_balanced(self, folders: list[Location]) -> bool:
        """Return whether the whole table can be scanned without significant task skew."""
        return True

    def described(self) -> dict:
        return {"kind": type(self).__name__} | asdict(self)

    @staticmethod
    def from_description(kind: str = "Layout", **fields: object) -> Layout:
        layouts = (Layout, Grouped, Hashed, ByDocument)
        return {layout_cls.__name__: layout_cls for layout_cls in layouts}[kind](
            **fields
        )


@dataclass(frozen=True)
class Grouped(Layout):
    """Layout for reading whole groups (tenants by default), sorted by the numeric `order` column.

    Groups are hash-partitioned into subfolders, and reads open only the matching partitions.
    """

    order: str
    by: Sequence[str] = tuple(TENANT_KEY)
    buckets: int = 0

    def sized(self, spark: SparkSession) -> Layout:
        configured_buckets = spark.conf.get(
            TENANT_BUCKETS_SETTING, str(_DEFAULT_TENANT_BUCKETS)
        )
        return replace(self, buckets=self.buckets or int(configured_buckets))

    def write(self, rows: DataFrame, folder: Location) -> None:
        sorted_df = (
            rows.withColumn(_GROUP_BUCKET_COLUMN, self._bucket())
            .withColumn("_run", shiftright(self.order, _RUN_BITS))
            .hint("rebalance", _GROUP_BUCKET_COLUMN, "_run")
            .drop("_run")
            .sortWithinPartitions(_GROUP_BUCKET_COLUMN, *self.by, self.order)
        )
        create_writer(sorted_df).partitionBy(_GROUP_BUCKET_COLUMN).parquet(folder.path)

    def write_gathered(self, rows: DataFrame, folder: Location) -> None:
        if [*self.by] == TENANT_KEY and self.buckets <= _MAX_FILES_PER_TASK:
            bucketed_df = rows.withColumn(_GROUP_BUCKET_COLUMN, self._bucket())
            create_writer(bucketed_df).partitionBy(_GROUP_BUCKET_COLUMN).parquet(
                folder.path
            )
        else:
            self.write(rows, folder)

    def read(
        self,
        schema: StructType,
        folders: list[Location],
        around: DataFrame | None = None,
    ) -> DataFrame:
        if around is None:
            return super().read(schema, folders)
        bucket_ids = sorted(
            bucket for (bucket,) in around.select(self._bucket()).distinct().collect()
        )
        # Spark prunes partitions automatically under one root folder, but not across several.
        reader = folders[0].spark.read.schema(
            _add_long_field(schema, _GROUP_BUCKET_COLUMN)
        )
        rows = reader.parquet(folders[0].path).filter(
            col(_GROUP_BUCKET_COLUMN).isin(bucket_ids)
        )
        pattern = f"{_GROUP_BUCKET_COLUMN}={{{','.join(map(str, bucket_ids))}}}"
        other_partitions = [
            match for folder in folders[1:] for match in (folder / pattern).matches()
        ]
        rows = rows.drop(_GROUP_BUCKET_COLUMN)
        return (
            rows.union(super().read(schema, other_partitions))
            if other_partitions
            else rows
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.by), lit(self.buckets))


@dataclass(frozen=True)
class Hashed(Layout):
    """Layout for document point lookups in a table that grows incrementally.

    Each folder is sorted by document key hash, and a small folder is a single file. For a small
    batch, the hashes are pushed down: Bloom filters skip non-matching row groups, and the column
    index narrows the read to one page per document. If a document can have many rows, `order` is
    a secondary sort key that lets several tasks write them.
    """

    order: Sequence[str] = ()

    def write(self, rows: DataFrame, folder: Location) -> None:
        sorted_df = rows.select(
            "*", xxhash64(*DOCUMENT_KEY).alias(_HASH_COLUMN)
        ).orderBy(_HASH_COLUMN, *self.order)
        create_writer(sorted_df).options(
            **_get_lookup_write_options(_HASH_COLUMN)
        ).parquet(folder.path)

    def read(
        self,
        schema: StructType,
        folders: list[Location],
        around: DataFrame | None = None,
    ) -> DataFrame:
        use_lookup = around is not None and should_use_lookup(folders)
        hashes = (
            _collect_pushdown_keys(around.select(xxhash64(*DOCUMENT_KEY)), folders)
            if use_lookup
            else None
        )
        if hashes is None:
            return super().read(schema, folders)
        rows = super().read(_add_long_field(schema, _HASH_COLUMN), folders)
        return _scan_in_batches(
            lambda batch: rows.filter(_build_key_predicate(_HASH_COLUMN, batch)), hashes
        ).drop(_HASH_COLUMN)


@dataclass(frozen=True)
class ByDocument(Layout):
    """Layout for shuffle-free processing by document and for point lookups without a full scan.

    Files are bucketed by document key, so Spark can group and join on it without a shuffle. They
    are sorted by a key with the bucket id in its high bits and a hash in its low bits. A small
    batch opens only its buckets' files. Its keys are pushed down: Parquet's Bloom filters skip row
    groups, and the column index narrows the read to one page per key. `order` is a secondary range
    partitioning key, so that a very long document history can be written by several tasks.
    """

    order: str
    buckets: int = 0

    def sized(self, spark: SparkSession) -> Layout:
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        configured_buckets = spark.conf.get(
            DOCUMENT_BUCKETS_SETTING, shuffle_partitions
        )
        return replace(self, buckets=self.buckets or int(configured_buckets))

    def write(self, rows: DataFrame, folder: Location) -> None:
        partitioned_df = rows.withColumn(_KEY_COLUMN, self._key()).repartitionByRange(
            _KEY_COLUMN, self.order
        )
        writer = (
            create_writer(partitioned_df)
            .options(**_get_lookup_write_options(_KEY_COLUMN))
            .bucketBy(self.buckets, DOCUMENT_KEY)
        )
        with _temp_table_name(rows.sparkSession) as table:
            writer.sortBy(_KEY_COLUMN).saveAsTable(
                table, "parquet", path=folder.qualified().path
            )

    def read(
        self,
        schema: StructType,
        folders: list[Location],
        around: DataFrame | None = None,
    ) -> DataFrame:
        spark = folders[0].spark
        parent = folders[0].qualified().path.rpartition("/")[0]
        pattern = f"{parent}/{{{','.join(folder.name for folder in folders)}}}"
        escaped_pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({_add_long_field(schema, _KEY_COLUMN).toNullable().toDDL()})"
                f" USING parquet CLUSTERED BY ({', '.join(DOCUMENT_KEY)}) SORTED BY ({_KEY_COLUMN})"
                f" INTO {self.buckets} BUCKETS LOCATION '{escaped_pattern}'"
            )
            rows = spark.table(table)
        keys = (
            None
            if around is None
            else _collect_pushdown_keys(around.select(self._key()), folders)
        )
        return (
            rows.drop(_KEY_COLUMN)
            if keys is None
            else _scan_in_batches(partial(self._scan_for, rows), keys)
        )

    def is_balanced(self, folders: list[Location]) -> bool:
        spark = folders[0].spark
        files_df = spark.read.load([folder.path for folder in folders], "binaryFile")
        bucket_sizes_df = files_df.groupBy(_parse_bucket_id("path")).agg(
            F.sum("length").alias("bytes")
        )
        max_bytes, total_bytes = bucket_sizes_df.agg(
            F.max("bytes"), F.sum("bytes")
        ).first()
        skew_threshold = spark.conf.get(
            HEAVY_BUCKET_BYTES_SETTING, str(_DEFAULT_HEAVY_BUCKET_BYTES)
        )
        return not total_bytes or max_bytes < max(
            int(skew_threshold), 2 * total_bytes / self.buckets
        )

    def _scan_for(self, rows: DataFrame, keys: list[int]) -> DataFrame:
        """Return the rows matching `keys`, which must be in ascending order.

        Spark's bucket pruning only supports a single bucket column, so prune by file name instead.
        """
        bucket_ids = sorted({key >> _HASH_BITS for key in keys})
        matched_df = rows.filter(_build_key_predicate(_KEY_COLUMN, keys))
        if len(bucket_ids) < self.buckets:
            matched_df = matched_df.filter(
                _parse_bucket_id("_metadata.file_name").isin(bucket_ids)
            )
        return matched_df.drop(_KEY_COLUMN)

    def _key(self) -> Column:
        bucket_id = pmod(F.hash(*DOCUMENT_KEY), lit(self.buckets)).cast("long")
        document_hash = shiftrightunsigned(xxhash64(*DOCUMENT_KEY), 64 - _HASH_BITS)
        return shiftleft(bucket_id, _HASH_BITS) + document_hash


def _parse_bucket_id(name: str) -> Column:
    """Extract the bucket id, which Spark places before the extensions in a file name."""
    return regexp_extract(name, r"_(\d+)\.[^_/]*$", 1).try_cast("int")


def _collect_pushdown_keys(
    keys_df: DataFrame, folders: list[Location]
) -> list[int] | None:
    """Return sorted distinct keys, or None if there are too many or they would hit most pages."""
    estimated_pages = sum(folder.size() for folder in folders) // _PAGE_BYTES
    max_keys = min(
        _get_max_pushed_keys(keys_df.sparkSession),
        max(estimated_pages, MAX_IN_FILTER_KEYS),
    )
    keys = keys_df.distinct().take(max_keys + 1)
    return sorted(key for (key,) in keys) if len(keys) <= max_keys else None


def _scan_in_batches(
    scan: Callable[[list[int]], DataFrame], keys: list[int]
) -> DataFrame:
    offsets = range(0, len(keys) or 1, KEYS_PER_SCAN)
    return reduce(
        DataFrame.union,
        (scan(keys[start : start + KEYS_PER_SCAN]) for start in offsets),
    )


def _build_key_predicate(column: str, keys: list[int]) -> str:
    """Build a SQL predicate for ascending keys as a binary search tree of short IN lists.

    With a single long list, Parquet would skip pages using only the minimum and maximum key.
    """
    if len(keys) <= MAX_IN_FILTER_KEYS:
        return (
            f"{column} IN ({', '.join(f'{key}L' for key in keys)})" if keys else "false"
        )
    lower = keys[: len(keys) // 2]
    upper = keys[len(keys) // 2 :]
    return (
        f"({column} < {upper[0]}L AND {_build_key_predicate(column, lower)}"
        f" OR {column} >= {upper[0]}L AND {_build_key_predicate(column, upper)})"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit. Its files remain, and DataFrames created from it stay valid.
    """
    table = f"tidelog_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _add_long_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema, StructField(name, LongType())])
