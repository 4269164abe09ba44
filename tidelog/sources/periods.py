"""Records partitioned by tenant and update period, with scans pruned by each tenant's watermark.

    app_records.parquet/appid=club/dbname=main/updated_until=2025-03-09/
    app_records.parquet/tenant_group=3f/updated_until=2025-03-09/

`updated_until` is a UTC date on or before which all of the partition's records were last updated.
The partition columns above it may be `appid`, `dbname`, both or neither. Partitioning by tenant
creates too many files when there are many small tenants, so `tenant_group` may be used instead: any
`tenant_hash` prefix shared by all tenants in the partition.
"""

from datetime import timedelta
from functools import cached_property
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    left,
    lit,
    md5,
    substring,
    unix_date,
    when,
    xxhash64,
)

from tidelog.functions.timestamps import period_start, to_utc_date
from tidelog.operators.joins import lookup_join
from tidelog.schemas import TENANT_KEY
from tidelog.sources.files import Location
from tidelog.sources.layouts import push_down_id_filter
from tidelog.sources.scratch import materialize

PERIOD_END_COLUMN = "updated_until"
TENANT_GROUP_COLUMN = "tenant_group"

HASH_DIGITS = 12


def tenant_hash() -> Column:
    """Return the first twelve hex digits of the MD5 of `<appid>/<dbname>`."""
    return substring(md5(concat_ws("/", *TENANT_KEY)), 1, HASH_DIGITS)


def compute_tenant_sizes(records: DataFrame, rows_per_group: int) -> DataFrame:
    """Return each tenant's row count (`rows`) and the hash prefix length of its group (`digits`).

    A tenant with at least `rows_per_group` records gets its own group. Smaller tenants are bucketed
    into groups that average at most that many records.
    """
    if rows_per_group < 1:
        raise ValueError("a group has at least one row")
    sizes_df = materialize(records.groupBy(TENANT_KEY).agg(count("*").alias("rows")))
    [small_tenant_rows] = (
        sizes_df.filter(col("rows") < rows_per_group).agg(F.sum("rows")).first()
    )
    bucket_digits = max(ceil(log((small_tenant_rows or 1) / rows_per_group, 16)), 1)
    digits = when(col("rows") < rows_per_group, bucket_digits).otherwise(HASH_DIGITS)
    return sizes_df.withColumn("digits", digits)


def with_partition_columns(
    records: DataFrame, period_days: int, rows_per_group: int
) -> DataFrame:
    """Add `tenant_group` and `updated_until`, then rebalance and sort by them for writing.

    Groups come from `compute_tenant_sizes`. A very large partition is written by several tasks.
    """
    if period_days < 1:
        raise ValueError("a period has at least one day")
    tenant_group = left(tenant_hash(), col("digits")).alias(TENANT_GROUP_COLUMN)
    groups_df = compute_tenant_sizes(records, rows_per_group).select(
        *TENANT_KEY, tenant_group
    )
    first_day = to_utc_date(period_start("last_update", timedelta(days=period_days)))
    assigned_df = lookup_join(records, groups_df, TENANT_KEY).withColumn(
        PERIOD_END_COLUMN, first_day + (period_days - 1)
    )
    rebalanced_df = assigned_df.hint(
        "rebalance", TENANT_GROUP_COLUMN, PERIOD_END_COLUMN
    )
    return rebalanced_df.sortWithinPartitions(
        TENANT_GROUP_COLUMN, PERIOD_END_COLUMN, *TENANT_KEY, "last_update"
    )


def get_partition_columns(table: Location) -> list[str]:
    """Return a table's partition columns, outermost first."""
    subfolder = (table / "[a-z]*=*").last_match()
    return (
        [subfolder.name.partition("=")[0], *get_partition_columns(subfolder)]
        if subfolder
        else []
    )


class PeriodPartitionedTable:
    """A table partitioned by `partition_columns`, which include `updated_until`."""

    def __init__(
        self, location: Location, kind: str, ddl: str, partition_columns: list[str]
    ):
        self._location = location
        self._levels = partition_columns
        self._types = {
            name: "date" if name == PERIOD_END_COLUMN else "string"
            for name in partition_columns
        }
        self._extra = [name for name in partition_columns if name not in TENANT_KEY]
        schema = ", ".join(
            [ddl, *[f"{name} {self._types[name]}" for name in self._extra]]
        )
        df = location.spark.read.load(location.path, kind, schema, mode="FAILFAST")
        self._rows = self._named(df)

    def read(self) -> DataFrame:
        return self._declared(self._rows)

    def tenants(self) -> DataFrame:
        """Return each tenant at least once. Opens no files if partitioned by the tenant key."""
        return (
            self._folders if {*TENANT_KEY} <= {*self._levels} else self._rows
        ).select(TENANT_KEY)

    def since(self, watermarks: DataFrame) -> DataFrame:
        """Read the partitions that may contain updates after the `start` of one of their tenants.

        A null `start` means no lower bound. The partitions are selected by a join, whose result
        Spark uses for dynamic partition pruning. Only one hash per partition is broadcast.
        """
        first_day = coalesce(unix_date(to_utc_date("start")), lit(-(2**31)))
        partitions_df = self._folders_of(
            watermarks, F.min(first_day).alias("first_day")
        )
        return self._within(
            partitions_df.filter(unix_date(PERIOD_END_COLUMN) >= col("first_day"))
        )

    def around(self, documents: DataFrame) -> DataFrame:
        """Return a superset of the rows for the given documents.

        Prunes other tenants' partitions as in `since`, then applies `push_down_id_filter`.
        """
        partitions_df = self._folders_of(documents, count("id").alias("ids"))
        return push_down_id_filter(
            self._within(partitions_df.filter("ids > 0")), documents
        )

    def _folders_of(self, rows: DataFrame, agg_expr: Column) -> DataFrame:
        """Return each partition that may hold a tenant in `rows`, aggregating its tenants' rows."""
        tenant_columns = [
            name for name in (*TENANT_KEY, TENANT_GROUP_COLUMN) if name in self._levels
        ]
        if TENANT_GROUP_COLUMN in tenant_columns:
            hash_prefixes = [
                substring(tenant_hash(), 1, n + 1) for n in range(HASH_DIGITS)
            ]
            rows = rows.withColumn(TENANT_GROUP_COLUMN, explode(array(hash_prefixes)))
        join_key = xxhash64(lit(0), *tenant_columns).alias("owner")
        partition_hash = xxhash64(*self._levels).alias("folder")
        partitions_df = self._folders.select(
            partition_hash, join_key, PERIOD_END_COLUMN
        )
        return materialize(
            partitions_df.join(rows.groupBy(join_key).agg(agg_expr), "owner")
        )

    def _within(self, partitions: DataFrame) -> DataFrame:
        selected_df = broadcast(partitions.select("folder"))
        join_condition = xxhash64(*self._levels) == selected_df.folder
        return self._declared(self._rows.join(selected_df, join_condition, "semi"))

    @cached_property
    def _folders(self) -> DataFrame:
        """One row per partition, derived from file paths alone."""
        binary_file_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        schema = ", ".join([binary_file_ddl, *map(" ".join, self._types.items())])
        files_df = self._location.spark.read.load(
            self._location.path, "binaryFile", schema
        )
        return self._named(files_df).select(self._levels).distinct()

    def _named(self, rows: DataFrame) -> DataFrame:
        """Restore empty tenant partition values, which Spark reads as null. No tenant is null."""
        return rows.fillna("", [name for name in TENANT_KEY if name in self._levels])

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.select(*TENANT_KEY, *rows.drop(*TENANT_KEY, *self._extra).columns)
