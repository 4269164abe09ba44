"""Records in a partitioned catalog table, where a merge rewrites only the affected partitions.

    <folder>/written_by=<id>/part=3f/              small tenants, bucketed by hash
    <folder>/written_by=<id>/part=9c41d07e55a2b/   a sixteenth of one large tenant

A record's `part` is derived from its key, so an update affects one partition, whose size doesn't
grow with the tenant's. Readers query a view that alternates between two external tables on the same
folder (a blue-green swap). A change writes its partitions under a new version ID, updates the
standby table's partition list, and then points the view at that table. Readers therefore see either
the old or the new records, never a mix, and a failure before the swap changes nothing. Files are
never modified or deleted. Only one writer may run at a time, and like Spark itself it holds the
partition names on the driver. Oversized partitions are split, so that partition sizes stay bounded
as the table and its tenants grow.

Schema evolution may add columns at any nesting depth. They read as null in older partitions, which
don't need rewriting. Columns are never dropped, and a type change raises `TypeConflictError`.
"""

import json
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    log2,
    md5,
    str_to_map,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tidelog.functions.typed_json import column_named
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    find_mismatched_groups,
    drop_noop_changes,
    flag_candidates,
    lookup_join,
    merge_changes,
)
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.sources.evolution import conform_to_schema, merge_types
from tidelog.sources.files import Location
from tidelog.sources.layouts import get_bloom_filter_options, push_down_id_filter
from tidelog.sources.periods import HASH_DIGITS, tenant_hash, compute_tenant_sizes
from tidelog.sources.scratch import materialize

PART_COLUMN = "part"
WRITER_COLUMN = "written_by"

_ORIGIN_PROPERTY = "tidelog_origin"
_LARGEST_SPLIT_PROPERTY = "tidelog_largest_cut"
_PARTITIONS_PER_STATEMENT = 500


class _Partition(NamedTuple):
    writer: str
    part: str


class PublishedRecords:
    """Records published as the view `name`. `origin` is lineage metadata set by the writer."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"{name!r} should read table or database.table")
        self.spark, self.name = spark, name.lower()
        self._tables = [f"{self.name}_a", f"{self.name}_b"]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def origin(self) -> str:
        return self._described(self._live())["table_properties"][_ORIGIN_PROPERTY]

    def read(self) -> DataFrame:
        """Return all records with their `part` and the version ID that wrote it (`written_by`)."""
        return self.spark.table(self.name)

    def read_around(self, documents: DataFrame) -> DataFrame:
        """Return a superset of the documents' records, pruning partitions and row groups."""
        parts = _collect_partition_values(self._placed(documents.select(DOCUMENT_KEY)))
        return push_down_id_filter(
            self.read().filter(_build_in_predicate(parts)), documents
        ).drop(WRITER_COLUMN, PART_COLUMN)

    def load(
        self, records: DataFrame, folder: Location, part_rows: int, origin: str
    ) -> str:
        """Write the first version, with up to about `part_rows` per partition; return its ID."""
        self._check_names(records)
        assigned_df = _cut(records, part_rows)
        version_id = self._write(
            self._tables[0], folder.qualified(), assigned_df, set(), origin
        )
        self.spark.sql(f"CREATE VIEW {self.name} AS SELECT * FROM {self._tables[0]}")
        return version_id

    def merge(self, changes: DataFrame, origin: str) -> str:
        """Apply one upsert or delete per document and return the new version ID.

        Reads only the partitions that the changes target, and rewrites only those that change.
        """
        current_df = self._held_as(changes.drop(REMOVED_COLUMN))
        change_schema = (
            current_df.drop(PART_COLUMN).withColumn(REMOVED_COLUMN, lit(False)).schema
        )
        assigned_df = materialize(
            self._placed(conform_to_schema(changes, change_schema, self.name))
        )
        candidates_df = push_down_id_filter(
            current_df.filter(
                _build_in_predicate(_collect_partition_values(assigned_df))
            ),
            assigned_df,
        )
        delta_df = materialize(
            drop_noop_changes(candidates_df, assigned_df, DOCUMENT_KEY).dropDuplicates(
                DOCUMENT_KEY
            )
        )
        affected_parts = _collect_partition_values(delta_df)
        # Most records in a partition are unchanged and can bypass the join's shuffle.
        flagged_df = flag_candidates(
            current_df.filter(_build_in_predicate(affected_parts)),
            delta_df,
            DOCUMENT_KEY,
            "_may_change",
        )
        updated_df = merge_changes(
            flagged_df.filter("_may_change").drop("_may_change"), delta_df, DOCUMENT_KEY
        )
        merged_df = (
            flagged_df.filter("NOT _may_change")
            .drop("_may_change")
            .unionByName(updated_df)
        )
        return self._replace(affected_parts, merged_df, origin)

    def become(self, records: DataFrame, origin: str) -> str:
        """Replace the table's contents with `records` and return the new version ID.

        Both sides are fully scanned, but only the partitions that differ are shuffled and written.
        """
        current_df = self._held_as(records)
        assigned_df = self._placed(
            conform_to_schema(records, current_df.drop(PART_COLUMN).schema, self.name)
        )
        affected_parts = _collect_partition_values(
            find_mismatched_groups(assigned_df, current_df, [PART_COLUMN])
        )
        return self._replace(
            affected_parts,
            assigned_df.filter(_build_in_predicate(affected_parts)),
            origin,
        )

    def recut(self, version_id: str, part_rows: int) -> str | None:
        """Repartition if a version wrote an oversized partition; return the new version ID, if any.

        A partition is oversized if its row count is more than twice both `part_rows` and that of
        the largest partition after the last repartitioning. The check reads the version's Parquet
        footers, while repartitioning scans all keys. Only partitions that lose or gain records are
        rewritten.
        """
        properties = self._described(self.name).get("table_properties", {})
        baseline_rows = max(part_rows, int(properties.get(_LARGEST_SPLIT_PROPERTY, 0)))
        if (
            _get_max_partition_rows(
                self.read().filter(col(WRITER_COLUMN) == version_id)
            )
            <= 2 * baseline_rows
        ):
            return None
        assigned_df = _cut(
            self.read().drop(WRITER_COLUMN).withColumnRenamed(PART_COLUMN, "_former"),
            part_rows,
        )
        moved_df = assigned_df.filter(col("_former") != col(PART_COLUMN))
        affected_parts = _collect_partition_values(
            moved_df.select(explode(array("_former", PART_COLUMN)).alias(PART_COLUMN))
        )
        affected_df = assigned_df.filter(
            _build_in_predicate(affected_parts, "_former")
        ).drop("_former")
        new_version_id = (
            self._replace(affected_parts, affected_df, self.origin())
            if affected_parts
            else None
        )
        max_rows = _get_max_partition_rows(self.read())
        self.spark.sql(
            f"ALTER VIEW {self.name} SET TBLPROPERTIES ({_LARGEST_SPLIT_PROPERTY} = {max_rows})"
        )
        return new_version_id

    def _held_as(self, records: DataFrame) -> DataFrame:
        """Return the current rows and their `part`, with new columns of `records` added as null."""
        self._check_names(records)
        current_df = self.read().drop(WRITER_COLUMN)
        schema = merge_types(
            current_df.drop(PART_COLUMN).schema, records.schema, self.name
        )
        return conform_to_schema(
            current_df, schema.add(PART_COLUMN, "string"), self.name
        )

    def _check_names(self, records: DataFrame) -> None:
        if reserved := {PART_COLUMN, WRITER_COLUMN} & {
            name.lower() for name in records.columns
        }:
            raise ValueError(
                f"the column name {min(reserved)} is taken by the partitioning"
            )
        for table in filter(self.spark.catalog.tableExists, self._tables):
            if _ORIGIN_PROPERTY not in self._described(table).get(
                "table_properties", {}
            ):
                raise ValueError(f"the name {table} is taken by another table")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add `part`, inferring large tenants and their prefix lengths from the partition names."""
        partitions_df = self._listed(self._live()).withColumn(
            "_digits", length(PART_COLUMN)
        )
        shared_partition = partitions_df.filter(col("_digits") < HASH_DIGITS).first()
        tenant_prefix = substring(PART_COLUMN, 1, HASH_DIGITS).alias("_owner")
        large_tenants_df = (
            partitions_df.filter(col("_digits") >= HASH_DIGITS)
            .select(tenant_prefix, "_digits")
            .distinct()
        )
        joined_df = lookup_join(
            rows.withColumn("_owner", tenant_hash()), large_tenants_df, ["_owner"]
        )
        bucket_digits = lit(shared_partition["_digits"] if shared_partition else 1)
        return _with_part_column(joined_df, rows, coalesce("_digits", bucket_digits))

    def _replace(self, parts: Collection[str], rows: DataFrame, origin: str) -> str:
        live_table = self._live()
        [standby_table] = {*self._tables} - {live_table}
        retained = {
            partition
            for partition in self._partitions(live_table)
            if partition.part not in parts
        }
        root = Location(self.spark, self._described(live_table)["location"])
        version_id = self._write(standby_table, root, rows, retained, origin)
        self.spark.sql(f"ALTER VIEW {self.name} AS SELECT * FROM {standby_table}")
        return version_id

    def _declare(self, table: str, root: Location, schema: StructType) -> None:
        """Ensure the table has this location and schema. Dropping it leaves its files intact."""
        if self.spark.catalog.tableExists(table):
            current_schema = (
                self.spark.table(table).drop(WRITER_COLUMN, PART_COLUMN).schema
            )
            if (current_schema, self._described(table)["location"]) == (
                schema,
                root.path,
            ):
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}, {WRITER_COLUMN} STRING, {PART_COLUMN} STRING)"
            f" USING parquet PARTITIONED BY ({WRITER_COLUMN}, {PART_COLUMN}) LOCATION {_to_sql_literal(root.path)}"
            f" TBLPROPERTIES ({_ORIGIN_PROPERTY} = 'none')"
        )

    def _write(
        self,
        table: str,
        root: Location,
        rows: DataFrame,
        retained: set[_Partition],
        origin: str,
    ) -> str:
        """Replace a table's contents with the `retained` partitions plus the new `rows`."""
        version_id = uuid4().hex
        folder = root / f"{WRITER_COLUMN}={version_id}"
        clustered_df = rows.hint("rebalance", PART_COLUMN).sortWithinPartitions(
            PART_COLUMN, *DOCUMENT_KEY
        )
        clustered_df.write.options(**get_bloom_filter_options("id")).partitionBy(
            PART_COLUMN
        ).parquet(folder.path)
        written_parts = (
            subfolder.name.partition("=")[2]
            for subfolder in (folder / f"{PART_COLUMN}=*").matches()
        )
        target_partitions = retained | {
            _Partition(version_id, part) for part in written_parts
        }
        self._declare(table, root, rows.drop(PART_COLUMN).schema.toNullable())
        current_partitions = self._partitions(table)
        for clauses in _batch_partition_clauses(current_partitions - target_partitions):
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(clauses)}")
        for clauses in _batch_partition_clauses(target_partitions - current_partitions):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ({_ORIGIN_PROPERTY} = {_to_sql_literal(origin)})"
        )
        return version_id

    def _live(self) -> str:
        table = self._described(self.name).get("view_text", "").rpartition(" ")[2]
        if table not in self._tables:
            raise ValueError(f"the name {self.name} is taken by another table or view")
        return table

    def _listed(self, table: str) -> DataFrame:
        partition_spec = str_to_map("partition", lit("/"), lit("="))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {table}")
        return partitions_df.select(
            partition_spec[WRITER_COLUMN].alias(WRITER_COLUMN),
            partition_spec[PART_COLUMN].alias(PART_COLUMN),
        )

    def _partitions(self, table: str) -> set[_Partition]:
        return {_Partition(*row) for row in self._listed(table).collect()}

    def _described(self, name: str) -> dict:
        [[metadata_json]] = self.spark.sql(
            f"DESCRIBE EXTENDED {name} AS JSON"
        ).collect()
        return json.loads(metadata_json)


def _cut(records: DataFrame, part_rows: int) -> DataFrame:
    """Add `part` based on current tenant sizes."""
    id_digits = greatest(ceil(log2(col("rows") / part_rows) / 4), lit(0))
    sizes_df = compute_tenant_sizes(records, part_rows)
    is_large = col("rows") >= part_rows
    # Large tenants never outnumber partitions, so broadcast them to avoid shuffling the records.
    large_tenants_df = sizes_df.filter(is_large).select(
        *TENANT_KEY, (col("digits") + id_digits).alias("_digits")
    )
    small_tenant = sizes_df.filter(~is_large).first()
    has_tenant_key = isnotnull("appid") & isnotnull("dbname")
    digits = coalesce(
        "_digits", when(has_tenant_key, small_tenant["digits"] if small_tenant else 1)
    )
    return _with_part_column(
        lookup_join(records, broadcast(large_tenants_df), TENANT_KEY), records, digits
    )


def _get_max_partition_rows(rows: DataFrame) -> int:
    [max_rows] = rows.groupBy(PART_COLUMN).count().agg(F.max("count")).first()
    return max_rows or 0


def _with_part_column(df: DataFrame, like: DataFrame, digits: Column) -> DataFrame:
    """Select the columns of `like` plus `part`, a `digits`-long prefix of tenant hash + ID hash."""
    part = left(concat(tenant_hash(), md5("id")), digits.cast("int"))
    return df.select(*map(column_named, like.columns), part.alias(PART_COLUMN))


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _collect_partition_values(rows: DataFrame) -> set[str]:
    return {part for (part,) in rows.select(PART_COLUMN).dropna().distinct().collect()}


def _build_in_predicate(parts: Collection[str], column: str = PART_COLUMN) -> str:
    return f"{column} IN ({', '.join(map(repr, sorted(parts)))})" if parts else "false"


def _batch_partition_clauses(partitions: set[_Partition]) -> Iterator[list[str]]:
    """Yield SQL PARTITION clauses in batches small enough for one statement."""
    clauses = [
        f"PARTITION ({WRITER_COLUMN} = '{w}', {PART_COLUMN} = '{p}')"
        for w, p in sorted(partitions)
    ]
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        yield clauses[start : start + _PARTITIONS_PER_STATEMENT]
