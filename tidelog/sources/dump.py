"""Text backups with one JSON Lines directory per table and a manifest for integrity checks.

JSON distinguishes nulls from empty strings and escapes line breaks, so the files are both lossless
and splittable.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_distinct, xxhash64

from tidelog.functions.json_values import TIME_FORMATS
from tidelog.functions.typed_json import column_named
from tidelog.session import run_in_parallel
from tidelog.sources.files import Location
from tidelog.sources.scratch import materialize
from tidelog.sources.tables import InvalidInput

_MANIFEST_FILE = "manifest.json"


def write_dump(
    folder: Location, tables: dict[str, DataFrame], keys: dict[str, list[str]]
) -> None:
    """Dump tables to `folder`. `keys` maps table names to their primary keys, where defined.

    The manifest is written last, so a missing manifest indicates an incomplete dump.
    """

    def write_table(name: str) -> None:
        tables[name].write.options(**TIME_FORMATS).json((folder / name).path)

    def build_manifest_entry(name: str) -> dict:
        df = tables[name]
        layout = {"ddl": df.schema.toNullable().toDDL(), "key": keys.get(name)}
        return layout | df.agg(*_build_integrity_aggregates(df)).first().asDict()

    actions = [
        partial(func, name)
        for func in (build_manifest_entry, write_table)
        for name in tables
    ]
    manifest = dict(
        zip(tables, run_in_parallel(folder.spark, *actions)[: len(tables)], strict=True)
    )
    (folder / _MANIFEST_FILE).publish(json.dumps(manifest, indent=1))


def read_dump(folder: Location) -> dict[str, DataFrame]:
    """Load a dump using the schemas declared in its manifest.

    Raises on malformed lines, duplicate keys, or a row count or checksum mismatch with the manifest.
    """
    manifest = json.loads((folder / _MANIFEST_FILE).read_text())
    actions = [
        partial(_read_table, folder.spark, folder / name, manifest[name])
        for name in manifest
    ]
    return dict(zip(manifest, run_in_parallel(folder.spark, *actions), strict=True))


def _read_table(spark: SparkSession, folder: Location, entry: dict) -> DataFrame:
    reader = spark.read.schema(entry["ddl"]).options(mode="FAILFAST", **TIME_FORMATS)
    df = materialize(reader.json(folder.path))
    distinct_key_count = count_distinct(*entry["key"]) if entry["key"] else count("*")
    actual = (
        df.agg(*_build_integrity_aggregates(df), distinct_key_count.alias("keys"))
        .first()
        .asDict()
    )
    expected = {
        "rows": entry["rows"],
        "checksum": entry["checksum"],
        "keys": entry["rows"],
    }
    if actual != expected:
        raise InvalidInput(f"{folder} should have {expected} but has {actual}")
    return df


def _build_integrity_aggregates(rows: DataFrame) -> list[Column]:
    checksum = bit_xor(xxhash64(*map(column_named, sorted(rows.columns))))
    return [count("*").alias("rows"), checksum.alias("checksum")]
