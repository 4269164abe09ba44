"""Reconcile the gateway's changes to external tables with the source systems' exports.

An export may have been taken before a write-back reached the source system. The gateway therefore
records the version that each change replaced, and the change stays pending while exports still
contain such a version. A version is a row's update time, as in a capture, or the row's absence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tidelog.operators.joins import REMOVED_COLUMN


def _version(table: DataFrame) -> Column:
    return xxhash64("last_update" if "last_update" in table.columns else lit(0))


def _with_version(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Add each key's `version` from the table, or null if the key is missing."""
    return rows.join(table.select(*key, _version(table).alias("version")), key, "left")


def find_replaced_versions(
    changes: DataFrame,
    table: DataFrame,
    recorded_versions: DataFrame | None,
    key: list[str],
) -> DataFrame:
    """Return the versions replaced by keyed changes, skipping replays of already recorded changes."""
    new_version = _version(changes)
    if REMOVED_COLUMN in changes.columns:
        new_version = when(~col(REMOVED_COLUMN), new_version)
    replaced = _with_version(
        changes.select(*key, new_version.alias("written")), table, key
    )
    if recorded_versions is not None:
        recorded_keys = (
            recorded_versions.select(key).distinct().withColumn("is_noted", lit(True))
        )
        replaced = replaced.join(recorded_keys, key, "left")
        replaced = replaced.filter("is_noted IS NULL OR NOT version <=> written")
    return replaced.select(*key, "version")


def find_stale_keys(
    replaced: DataFrame, export: DataFrame, key: list[str]
) -> DataFrame:
    """Return the keys whose exported version is one that the gateway has already `replaced`."""
    export_versions = _with_version(replaced.select(key).distinct(), export, key)
    return export_versions.intersect(replaced.select(export_versions.columns)).select(
        key
    )


def build_pending_changes(
    written_rows: DataFrame, pending_keys: DataFrame, key: list[str]
) -> DataFrame:
    """Build one change per pending key: an upsert of the gateway's row, or a delete if there is none."""
    changes = pending_keys.join(
        written_rows.withColumn(REMOVED_COLUMN, lit(False)), key, "left"
    )
    return changes.fillna({REMOVED_COLUMN: True})
