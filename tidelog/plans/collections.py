"""Typed tables for polled collections, with automatic schema evolution."""

from collections.abc import Sequence, Sized

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnotnull,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tidelog import defaults
from tidelog.functions.timestamps import to_utc_date
from tidelog.operators import capture, collections
from tidelog.operators.collections import (
    COLUMN_KEY,
    FIXED_COLUMNS,
    ROW_KEY,
    TypedColumn,
)
from tidelog.operators.joins import (
    prefilter_by_keys,
    union_by_name,
    get_top_row_per_group,
)
from tidelog.sources.gateway import Gateway
from tidelog.sources.layouts import Grouped
from tidelog.sources.scratch import materialize, scratch_scope
from tidelog.sources.store import Change, Store, Upsert
from tidelog.sources.tables import InvalidInput

ROWS_TABLE = "collection_rows"
COLUMNS_TABLE = "collection_columns"
INVALID_POLLS_TABLE = "unusable_polls"

_COLLECTION_LAYOUT = Grouped(order="arrival_no", by=["collection"])


def evolve_collection_tables(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    formats: Sequence[str] = (),
    max_columns: int = defaults.MAX_TYPED_COLUMNS,
) -> DataFrame:
    """Upsert polled records as typed rows, adding a column for each new field or value type.

    Polls are loaded in order with one commit per UTC day, skipping days that are already loaded.
    Only the last row to arrive is kept per document. `collection_rows` holds the typed rows,
    `collection_columns` each collection's column catalog, and `unusable_polls` the rejected rows.
    New columns are null in older rows, and columns are never dropped or retyped. A load that would
    exceed `max_columns` fails. Use `read_collection` to read a single collection.

    Returns the stored data, unpivoted to one row per document and column of its collection.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    gateway.check_inputs("polled_rows")
    store = gateway.store
    polls = capture.parse_polls(gateway.polls, formats)
    validated = polls.withColumns(
        {"reason": capture.poll_rejection_reason(), "day": to_utc_date("polled_at")}
    )
    parsed = collections.with_members(validated.drop("is_object", "kind"))
    pruned = parsed.withColumn("record", when(isnotnull("reason"), col("record")))
    polls_by_day = materialize(pruned, partition_by=["day"])
    fingerprint_aggs = [count("*"), bit_xor(xxhash64("arrival_no", "polled_at"))]
    daily_fingerprints = polls_by_day.groupBy(
        unix_date("day"), col("day").cast("string")
    ).agg(*fingerprint_aggs)

    for _, day, *fingerprint in sorted(daily_fingerprints.collect()):
        if store.notes.get(f"loaded/{day}") != fingerprint:
            with scratch_scope():
                changes = _build_load_changes(
                    store, polls_by_day.filter(col("day") == day), max_columns
                )
                store.commit(changes, {f"loaded/{day}": fingerprint})
    if not store.holds(ROWS_TABLE):
        store.commit(_build_load_changes(store, polls_by_day, max_columns))
    catalog = store.read(COLUMNS_TABLE)
    return collections.unpivot_to_cells(
        store.read(ROWS_TABLE), catalog, _listed(catalog, max_columns)
    )


def read_collection(store: Store, collection: str) -> DataFrame:
    """Read one collection's typed rows with only its own columns, skipping most unrelated files."""
    in_collection = col("collection") == collection
    rows = store.read_around(
        ROWS_TABLE, store.spark.range(1).withColumn("collection", lit(collection))
    )
    columns = _listed(
        store.read(COLUMNS_TABLE).filter(in_collection), len(rows.columns)
    )
    return rows.filter(in_collection).select(
        *FIXED_COLUMNS[1:], *[column.name for column in columns]
    )


def _build_load_changes(
    store: Store, polls: DataFrame, max_columns: int
) -> dict[str, Change]:
    """Build the upserts for one day's polls, using only the typed columns inferred from them."""
    valid_polls = polls.filter("reason IS NULL")
    incoming_catalog = collections.infer_columns(valid_polls, "day").withColumnRenamed(
        "day", "added_on"
    )
    incoming_catalog = materialize(incoming_catalog)
    columns = _listed(incoming_catalog, max_columns)
    latest = get_top_row_per_group(
        valid_polls.select(*FIXED_COLUMNS, "members"), ROW_KEY, "arrival_no"
    )
    if store.holds(ROWS_TABLE):
        stored_rows = store.read(ROWS_TABLE)
        _check_column_limit(
            {*stored_rows.columns, *[c.name for c in columns]} - {*FIXED_COLUMNS},
            max_columns,
        )
        stored_arrivals = prefilter_by_keys(stored_rows, valid_polls, ROW_KEY).select(
            *ROW_KEY, stored_rows.arrival_no.alias("held")
        )
        latest = latest.join(stored_arrivals, ROW_KEY, "left").filter(
            "held IS NULL OR arrival_no > held"
        )
        stored_catalog = store.read(COLUMNS_TABLE).join(
            incoming_catalog, COLUMN_KEY, "left_semi"
        )
        grouped_catalog = union_by_name([incoming_catalog, stored_catalog]).groupBy(
            *COLUMN_KEY, "name"
        )
        incoming_catalog = grouped_catalog.agg(F.min("added_on").alias("added_on"))
    invalid_polls = polls.filter("reason IS NOT NULL").drop(
        "id", "last_update", "collection", "members"
    )
    return {
        ROWS_TABLE: Upsert(
            collections.to_typed_rows(latest, columns), ROW_KEY, _COLLECTION_LAYOUT
        ),
        COLUMNS_TABLE: Upsert(incoming_catalog, COLUMN_KEY),
        INVALID_POLLS_TABLE: Upsert(invalid_polls.drop("day"), ["arrival_no"]),
    }


def _listed(catalog: DataFrame, max_columns: int) -> list[TypedColumn]:
    catalog_rows = catalog.select(*TypedColumn._fields).distinct().take(max_columns + 1)
    _check_column_limit(catalog_rows, max_columns)
    return sorted(TypedColumn(*row) for row in catalog_rows)


def _check_column_limit(columns: Sized, max_columns: int) -> None:
    if len(columns) > max_columns:
        raise InvalidInput(
            f"the records call for more than {max_columns} typed columns"
        )
