"""Tests that small batches read previously written documents by key lookup, not a full scan."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    query,
    get_scan_metric,
    settings,
    stored,
    values,
    write_table,
)
from tidelog.catalog import discover_jobs, load_reference_queries
from tidelog.plans.capture import capture_changes
from tidelog.plans.writes import ingest_writes
from tidelog.schemas import DOCUMENT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources import layouts
from tidelog.sources import store as store_module
from tidelog.sources.gateway import (
    HANDLED_POLLS_TABLE,
    Gateway,
    get_replaced_table_name,
)
from tidelog.sources.layouts import PAGE_ROWS, Hashed
from tidelog.sources.store import Store, Upsert
from tidelog.streaming.delivery import Follow
from tidelog.streaming.intake import stream_ingest_writes


@pytest.fixture(autouse=True)
def every_table_counts_as_large(spark):
    with settings(spark, {layouts.MIN_LOOKUP_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def store_scans(monkeypatch):
    """Record every store scan as a (table name, DataFrame) pair."""
    scans, original_scan = [], Store._scan

    def spy_scan(store, table, *args):
        df = original_scan(store, table, *args)
        scans.append((table.name, df))
        return df

    monkeypatch.setattr(Store, "_scan", spy_scan)
    return scans


def rows_read(scans, table):
    return sum(get_scan_metric(df, table) for name, df in scans if name == table)


def records(spark, start, end, *columns):
    key_exprs = ["'club' AS appid", "'main' AS dbname", "string(id) AS id"]
    return spark.range(start, end).selectExpr(*key_exprs, *columns)


@pytest.mark.parametrize("earlier", [10_000, 100_000])
def test_push_reads_few_pages_regardless_of_prior_write_back_count(
    spark, tables, store_dir, store_scans, earlier
):
    edits = [
        {"id": key, "rev": "2-a", "body": "pushed"} for key in ("7", "4321", "unknown")
    ]
    input_dir = tables(app_records=[{"id": "7", "body": "exported"}], pushed_docs=edits)
    existing_df = records(
        spark, 0, earlier, "timestamp_seconds(id) last_update", "'earlier' body"
    )
    Gateway(spark, input_dir, store_dir).commit(
        {"app_records": Upsert(existing_df, DOCUMENT_KEY)}
    )

    stream_ingest_writes(spark, input_dir, store_dir, Follow())
    for table in ("app_records", get_replaced_table_name("app_records")):
        assert 0 < rows_read(store_scans, table) <= len(edits) * PAGE_ROWS
    counts_df = stored(spark, store_dir, "app_records").groupBy("body").count()
    assert values(counts_df, "body", "count") == [
        ("earlier", earlier - 2),
        ("pushed", 3),
    ]


def test_lookup_returns_latest_change_across_compaction_and_schema_evolution(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_TAIL_FOLDERS", 3)
    monkeypatch.setattr(layouts, "KEYS_PER_SCAN", 4)
    store = Store(spark, store_dir)
    for batch_df in (
        records(spark, 0, 2_000, "'first' AS body"),
        records(spark, 1, 5, "'second' AS body"),
        records(spark, 2, 4, "true AS _removed"),
        records(spark, 3, 5, "'own column' AS document_key"),
    ):
        store.commit({"notes": Upsert(batch_df, DOCUMENT_KEY, Hashed())})

    store = Store(spark, store_dir)
    lookup_df = store.read_around("notes", records(spark, -1, 6))
    assert values(lookup_df, "id", "body", "document_key") == [
        ("0", "first", None),
        ("1", "second", None),
        ("3", None, "own column"),
        ("4", None, "own column"),
        ("5", "first", None),
    ]
    assert store.read_around("notes", records(spark, 0, 0)).isEmpty()
    full_scan_df = store.read_around("notes", records(spark, 0, 1_500))
    assert full_scan_df.columns == lookup_df.columns and full_scan_df.count() == 1_999


def test_id_filter_prunes_row_groups_in_unpartitioned_export(spark, tables):
    input_dir = tables(
        app_records=[{"id": str(n), "body": f"b{n}"} for n in range(1_000, 3_000)]
    )
    path = f"{input_dir}/app_records.parquet/0.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    lookup_df = Gateway(spark, input_dir).records_around(records(spark, 1_999, 2_001))
    assert values(lookup_df, "body") == [("b1999",), ("b2000",)]
    assert get_scan_metric(lookup_df, "app_records") == 200


def test_detects_already_processed_poll_without_full_scan(
    spark, tables, store_dir, store_scans
):
    polls = [
        {"record": f'{{"id":"{n}","last_update":"{at(1)}"}}'} for n in range(3_000)
    ]
    input_dir = tables(polled_rows=polls, pushed_docs=[{"id": "0", "rev": "5-a"}])
    capture_changes(spark, input_dir, store_dir)
    ingest_writes(spark, input_dir, store_dir)
    write_table(
        Path(input_dir, "polled_rows.parquet/0.parquet"), "polled_rows", polls[:1]
    )
    assert capture_changes(spark, input_dir, store_dir).isEmpty()
    assert 0 < rows_read(store_scans, HANDLED_POLLS_TABLE) <= PAGE_ROWS


def test_jobs_using_lookups_match_reference_queries(spark, odd_dir):
    def check(name):
        expected = query(odd_dir, load_reference_queries()[name].sql).to_pylist()
        assert_same_rows(collect_dicts(discover_jobs()[name](spark, odd_dir)), expected)

    names = [
        "stream_ingest_writes",
        "stream_db_info",
        "stream_live_replica",
        "all_docs",
    ]
    run_in_parallel(
        spark, *[partial(check, name) for name in [*names, "bulk_get", "fetch_by_keys"]]
    )
