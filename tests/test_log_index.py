"""Tests for the revision log index: lookups avoid full scans and joins avoid shuffling the log."""

from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    collect_dicts,
    query,
    get_scan_metric,
    find_scan_nodes,
    settings,
    stored,
    values,
)
from tidelog.catalog import discover_jobs, load_reference_queries
from tidelog.plans import maintenance
from tidelog.plans.capture import detect_changes
from tidelog.plans.history import current_revisions
from tidelog.plans.reads import revs_diff
from tidelog.plans.writes import ingest_writes
from tidelog.schemas import DOCUMENT_KEY
from tidelog.session import MAX_IN_FILTER_KEYS, run_in_parallel
from tidelog.sources import layouts
from tidelog.sources import store as store_module
from tidelog.sources.gateway import DOCUMENT_LAYOUT, INDEX_TABLE, Gateway
from tidelog.sources.layouts import MAX_PUSHED_KEYS_SETTING, PAGE_ROWS, ByDocument
from tidelog.sources.store import Append, Replace, Store
from tidelog.streaming.delivery import Follow
from tidelog.streaming.intake import stream_ingest_writes


def make_revision_log(spark, start, end):
    """Build a single-tenant log with global_seq in [start, end) and four revisions per document."""
    return spark.range(start, end).selectExpr(
        "id AS global_seq",
        "'club' AS appid",
        "'main' AS dbname",
        "string(id div 4) AS id",
        "concat(id % 4 + 1, '-', md5(string(id))) AS rev",
        "timestamp_seconds(id) AS last_update",
        "false AS deleted",
        "true AS applied",
        "id + 1 AS seq",
    )


@pytest.fixture(scope="module")
def grown_stores(spark, tmp_path_factory):
    """Create two indexed stores, the second with ten times as many log rows."""

    def create_store(store_path, num_rows):
        log_df = make_revision_log(spark, 0, num_rows)
        Store(spark, store_path).commit(
            {"revstore": Replace(log_df), INDEX_TABLE: Replace(log_df, DOCUMENT_LAYOUT)}
        )
        return str(store_path)

    tasks = [
        partial(create_store, tmp_path_factory.mktemp("indexed"), n)
        for n in (20_000, 200_000)
    ]
    return run_in_parallel(spark, *tasks)


@pytest.mark.parametrize(
    "job", [revs_diff, partial(stream_ingest_writes, delivery=Follow())]
)
def test_rows_scanned_per_batch_stay_bounded_as_log_grows(
    spark, tables, grown_stores, monkeypatch, job
):
    ids = ["7", "1234", "4321", "unknown"]
    payload = "{" + ",".join(f'"{key}":["5-a"]' for key in ids) + "}"
    input_dir = tables(
        sync_requests=[{"route": "_revs_diff", "payload": payload}],
        pushed_docs=[{"id": key, "rev": "3-a"} for key in ids],
    )
    history_dfs = []
    original_history_around = Gateway.history_around

    def spy_history_around(gateway, keys_df):
        history_dfs.append(original_history_around(gateway, keys_df))
        return history_dfs[-1]

    monkeypatch.setattr(Gateway, "history_around", spy_history_around)
    monkeypatch.delattr(Gateway, "history")
    results = [
        values(job(spark, input_dir, store_path), "id") for store_path in grown_stores
    ]
    small_scan_rows, large_scan_rows = (
        get_scan_metric(df, INDEX_TABLE) for df in history_dfs
    )
    assert results[0] == results[1] and ("unknown",) in results[0]
    assert [df.count() for df in history_dfs] == [12, 12]
    assert 0 < small_scan_rows <= 4 * PAGE_ROWS and 0 < large_scan_rows <= 4 * PAGE_ROWS


@pytest.mark.parametrize("allowed, reads_all", [("10000", False), ("100", True)])
def test_large_lookup_returns_same_rows_with_or_without_pushdown(
    spark, grown_stores, allowed, reads_all
):
    batch_df = make_revision_log(spark, 40_000, 40_000 + 4 * 3 * MAX_IN_FILTER_KEYS)
    with settings(spark, {MAX_PUSHED_KEYS_SETTING: allowed}):
        result_df = Store(spark, grown_stores[1]).read_around(INDEX_TABLE, batch_df)
    assert_same_rows(
        collect_dicts(result_df.join(batch_df, DOCUMENT_KEY, "semi")[batch_df.columns]),
        collect_dicts(batch_df),
    )
    assert (get_scan_metric(result_df, INDEX_TABLE) > 100_000) == reads_all


def test_lookup_prunes_files_by_bucket(spark, store_dir, monkeypatch):
    store = Store(spark, store_dir)
    store.commit(
        {
            INDEX_TABLE: Replace(
                make_revision_log(spark, 0, 4_000), ByDocument("seq", buckets=32)
            )
        }
    )
    num_files = len(store.read(INDEX_TABLE).inputFiles())
    single_key_df = store.read_around(INDEX_TABLE, make_revision_log(spark, 400, 401))
    assert (
        single_key_df.count() == 4
        and get_scan_metric(single_key_df, INDEX_TABLE, "numFiles") <= 2
        and num_files >= 32
    )

    monkeypatch.setattr(layouts, "KEYS_PER_SCAN", 30)
    multi_key_df = store.read_around(INDEX_TABLE, make_revision_log(spark, 400, 800))
    assert_same_rows(
        collect_dicts(multi_key_df), collect_dicts(make_revision_log(spark, 400, 800))
    )
    assert (
        len(find_scan_nodes(multi_key_df, INDEX_TABLE)) == 4
        and get_scan_metric(multi_key_df, INDEX_TABLE, "numFiles") <= num_files + 6
    )
    assert store.read_around(INDEX_TABLE, make_revision_log(spark, 0, 0)).isEmpty()


def test_index_is_bypassed_when_hot_key_skews_buckets(spark, tables, store_dir):
    log_df = make_revision_log(spark, 0, 30_000).withColumn(
        "id", expr("if(seq % 3 = 0, 'hot', id)")
    )
    Store(spark, store_dir).commit(
        {"revstore": Replace(log_df), INDEX_TABLE: Replace(log_df, DOCUMENT_LAYOUT)}
    )
    bucketed_df = current_revisions(spark, tables(), store_dir)
    with settings(spark, {layouts.HEAVY_BUCKET_BYTES_SETTING: "1"}):
        fallback_df = current_revisions(spark, tables(), store_dir)
    assert find_scan_nodes(bucketed_df, INDEX_TABLE) and not find_scan_nodes(
        fallback_df, INDEX_TABLE
    )
    assert_same_rows(collect_dicts(fallback_df), collect_dicts(bucketed_df))


def test_uniform_buckets_are_balanced_regardless_of_size(spark, grown_stores):
    with settings(spark, {layouts.HEAVY_BUCKET_BYTES_SETTING: "1"}):
        assert Store(spark, grown_stores[0]).is_balanced(INDEX_TABLE)


def test_bloom_filters_skip_appended_data_with_overlapping_key_ranges(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_TAIL_FOLDERS", 3)
    store = Store(spark, store_dir)
    for start in range(0, 3200, 800):
        store.commit(
            {
                INDEX_TABLE: Append(
                    make_revision_log(spark, start, start + 800), DOCUMENT_LAYOUT
                )
            }
        )
    result_df = store.read_around(INDEX_TABLE, make_revision_log(spark, 3000, 3001))
    assert values(result_df, "seq") == [(seq,) for seq in range(3001, 3005)]
    assert (
        get_scan_metric(result_df, INDEX_TABLE) < 200
        and store.read(INDEX_TABLE).count() == 3200
    )

    files = [str(file) for file in Path(store_dir).rglob("part-*.parquet")]
    bloom_columns = duckdb.sql(f"FROM parquet_metadata({files})").filter(
        "bloom_filter_length > 0"
    )
    assert bloom_columns.select("path_in_schema").fetchall() == [
        ("document_key",)
    ] * len(files)


@pytest.mark.parametrize("job", [current_revisions, detect_changes])
def test_bucketed_index_is_not_shuffled(spark, tables, grown_stores, job):
    input_dir = tables(app_records=[{"id": "7"}, {"id": "new"}])
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "13",
    }
    with settings(spark, no_broadcast_conf):
        [(scan, ancestors)] = find_scan_nodes(
            job(spark, input_dir, grown_stores[0]), INDEX_TABLE
        )
    assert scan.bucketedScan() and any(
        "Aggregate" in node_name for node_name in ancestors
    )
    assert not any("Exchange" in node_name for node_name in ancestors)


def test_jobs_on_indexed_store_match_reference_queries(spark, odd_dir, store_dir):
    maintenance.index_revision_log(spark, odd_dir, store_dir)
    job_names = [
        "current_revisions",
        "detect_changes",
        "db_info",
        "revs_diff",
        "all_docs",
        "bulk_get",
    ]

    def assert_matches_reference(job_name):
        expected = query(odd_dir, load_reference_queries()[job_name].sql).to_pylist()
        assert_same_rows(
            collect_dicts(discover_jobs()[job_name](spark, odd_dir, store_dir)),
            expected,
        )

    run_in_parallel(
        spark, *[partial(assert_matches_reference, job_name) for job_name in job_names]
    )
    assert_matches_reference("ingest_writes")


def test_index_stays_in_sync_after_append_compaction_and_purge(
    spark, tables, store_dir
):
    log_rows = [{"id": "a", "rev": "1-a"}, {"id": "a", "rev": "2-a"}]
    log_rows += [{"id": "a", "rev": "1-a", "dbname": "gone"}]
    input_dir = tables(
        revstore=log_rows, pushed_docs=[log_rows[0], {"id": "a", "rev": "3-a"}]
    )
    maintenance.import_revision_store(spark, input_dir, store_dir)
    for job in (
        maintenance.index_revision_log,
        maintenance.compact_revision_log,
        ingest_writes,
        maintenance.purge_departed_tenants,
    ):
        job(spark, input_dir, store_dir)
        assert_same_rows(
            *[
                collect_dicts(stored(spark, store_dir, name))
                for name in (INDEX_TABLE, "revstore")
            ]
        )
    assert values(stored(spark, store_dir, INDEX_TABLE), "seq", "rev") == [
        (2, "2-a"),
        (3, "3-a"),
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("tidelog")
    ]
