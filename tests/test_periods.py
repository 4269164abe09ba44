"""Tests for scans and lookups of records partitioned by tenant and period."""

from functools import partial
from pathlib import Path
from shutil import copytree, ignore_patterns

import duckdb
import pytest
from pyspark.sql.functions import count_distinct, explode, expr, length, lit, md5

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    at,
    collect_dicts,
    query,
    get_scan_metric,
    settings,
    values,
)
from tidelog.catalog import discover_jobs, load_reference_queries
from tidelog.functions.timestamps import to_utc_date
from tidelog.plans.capture import capture_since_checkpoint, scan_changed_since
from tidelog.plans.maintenance import partition_records
from tidelog.plans.reads import fetch_by_keys
from tidelog.plans.writes import ingest_writes
from tidelog.session import run_in_parallel
from tidelog.sources.layouts import get_bloom_filter_options, push_down_id_filter

DAY, DAYS = 24 * 60, 6
DB_NAMES = ["idle", "2025", "007", ""]

# Each tenant has one record per day. All except the idle tenant have a checkpoint on the last day.
IDLE_TENANT_TABLES = {
    "app_dbs": [{"dbname": name} for name in DB_NAMES],
    "app_records": [
        {"dbname": name, "id": str(day), "last_update": at(day * DAY + 600)}
        for name in DB_NAMES
        for day in range(DAYS)
    ],
    "feed_checkpoints": [
        {
            "dbname": name,
            "seq": 0,
            "checkpoint_ts": at((name != "idle") * (DAYS - 1) * DAY + 300),
        }
        for name in DB_NAMES
    ],
}
EXPECTED_CHANGES = sorted(
    [("idle", str(day)) for day in range(DAYS)] + [(name, "5") for name in DB_NAMES[1:]]
)


def copy_without_records(input_dir, target_dir: Path) -> str:
    return str(
        copytree(
            input_dir,
            target_dir / "input",
            ignore=ignore_patterns("app_records.parquet"),
        )
    )


def write_partitioned_copy(spark, input_dir, target_dir, *partition_cols):
    records_df = spark.read.parquet(f"{input_dir}/app_records.parquet")
    dated_df = records_df.withColumn("updated_until", to_utc_date("last_update"))
    copy_dir = target_dir / "input"
    copy_without_records(input_dir, target_dir)
    dated_df.write.partitionBy(*partition_cols, "updated_until").parquet(
        f"{copy_dir}/app_records.parquet"
    )
    return str(copy_dir)


@pytest.mark.parametrize(
    "levels, files", [(["appid", "dbname"], 9), (["dbname"], 9), ([], DAYS)]
)
def test_idle_tenant_does_not_prevent_partition_pruning_for_others(
    spark, tables, tmp_path, levels, files
):
    input_dir = write_partitioned_copy(
        spark, tables(**IDLE_TENANT_TABLES), tmp_path, *levels
    )
    changed_df = scan_changed_since(spark, input_dir)
    assert values(changed_df, "dbname", "id") == EXPECTED_CHANGES
    assert get_scan_metric(changed_df, "app_records", "numFiles") == files
    assert "dynamicpruningexpression" in changed_df._jdf.queryExecution().toString()


def test_only_large_tenants_get_dedicated_partitions(spark, tables, tmp_path):
    small_tenant_rows = [
        {"dbname": f"small {n}", "id": "a", "last_update": None} for n in range(40)
    ]
    input_dir = tables(
        **IDLE_TENANT_TABLES
        | {"app_records": IDLE_TENANT_TABLES["app_records"] + small_tenant_rows}
    )
    copy_dir = copy_without_records(input_dir, tmp_path)
    partitioned_df = partition_records(
        spark, input_dir, copy_dir, period_days=1, group_rows=DAYS
    )
    groups = partitioned_df.groupBy(length("tenant_group").alias("digits"))
    tenant_counts = values(
        groups.agg(count_distinct("dbname").alias("tenants")), "digits", "tenants"
    )
    assert tenant_counts == [(1, 40), (12, 4)]

    changed_df = scan_changed_since(spark, copy_dir)
    assert values(changed_df, "dbname", "id") == EXPECTED_CHANGES
    assert get_scan_metric(changed_df, "app_records", "numFiles") == len(
        EXPECTED_CHANGES
    )


def test_partition_pruning_preserves_edge_case_rows(spark, odd_dir, tmp_path):
    copy_dir = copy_without_records(odd_dir, tmp_path)

    def assert_matches_reference(job_name):
        expected = query(odd_dir, load_reference_queries()[job_name].sql).to_pylist()
        assert_same_rows(
            collect_dicts(discover_jobs()[job_name](spark, copy_dir)), expected
        )

    job_names = [
        "scan_changed_since",
        "fetch_by_keys",
        "all_docs",
        "bulk_get",
        "unserved_requests",
    ]
    with settings(spark, LARGE_SCALE_CONF):
        partition_records(spark, odd_dir, copy_dir, period_days=3, group_rows=20)
        run_in_parallel(
            spark,
            *[partial(assert_matches_reference, job_name) for job_name in job_names],
        )


def test_lookup_reads_only_row_groups_containing_requested_ids(spark, tables, tmp_path):
    # Each day's IDs span the full range, so only a Bloom filter can skip a file.
    records = [
        {
            "dbname": name,
            "id": f"{n:03}",
            "last_update": at(n % DAYS * DAY) if n else None,
        }
        for name in ("main", "other")
        for n in range(300)
    ]
    request = {"route": "_all_docs", "payload": '["000", "151", "151a"]'}
    input_dir = tables(app_records=records, sync_requests=[request])
    copy_dir = copy_without_records(input_dir, tmp_path)
    partition_records(spark, input_dir, copy_dir, period_days=1, group_rows=300)
    metadata_table = f"parquet_metadata('{copy_dir}/app_records.parquet/*/*/*.parquet')"
    bloom_columns_sql = f"SELECT DISTINCT path_in_schema FROM {metadata_table} WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.sql(bloom_columns_sql).fetchall() == [("id",)]

    result_df = fetch_by_keys(spark, copy_dir)
    assert values(result_df, "dbname", "id") == [("main", "000"), ("main", "151")]
    assert get_scan_metric(result_df, "app_records", "numFiles") == DAYS + 1
    assert get_scan_metric(result_df, "app_records") == 1 + 300 // DAYS


def test_write_backs_do_not_read_other_tenants_files(
    spark, tables, tmp_path, store_dir
):
    def create_export(target_dir, rev):
        edit = {"dbname": "007", "id": "5", "rev": rev, "body": rev}
        request = {"dbname": "007", "route": "_all_docs", "payload": '["4", "5"]'}
        source_dir = tables(
            **IDLE_TENANT_TABLES, pushed_docs=[edit], sync_requests=[request]
        )
        input_dir = write_partitioned_copy(
            spark, source_dir, target_dir, "appid", "dbname"
        )
        for file in Path(input_dir).glob(
            "app_records.parquet/*/dbname=2025/*/*.parquet"
        ):
            # Corrupt the file so the job fails if it is opened.
            file.write_bytes(bytes(file.stat().st_size))
        return input_dir

    first_dir = create_export(tmp_path / "first", "1-a")
    second_dir = create_export(tmp_path / "second", "2-b")
    for input_dir in (first_dir, first_dir, second_dir):
        ingest_writes(spark, input_dir, store_dir)
    result_df = fetch_by_keys(spark, second_dir, store_dir)
    assert values(result_df, "id", "body") == [("4", None), ("5", "2-b")]


def test_change_capture_with_pruning_applies_write_backs(
    spark, tables, tmp_path, store_dir
):
    edit = {"dbname": "007", "id": "5", "rev": "1-a", "deleted": True}
    input_dir = write_partitioned_copy(
        spark, tables(**IDLE_TENANT_TABLES, pushed_docs=[edit]), tmp_path, "dbname"
    )
    ingest_writes(spark, input_dir, store_dir)
    captured = values(
        capture_since_checkpoint(spark, input_dir, store_dir), "dbname", "id"
    )
    assert captured == [row for row in EXPECTED_CHANGES if row != ("007", "5")]


def test_id_pushdown_skips_row_groups_for_missing_ids_and_finds_edge_case_ids(
    spark, tmp_path
):
    edge_case_ids = ["", "it's ${x}\\", "é\n"]
    ids_df = spark.range(0, 200_000, numPartitions=8).select(
        md5(expr("string(id)")).alias("id")
    )
    ids_df.write.options(**get_bloom_filter_options("id")).parquet(
        str(tmp_path / "ids")
    )
    spark.range(1, numPartitions=1).select(
        explode(lit(edge_case_ids)).alias("id")
    ).write.parquet(str(tmp_path / "ids"), "append")
    source_df = spark.read.parquet(str(tmp_path / "ids"))
    missing_ids_df = spark.range(-1_000, 0).select(md5(expr("string(id)")).alias("id"))
    result_df = push_down_id_filter(
        source_df, missing_ids_df.union(source_df.filter("length(id) < 32"))
    )
    assert (
        values(result_df, "id") == [(doc_id,) for doc_id in edge_case_ids]
        and get_scan_metric(result_df, "ids") < 60_000
    )
    assert (
        push_down_id_filter(source_df, spark.sql("SELECT repeat('x', 5000) AS id"))
        is source_df
    )
