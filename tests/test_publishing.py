"""Tests for the published catalog table: partition pruning, rewrites and read consistency."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    at,
    crash_in,
    collect_dicts,
    query,
    read_table,
    count_rows_on_disk,
    get_scan_metric,
    settings,
    values,
    write_table,
)
from tidelog import defaults
from tidelog.catalog import load_reference_queries
from tidelog.plans.maintenance import purge_departed_tenants
from tidelog.plans.publishing import merge_into_partitions, publish_records
from tidelog.plans.writes import ingest_writes, write_back_typed_table
from tidelog.sources import published as published_module
from tidelog.sources.evolution import TypeConflictError
from tidelog.sources.files import Location
from tidelog.sources.published import PublishedRecords
from tidelog.streaming.delivery import Follow
from tidelog.streaming.intake import stream_published_records

# Skewed data: one large tenant holds most records and forty small tenants hold the rest.
LARGE_TENANT_ROWS = [{"id": str(n), "body": "old"} for n in range(1_600)]
SMALL_TENANT_ROWS = [
    {"dbname": f"small {n}", "id": "a", "body": "old"} for n in range(40)
]
PART_ROWS = 100

EDITS = [
    {"id": "7", "rev": "2-a", "body": "new"},
    {"id": "fresh", "rev": "1-a", "body": None},
    {"id": "8", "rev": "2-a", "deleted": True},
    {"id": "never there", "rev": "1-a", "deleted": True},
]


@pytest.fixture
def name():
    return f"records_{uuid4().hex}"


def read_bodies(spark, table_name, *ids):
    df = spark.table(table_name)
    return values(df.filter(df.id.isin(*ids)), "id", "body")


def rewritten_parts(df):
    return {partition for (partition,) in values(df.filter("rewritten"), "part")}


def test_merge_reads_and_rewrites_only_affected_partitions(
    spark, tables, store_dir, tmp_path, name, monkeypatch
):
    input_dir = tables(
        app_records=LARGE_TENANT_ROWS + SMALL_TENANT_ROWS, pushed_docs=EDITS
    )
    table_dir = tmp_path / "it's here"
    initial_df = publish_records(
        spark, input_dir, store_dir, str(table_dir), name, PART_ROWS
    )
    partition_sizes = Counter(partition for (partition,) in values(initial_df, "part"))
    assert max(partition_sizes.values()) < 1.5 * PART_ROWS
    file_mtimes = {
        file: file.stat().st_mtime_ns for file in table_dir.rglob("*.parquet")
    }

    monkeypatch.delattr(PublishedRecords, "become")
    merged_df = merge_into_partitions(spark, input_dir, store_dir, table=name)
    assert read_bodies(spark, name, "7", "8", "9") == [("7", "new"), ("9", "old")]
    assert read_bodies(spark, name, "fresh", "never there") == [("fresh", None)]
    assert (
        merged_df.count() == len(LARGE_TENANT_ROWS + SMALL_TENANT_ROWS)
        and len(rewritten_parts(merged_df)) == 3
    )
    rows_on_disk = count_rows_on_disk(table_dir)
    assert (
        rows_on_disk - len(LARGE_TENANT_ROWS + SMALL_TENANT_ROWS)
        == merged_df.filter("rewritten").count()
        < 4.5 * PART_ROWS
    )
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in file_mtimes.items())

    key_df = spark.sql("SELECT 'club' AS appid, 'main' AS dbname, '7' AS id")
    result_df = PublishedRecords(spark, name).read_around(key_df)
    assert (
        values(result_df, "body") == [("new",)]
        and get_scan_metric(result_df, "records", "numFiles") == 1
    )

    assert not rewritten_parts(
        merge_into_partitions(spark, input_dir, store_dir, table=name)
    )
    assert count_rows_on_disk(table_dir) == rows_on_disk


def test_new_export_rewrites_changed_partitions_and_preserves_edits(
    spark, tables, store_dir, name
):
    initial_dir = tables(
        app_records=LARGE_TENANT_ROWS + SMALL_TENANT_ROWS, pushed_docs=EDITS
    )
    merge_into_partitions(
        spark, initial_dir, store_dir, table=name, part_rows=PART_ROWS
    )

    changed_rows = [
        {"id": "0", "body": "later", "last_update": at(5)},
        {"dbname": "new", "id": "b"},
    ]
    lagging_export_dir = tables(
        app_records=LARGE_TENANT_ROWS[1:] + SMALL_TENANT_ROWS[1:] + changed_rows
    )
    published_df = publish_records(spark, lagging_export_dir, store_dir, table=name)
    assert read_bodies(spark, name, "0", "7", "8", "b") == [
        ("0", "later"),
        ("7", "new"),
        ("b", None),
    ]
    assert published_df.filter("dbname = 'small 0'").isEmpty()
    assert (
        published_df.count() == len(LARGE_TENANT_ROWS + SMALL_TENANT_ROWS)
        and len(rewritten_parts(published_df)) <= 3
    )
    assert not any(
        Path(lagging_export_dir).name in file for file in published_df.inputFiles()
    )


def test_crash_keeps_old_records_visible_and_rerun_completes(
    spark, tables, store_dir, name
):
    input_dir = tables(app_records=LARGE_TENANT_ROWS[:10], pushed_docs=EDITS)
    publish_records(spark, input_dir, store_dir, table=name, part_rows=2)
    ingest_writes(spark, input_dir, store_dir)
    with crash_in(PublishedRecords, "_write", after=True):
        publish_records(spark, input_dir, store_dir, table=name)
    assert read_bodies(spark, name, "7", "8") == [("7", "old"), ("8", "old")]
    assert publish_records(spark, input_dir, store_dir, table=name).count() == 10
    assert read_bodies(spark, name, "7", "8") == [("7", "new")]


def test_publish_removes_write_backs_of_purged_tenant(spark, tables, store_dir, name):
    input_dir = tables(app_records=SMALL_TENANT_ROWS[:1], pushed_docs=EDITS[:1])
    merge_into_partitions(spark, input_dir, store_dir, table=name)
    assert read_bodies(spark, name, "7", "a") == [("7", "new"), ("a", "old")]
    write_table(Path(input_dir, "app_dbs.parquet/0.parquet"), "app_dbs", [])
    purge_departed_tenants(spark, input_dir, store_dir)
    assert values(publish_records(spark, input_dir, store_dir, table=name), "id") == [
        ("a",)
    ]


def test_schema_evolution_adds_columns_without_rewriting_unchanged_partitions(
    spark, tables, store_dir, name
):
    def export_and_publish(*extra_rows):
        input_dir = tables(app_teams=teams, pushed_docs=[edit])
        for i, row in enumerate(extra_rows, 1):
            file = f"{input_dir}/app_teams.parquet/{i}.parquet"
            pq.write_table(
                pa.Table.from_pylist([{"appid": "club", "dbname": "main"} | row]), file
            )
        return input_dir, publish_teams(input_dir)

    def publish_teams(input_dir):
        return publish_records(
            spark, input_dir, store_dir, None, name, 4, collection="teams"
        )

    teams = [
        {"id": f"teams/{n}", "colours": ["red", None], "ground": {}} for n in range(30)
    ]
    edit = {"id": "teams/1", "rev": "2-a", "body": '{"name": "Rovers"}'}
    input_dir, _ = export_and_publish()
    write_back_typed_table(spark, input_dir, store_dir, collection="teams")
    assert len(rewritten_parts(publish_teams(input_dir))) == 1

    teams[2] = teams[2] | {"colours": [None, "red"]}
    _, evolved_df = export_and_publish(
        {"id": "teams/new", "head.coach": "Ada", "ground": {"roof": True}}
    )
    assert evolved_df.count() == 31 and len(rewritten_parts(evolved_df)) == 2
    changed_df = evolved_df.filter("name IS NOT NULL OR colours[0] IS NULL")
    assert values(changed_df, "id", "name", "`head.coach`", "ground.roof") == [
        ("teams/1", "Rovers", None, None),
        ("teams/2", None, None, None),
        ("teams/new", None, "Ada", True),
    ]
    with pytest.raises(TypeConflictError, match="head.coach"):
        export_and_publish({"id": "teams/new", "head.coach": 7})
    assert spark.table(name).filter("`head.coach` = 'Ada'").count() == 1


def test_split_and_shared_partitions_preserve_edge_case_rows(spark, odd_dir):
    tenant_sizes = Counter(
        (row["appid"], row["dbname"]) for row in read_table(odd_dir, "app_records")
    )
    part_rows = max(tenant_sizes.values()) - 1
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_dicts(
            merge_into_partitions(spark, odd_dir, part_rows=part_rows)
        )
    reference_sql = load_reference_queries()["merge_into_partitions"].sql
    sql = reference_sql.replace(
        f"/ {defaults.PART_ROWS} AS parts", f"/ {part_rows} AS parts"
    )
    assert_same_rows(actual, query(odd_dir, sql).to_pylist())
    assert len({len(row["part"]) for row in actual}) > 1


@pytest.mark.parametrize("suffix", ["", "_b"])
def test_publish_does_not_overwrite_unrelated_tables(
    spark, tables, tmp_path, name, suffix
):
    spark.range(3).write.saveAsTable(name + suffix, path=str(tmp_path / "other"))
    with pytest.raises(ValueError, match="is taken"):
        publish_records(spark, tables(), table=name)
    assert spark.table(name + suffix).count() == 3


def test_tenant_outgrowing_shared_partition_is_split_without_rewriting_other_partitions(
    spark, tables, store_dir, name
):
    def publish(records, edits=()):
        input_dir = tables(app_records=records, pushed_docs=edits)
        job = merge_into_partitions if edits else publish_records
        return collect_dicts(
            job(spark, input_dir, store_dir, table=name, part_rows=PART_ROWS)
        )

    [shared_partition] = {
        row["part"]
        for row in publish(LARGE_TENANT_ROWS[:5] + SMALL_TENANT_ROWS)
        if row["dbname"] == "main"
    }
    split_rows = publish(LARGE_TENANT_ROWS + SMALL_TENANT_ROWS)
    assert (
        len({(row["dbname"], row["id"]) for row in split_rows})
        == len(split_rows)
        == len(LARGE_TENANT_ROWS + SMALL_TENANT_ROWS)
    )
    assert max(Counter(row["part"] for row in split_rows).values()) < 1.5 * PART_ROWS
    for row in split_rows:
        assert row["rewritten"] == (
            row["dbname"] == "main" or row["part"] == shared_partition
        )

    merged_rows = publish(LARGE_TENANT_ROWS + SMALL_TENANT_ROWS, EDITS[:1])
    assert len(merged_rows) == len(split_rows) and read_bodies(spark, name, "7") == [
        ("7", "new")
    ]
    assert 0 < sum(row["rewritten"] for row in merged_rows) < 1.5 * PART_ROWS


def test_unsplittable_partition_is_not_retried(spark, tmp_path, name, monkeypatch):
    tenants_df = spark.range(200).selectExpr(
        "'club' appid", "string(id) dbname", "'a' id"
    )
    colocated_df = tenants_df.filter("md5(appid || '/' || dbname) LIKE '0%'")
    table = PublishedRecords(spark, name)
    loaded = table.load(colocated_df, Location(spark, tmp_path), 2, "made up")
    assert table.read().count() > 4 and table.recut(loaded, 2) is None
    changed = table.become(colocated_df.selectExpr("*", "1 AS added"), "made up")
    monkeypatch.delattr(published_module, "_cut")
    assert table.recut(changed, 2) is None


def test_stream_merges_each_batch_incrementally_and_recovers_from_crash(
    spark, tables, store_dir, name, monkeypatch
):
    input_dir = tables(app_records=LARGE_TENANT_ROWS[:20])
    merged_batches = []
    original_merge = PublishedRecords.merge

    def spy_merge(table, changes_df, origin):
        merged_batches.append([key for (key,) in values(changes_df, "id")])
        return original_merge(table, changes_df, origin)

    def run_stream():
        return stream_published_records(
            spark, input_dir, store_dir, Follow(), table=name
        )

    def write_batch(batch_id, edits):
        rows = [
            edit | {"batch_id": batch_id, "pos": 10 * batch_id + n}
            for n, edit in enumerate(edits)
        ]
        write_table(
            Path(input_dir, f"pushed_docs.parquet/{batch_id}.parquet"),
            "pushed_docs",
            rows,
        )

    write_batch(1, EDITS[:2])
    with crash_in(PublishedRecords, "merge"):
        run_stream()
    assert read_bodies(spark, name, "7", "8", "fresh") == [("7", "old"), ("8", "old")]

    monkeypatch.setattr(PublishedRecords, "merge", spy_merge)
    monkeypatch.delattr(PublishedRecords, "become")
    write_batch(2, EDITS[2:3])
    assert run_stream().count() == 20 and merged_batches == [["7", "fresh"], ["8"]]
    assert read_bodies(spark, name, "7", "8", "fresh") == [
        ("7", "new"),
        ("fresh", None),
    ]
    assert run_stream().count() == 20 and len(merged_batches) == 2
