"""Tests for persistent store state across multiple runs with changing exports."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import at, read_json_lines, stored, values
from tidelog.plans.capture import (
    capture_changes,
    capture_since_checkpoint,
    scan_changed_since,
    union_table_changes,
)
from tidelog.plans.cycle import run_sync_cycle
from tidelog.plans.maintenance import purge_departed_tenants
from tidelog.plans.replication import bootstrap_replica, replicate_pull
from tidelog.plans.writes import ingest_writes
from tidelog.sources.gateway import Gateway
from tidelog.sources.store import Store
from tidelog.sources.tables import InvalidInput


def test_write_backs_persist_until_exported_record_changes(spark, tables, store_dir):
    def run_cycle(run_minute, **exported):
        input_dir = tables(
            revstore=[
                {"id": key, "rev": "1-a"} for key in ("edited", "deleted", "other")
            ],
            app_records=[
                {"id": key, "last_update": at(minute), "body": body}
                for key, (minute, body) in exported.items()
            ],
            pushed_docs=[
                {"id": "edited", "rev": "2-b", "body": "pushed"},
                {"id": "deleted", "rev": "2-b", "deleted": True},
                {"id": "created", "rev": "1-b", "body": "pushed"},
            ],
        )
        [(captured,)] = values(
            run_sync_cycle(spark, input_dir, store_dir, at(run_minute)), "captured"
        )
        return captured, dict(
            values(stored(spark, store_dir, "app_records"), "id", "body")
        )

    old = (0, "old")
    written = {"edited": "pushed", "created": "pushed"}
    assert run_cycle(10, edited=old, deleted=old, other=old) == (
        0,
        written | {"other": "old"},
    )
    assert run_cycle(20, edited=old, deleted=old, other=(15, "own")) == (
        1,
        written | {"other": "own"},
    )
    assert run_cycle(30, edited=(25, "own"), created=(10, "pushed")) == (
        1,
        written | {"edited": "own"},
    )
    # Once the application has changed a record, reverting to an old version is a new change.
    assert run_cycle(40, edited=old, deleted=old) == (
        2,
        {"edited": "old", "deleted": "old"},
    )


def poll(arrival_no, minute, updated):
    record = json.dumps({"id": "a", "last_update": str(at(updated))})
    return {"arrival_no": arrival_no, "polled_at": at(minute), "record": record}


def test_replayed_poll_does_not_revert_later_push(spark, tables, store_dir):
    def run_capture(*polls):
        return values(
            capture_changes(spark, tables(polled_rows=polls), store_dir), "generation"
        )

    first = poll(1, minute=1, updated=0)
    second = poll(2, minute=3, updated=2)
    assert run_capture(first, second) == [(1,)]
    ingest_writes(
        spark, tables(pushed_docs=[{"id": "a", "rev": "2-b"}]), store_dir, at(10)
    )
    assert run_capture(first, second) == run_capture(first) == []
    # A later poll that returns the old version is a change, even if arrival_no has been reset.
    assert run_capture(poll(1, minute=20, updated=2)) == [(3,)]


def test_purged_tenant_is_recaptured_after_reregistering(spark, tables, store_dir):
    input_dir = tables(polled_rows=[poll(1, minute=1, updated=0)])
    capture_changes(spark, input_dir, store_dir)
    purge_departed_tenants(spark, tables(app_dbs=[]), store_dir)
    assert values(capture_changes(spark, input_dir, store_dir), "status", "seq") == [
        ("new", 1)
    ]


def test_delivered_revs_persist_while_missing_from_replica_export(
    spark, tables, store_dir
):
    def write_export(*replica_doc_ids):
        return tables(
            revstore=[{"id": "a", "rev": "1-a"}],
            app_records=[{"id": "a", "body": "{}"}],
            replica_revs=[{"id": key, "rev": "1-a"} for key in replica_doc_ids],
        )

    assert values(replicate_pull(spark, write_export("b"), store_dir), "id") == [("a",)]
    for export_dir in (write_export("b", "c"), write_export("a", "b", "c")):
        replica_revs_df = Gateway(spark, export_dir, store_dir).table("replica_revs")
        assert values(replica_revs_df, "id") == [("a",), ("b",), ("c",)]


def test_export_missing_last_update_fails_without_checkpointing(
    spark, tables, store_dir
):
    input_dir = tables(app_records=[{"id": "a"}])
    path = Path(input_dir, "app_records.parquet/0.parquet")
    pq.write_table(pq.read_table(path).drop_columns("last_update"), path)
    with pytest.raises(InvalidInput, match="last_update"):
        capture_since_checkpoint(spark, input_dir, store_dir)
    assert Store(spark, store_dir).version == 0


def test_earliest_watermark_is_pushed_down_to_scan(spark, tables):
    records = [
        {"id": "old"},
        {"id": "new", "last_update": at(200)},
        {"id": "x", "appid": "other"},
    ]
    input_dir = tables(
        app_records=records, feed_checkpoints=[{"seq": 0, "checkpoint_ts": at(120)}]
    )
    scanned_df = scan_changed_since(spark, input_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        scanned_df._jdf.queryExecution(), "formatted"
    )
    assert values(scanned_df, "id") == [("new",), ("x",)]
    assert "Or(GreaterThan(last_update," in plan and "EqualTo(appid,other))" in plan


def test_arrival_order_follows_last_update_across_tables(spark, tables, output_dir):
    def make_rows(parity):
        return [{"id": str(n), "last_update": at((n + parity) % 2)} for n in range(20)]

    union_table_changes(
        spark, tables(app_teams=make_rows(0), app_matches=make_rows(1)), output_dir
    )
    polled = {
        row["arrival_no"]: row
        for row in read_json_lines(f"{output_dir}/polled_rows.json")
    }
    timestamps = [
        json.loads(polled[arrival_no]["record"])["last_update"]
        for arrival_no in sorted(polled)
    ]
    assert len(timestamps) == 40 and timestamps == sorted(timestamps)


def test_bootstrap_increments_from_max_generation(spark, tables):
    input_dir = tables(
        revstore=[{"id": "a", "rev": "9" * 18 + "-a"}],
        app_records=[{"id": "a", "last_update": at(1)}],
    )
    assert values(bootstrap_replica(spark, input_dir), "generation") == [(10**18,)]
