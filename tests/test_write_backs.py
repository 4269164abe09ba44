"""Write-backs store only changed rows, and acknowledged edits survive any subsequent job."""

from pathlib import Path

import pytest

from tests.support import (
    at,
    crash_in,
    read_json_lines,
    count_rows_on_disk,
    stored,
    values,
)
from tidelog.plans import maintenance
from tidelog.plans.capture import tombstone_vanished_records
from tidelog.plans.cycle import run_sync_cycle
from tidelog.plans.feed import capture_and_serve_feed, db_info
from tidelog.plans.writes import (
    answer_bulk_docs,
    append_revisions,
    apply_changes,
    ingest_writes,
    ingest_writes_by_batch,
)
from tidelog.schemas import TENANT_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.store import Store
from tidelog.sources.tables import InvalidInput
from tidelog.streaming.delivery import Follow
from tidelog.streaming.followers import stream_db_info, stream_live_replica

EXISTING_IDS = ("edited", "deleted", "other")
LAGGING_TABLES = {
    "revstore": [{"id": key, "rev": "1-a"} for key in EXISTING_IDS],
    "app_records": [{"id": key, "body": "old"} for key in EXISTING_IDS],
    "pushed_docs": [
        {"id": "edited", "rev": "2-b", "body": "pushed"},
        {"id": "deleted", "rev": "2-b", "deleted": True},
        {"id": "created", "rev": "1-b", "body": "pushed"},
    ],
    "save_replies": [{"status": 200}],
}
EXPECTED_RECORDS = [("created", "pushed"), ("edited", "pushed"), ("other", "old")]


def assert_next_cycle_reverts_nothing(spark, input_dir, store_dir):
    report = run_sync_cycle(spark, input_dir, store_dir, at(60))
    assert values(report, "captured", "pushed", "last_seq") == [(0, 0, 6)]
    assert (
        values(stored(spark, store_dir, "app_records"), "id", "body")
        == EXPECTED_RECORDS
    )


def test_edits_against_new_export_write_only_changed_rows(spark, tables, store_dir):
    def write_export(edited, synced):
        times = [at(n in synced) for n in range(5000)]
        records = [
            {"id": str(n), "last_update": t, "body": "own"} for n, t in enumerate(times)
        ]
        edits = [{"id": str(n), "rev": "1-a", "body": "pushed"} for n in edited]
        return tables(app_records=records, pushed_docs=edits)

    first_export = write_export(edited=range(100), synced=())
    apply_changes(spark, first_export, store_dir, at(1))
    assert count_rows_on_disk(f"{store_dir}/app_records") == 100

    # The next export already reflects 40 of the edits, and the first export is no longer needed.
    Path(first_export, "app_records.parquet/0.parquet").unlink()
    apply_changes(
        spark, write_export(edited=range(100, 200), synced=range(40)), store_dir, at(2)
    )
    assert count_rows_on_disk(f"{store_dir}/app_records") == 100 + 60 + 100
    body_counts = stored(spark, store_dir, "app_records").groupBy("body").count()
    assert values(body_counts, "body", "count") == [("own", 4840), ("pushed", 160)]


@pytest.mark.parametrize("job", [ingest_writes_by_batch, append_revisions])
def test_log_only_edit_survives_next_sync_cycle(spark, tables, store_dir, job):
    job(spark, tables(**LAGGING_TABLES), store_dir)
    assert_next_cycle_reverts_nothing(spark, tables(**LAGGING_TABLES), store_dir)


def test_write_backs_survive_restore_and_tenant_migration(
    spark, tables, store_dir, tmp_path
):
    input_dir = tables(**LAGGING_TABLES)
    ingest_writes(spark, input_dir, store_dir, at(10))
    maintenance.dump_and_restore_store(
        spark, input_dir, store_dir, f"{tmp_path}/restored"
    )
    maintenance.scope_tenant(
        spark, input_dir, store_dir, f"{tmp_path}/moved", "club", "main"
    )
    for copy_dir in (f"{tmp_path}/restored/store", f"{tmp_path}/moved/store"):
        # The write-backs alone must not be treated as a full snapshot of the records.
        with pytest.raises(InvalidInput, match="app_records is missing"):
            tombstone_vanished_records(spark, f"{tmp_path}/no input", copy_dir)
        assert_next_cycle_reverts_nothing(spark, input_dir, copy_dir)


def test_purged_tenant_rows_remain_only_in_archive(spark, tables, store_dir):
    input_rows = {
        name: rows + [row | {"dbname": "leaving"} for row in rows]
        for name, rows in (
            LAGGING_TABLES | {"app_dbs": [{}], "save_replies": []}
        ).items()
    }
    input_rows["pushed_docs"].append(
        {"dbname": "leaving", "rev": "junk", "body": "quarantined"}
    )
    ingest_writes(spark, tables(**input_rows), store_dir, at(10))
    next_export = tables(**input_rows | {"app_dbs": [{}]})
    maintenance.purge_departed_tenants(spark, next_export, store_dir)

    store = Store(spark, store_dir)
    for name in store.names_with(TENANT_KEY):
        is_archive = name.startswith("departed_")
        assert (
            store.read(name).filter(f"(dbname = 'leaving') != {is_archive}").isEmpty()
        ), name
    assert (
        values(store.read("departed_app_records"), "id", "body") == EXPECTED_RECORDS[:2]
    )
    assert values(store.read("departed_rejected_pushes"), "body") == [("quarantined",)]
    remaining_records = Gateway(spark, next_export, store_dir).registered("app_records")
    assert values(remaining_records, "id", "body") == EXPECTED_RECORDS


def test_follower_streams_reflect_edits_logged_in_store(spark, tables, store_dir):
    input_dir = tables(**LAGGING_TABLES)
    ingest_writes(spark, input_dir, store_dir)
    replica = stream_live_replica(spark, input_dir, store_dir, Follow())
    revs = ["1-b", "2-b", "1-a"]
    assert values(replica, "id", "body", "rev") == [
        (*row, rev) for row, rev in zip(EXPECTED_RECORDS, revs)
    ]

    columns = ["update_seq", "doc_count", "doc_del_count"]
    assert values(db_info(spark, input_dir, store_dir), *columns) == [(6, 3, 1)]
    for _ in range(2):
        assert values(
            stream_db_info(spark, input_dir, store_dir, Follow()), *columns
        ) == [(6, 3, 1)]


@pytest.mark.parametrize("job", [answer_bulk_docs, capture_and_serve_feed])
def test_crashed_job_can_be_retried_with_same_arguments(
    spark, tables, store_dir, output_dir, job
):
    payload = '{"new_edits":false,"docs":[{"_id":"a","_rev":"1-a"}]}'
    requests = [{"route": "_bulk_docs", "payload": payload}, {"route": "_changes"}]
    rows = {"app_records": [{"id": "b"}], "bulk_docs_replies": [{"status": 200}]}
    input_dir = tables(sync_requests=requests, **rows)
    with crash_in(Store, "commit", after=True):
        job(spark, input_dir, store_dir, output_dir)
    for _ in range(2):
        assert values(job(spark, input_dir, store_dir, output_dir), "last_seq") == [
            (1,)
        ]
    assert len(read_json_lines(f"{output_dir}/responses")) == 1

    with pytest.raises(FileExistsError, match="another task"):
        job(spark, tables(sync_requests=requests * 2, **rows), store_dir, output_dir)


def test_stream_does_not_double_count_after_restore(
    spark, tables, store_dir, output_dir
):
    input_dir = tables(**LAGGING_TABLES)
    stream_db_info(spark, input_dir, store_dir, Follow())
    maintenance.dump_and_restore_store(spark, input_dir, store_dir, output_dir)
    summary = stream_db_info(spark, input_dir, f"{output_dir}/store", Follow())
    assert values(summary, "update_seq", "doc_count") == [(3, 3)]
