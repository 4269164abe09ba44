"""Tests for conflict resolution and write-back of pushed edits."""

import pytest

from tests.support import at, read_json_lines, stored, values
from tidelog.plans import writes
from tidelog.plans.cycle import run_sync_cycle
from tidelog.plans.history import current_revisions
from tidelog.sources.store import Store
from tidelog.sources.tables import InvalidInput


@pytest.fixture
def contested(tables):
    return tables(
        revstore=[
            {"id": "x", "rev": "3-d"},
            {"id": "y", "rev": "1-b"},
            {"id": "z", "rev": "9-m"},
            {"id": "n", "rev": "1-a", "dbname": "other"},
        ],
        app_records=[{"id": key, "body": '{"old":true}'} for key in "xyz"],
        pushed_docs=[
            {"id": "z", "rev": "9-z", "body": '{"v":9}'},
            {"id": "z", "rev": "10-a", "body": '{"v":10.0,"_rev":"x","id":1}'},
            {"id": "z", "rev": "10-a", "body": '{"v":"again"}'},
            {"id": "x", "rev": "2-q", "body": "{}"},
            {"id": "x", "rev": "3-d", "body": "{}"},
            {"id": "y", "rev": "1-f", "deleted": True},
            {"id": "n", "rev": "1-a", "body": "{"},
            {"id": "n", "rev": "junk"},
            {"id": "n", "rev": "2-a", "dbname": "other"},
        ],
    )


def test_winning_revisions_are_applied_and_losing_ones_only_logged(
    spark, contested, store_dir
):
    result = writes.ingest_writes(spark, contested, store_dir, clock=at(60))

    assert [outcome for _, outcome in values(result, "pos", "outcome")] == [
        *["superseded", "update", "replay", "stale", "replay"],
        *["delete", "create", "invalid", "unknown_tenant"],
    ]
    appended = stored(spark, store_dir, "revstore").where("global_seq IS NULL")
    assert values(appended, "seq", "rev", "applied") == [
        *[(4, "9-z", False), (5, "10-a", True), (6, "2-q", False)],
        *[(7, "1-f", True), (8, "1-a", True)],
    ]
    records = stored(spark, store_dir, "app_records")
    live = current_revisions(spark, contested, store_dir).where(
        "dbname = 'main' AND NOT deleted"
    )
    assert values(records, "id", "last_update") == [
        ("n", at(60)),
        ("x", at(0)),
        ("z", at(60)),
    ]
    assert values(live, "id", "last_update") == values(records, "id", "last_update")
    rejected = stored(spark, store_dir, "rejected_pushes")
    assert values(rejected, "pos", "reason") == [(8, "invalid"), (9, "unknown_tenant")]


def test_bundled_records_exclude_revision_metadata(spark, contested, output_dir):
    writes.bundle_writes(spark, contested, output_dir=output_dir, size=2)
    bundles = sorted(
        read_json_lines(f"{output_dir}/bundles"), key=lambda bundle: bundle["bundle_no"]
    )
    assert [(b["create"], b["update"], b["delete"]) for b in bundles] == [
        ([], [{"id": "z", "v": 10.0}], [{"id": "y"}]),
        ([{"id": "n"}], [], []),
    ]


def test_failed_edit_is_queued_for_retry_and_succeeds_when_resent(
    spark, tables, store_dir
):
    edits = [
        (1, "a", "2-z"),
        (2, "a", "2-z"),
        (2, "b", "1-a"),
        (3, "a", "2-a"),
        (4, "a", "1-a"),
    ]
    input_dir = tables(
        pushed_docs=[dict(zip(("batch_id", "id", "rev"), edit)) for edit in edits],
        save_replies=[
            {"batch_id": 1, "status": 503},
            {"batch_id": 2, "status": 200, "results": [{"id": "b", "ok": False}]},
            {"batch_id": 3, "status": 200},
            {"batch_id": 4, "status": 200},
        ],
    )
    result = writes.ingest_writes_by_batch(spark, input_dir, store_dir)

    outcomes = [outcome for _, outcome in values(result, "pos", "outcome")]
    assert outcomes == ["failed", "applied", "refused", "applied", "stale"]
    assert values(current_revisions(spark, input_dir, store_dir), "id", "rev") == [
        ("a", "2-a")
    ]
    retry_queue = stored(spark, store_dir, "retry_edits")
    assert values(retry_queue, "pos", "error") == [(3, "refused")]


def test_each_local_write_creates_distinct_revision(spark, tables, store_dir):
    doc = {"new_edits": None, "id": "_local/c", "rev": "1-a", "body": '{"n":1}'}
    input_dir = tables(
        localdocs=[{"id": "c", "rev": "7-a", "doc": "{}"}],
        pushed_docs=[doc, doc, doc | {"rev": ""}, doc | {"body": "[]"}],
    )
    result = writes.put_local_docs(spark, input_dir, store_dir)

    revs = [rev for _, rev in values(result.where("ok"), "pos", "rev")]
    assert [rev[:2] for rev in revs] == ["2-", "2-", "1-"] and len(set(revs)) == 3
    docs_by_rev = dict(values(stored(spark, store_dir, "localdocs"), "rev", "doc"))
    assert docs_by_rev == {"7-a": "{}"} | dict.fromkeys(revs, '{"n":1}')
    assert not Store(spark, store_dir).holds("revstore")


def test_output_is_partitioned_by_route(spark, tables, output_dir):
    pushed = [
        {"id": "_local/c"},
        {"id": "_local/c", "new_edits": True},
        {"new_edits": None},
    ]
    writes.route_writes(spark, tables(pushed_docs=pushed), output_dir)
    for pos, route in enumerate(["replicated", "local", "unauthorized"], 1):
        partition = spark.read.parquet(f"{output_dir}/documents/route={route}")
        assert values(partition, "pos") == [(pos,)]


def test_sync_cycle_captures_first_so_stale_push_is_not_applied(
    spark, tables, store_dir
):
    input_dir = tables(
        revstore=[{"id": "a", "rev": "2-a"}],
        app_records=[{"id": "a", "last_update": at(5), "body": '{"by":"app"}'}],
        pushed_docs=[{"id": "a", "rev": "2-b", "body": '{"by":"replica"}'}],
    )
    report = run_sync_cycle(spark, input_dir, store_dir, clock=at(60))
    assert values(report, "captured", "pushed", "stale", "saved", "last_seq") == [
        (1, 1, 1, 0, 3)
    ]
    assert values(stored(spark, store_dir, "app_records"), "body") == [
        ('{"by":"app"}',)
    ]
    checkpoints = stored(spark, store_dir, "feed_checkpoints")
    assert values(checkpoints, "seq", "checkpoint_ts") == [(3, at(60))]


def test_sync_cycle_validates_input_schema_before_writing(spark, tables, tmp_path):
    input_dir = tables()
    invalid_df = spark.sql("SELECT 'first' AS pos").toPandas()
    invalid_df.to_parquet(f"{input_dir}/pushed_docs.parquet/0.parquet")
    with pytest.raises(
        InvalidInput, match="pushed_docs.pos should be bigint but is string"
    ):
        run_sync_cycle(spark, input_dir, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
