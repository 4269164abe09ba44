"""Streams match their reference results regardless of micro-batch boundaries and restarts."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_gap_free,
    assert_same_rows,
    at,
    crash_in,
    collect_dicts,
    query,
    stored,
    values,
    write_table,
)
from tidelog.catalog import discover_jobs, load_reference_queries
from tidelog.plans.writes import ingest_writes_by_batch
from tidelog.schemas import DOCUMENT_KEY
from tidelog.sources import store as store_module
from tidelog.sources.files import Location
from tidelog.sources.store import Store
from tidelog.sources.tables import InputTables
from tidelog.streaming import delivery
from tidelog.streaming.delivery import Follow, Replay, StreamSources
from tidelog.streaming.followers import stream_changes_feed, stream_db_info
from tidelog.streaming.intake import stream_capture, stream_ingest_writes
from tidelog.streaming.live_feed import stream_gateway_feed

# Each job's source tables, mapped to the column that sets their required arrival order, if any.
STREAM_SOURCES = {
    "stream_capture": {"polled_rows": None},
    "stream_changes_feed": {"revstore": "global_seq"},
    "stream_db_info": {"revstore": None},
    "stream_dedup_changes": {"polled_rows": "arrival_no"},
    "stream_ingest_writes": {"pushed_docs": "batch_id"},
    "stream_live_replica": {"revstore": None},
    "stream_request_rates": {"sync_requests": None},
    "stream_unfulfilled_offers": {"sync_requests": None, "pushed_docs": None},
}


def split_into_thirds(rows, order_col):
    if order_col is None:
        return [rows[start::3] for start in range(3)]
    sort_keys = sorted({row[order_col] for row in rows})
    part_by_key = {
        key: 3 * index // len(sort_keys) for index, key in enumerate(sort_keys)
    }
    return [
        [row for row in rows if part_by_key[row[order_col]] == part_no]
        for part_no in range(3)
    ]


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_exactly_once_with_crashes_before_and_after_commit(
    spark, tables, store_dir, name
):
    job = discover_jobs()[name]
    reference = load_reference_queries()[name]
    rows = make_edge_case_tables(seed=2)
    input_dir = tables(**rows | dict.fromkeys(STREAM_SOURCES[name], []))

    def write_part_and_run(part_no):
        for table, order_col in STREAM_SOURCES[name].items():
            file = Path(f"{input_dir}/{table}.parquet/arrival-{part_no}.parquet")
            write_table(file, table, split_into_thirds(rows[table], order_col)[part_no])
        return job(spark, input_dir, store_dir, Follow())

    with crash_in(Store, "commit"):
        write_part_and_run(0)
    with crash_in(Store, "commit", call=2, after=True):
        write_part_and_run(1)
    result = write_part_and_run(2).drop(*reference.leaves_out)

    assert Store(spark, store_dir).version == 3
    assert_same_rows(collect_dicts(result), query(input_dir, reference.sql).to_pylist())
    if Store(spark, store_dir).holds("revstore"):
        assert_gap_free(stored(spark, store_dir, "revstore"))


def test_replay_resumes_after_crash(spark, tables, store_dir):
    input_dir = tables(revstore=[{"id": "a", "rev": f"{n}-a"} for n in range(1, 9)])
    with crash_in(Store, "commit", call=2):
        stream_changes_feed(spark, input_dir, store_dir, Replay(4))
    feed = stream_changes_feed(spark, input_dir, store_dir, Replay(4))
    assert values(feed, "seq", "rev") == [(n, f"{n}-a") for n in range(1, 9)]
    assert Store(spark, store_dir).version == 4


def test_replay_uses_one_streaming_query_for_all_parts(spark, tables, store_dir):
    input_dir = tables(revstore=[{"id": "a", "rev": f"{n}-a"} for n in range(1, 4)])
    with patch.object(delivery, "running", wraps=delivery.running) as running_spy:
        summary = stream_db_info(spark, input_dir, store_dir, Replay(3))
    assert values(summary, "update_seq") == [(3,)]
    assert (running_spy.call_count, Store(spark, store_dir).version) == (1, 3)


def test_follow_supports_single_file_table(spark, sample_dir):
    summary = stream_db_info(spark, sample_dir, delivery=Follow())
    expected = query(sample_dir, load_reference_queries()["stream_db_info"].sql)
    assert_same_rows(collect_dicts(summary), expected.to_pylist())


def test_running_stream_picks_up_newly_registered_tenant(spark, tables, monkeypatch):
    poll = {"record": '{"id":"a","last_update":0}'}
    input_dir = tables(polled_rows=[poll, poll | {"dbname": "later"}])
    commit = Store.commit

    def commit_and_register(store, *args):
        commit(store, *args)
        write_table(
            Path(input_dir, "app_dbs.parquet/1.parquet"),
            "app_dbs",
            [{"dbname": "later"}],
        )

    monkeypatch.setattr(Store, "commit", commit_and_register)
    captured = stream_capture(spark, input_dir, delivery=Replay(2))
    assert values(captured, "dbname") == [("later",), ("main",)]


def test_capture_creates_revision_per_newer_version_and_skips_stale_ones(spark, tables):
    polls = [
        {"record": f'{{"id":"a","last_update":"{at(minute)}"}}'} for minute in (5, 9, 7)
    ]
    result = stream_capture(
        spark, tables(revstore=[{"id": "a", "rev": "4-a"}], polled_rows=polls)
    )
    assert values(result, "base_generation", "generation", "last_update") == [
        (4, 6, at(9))
    ]


def test_streaming_and_batch_ingestion_produce_same_log(spark, tables, tmp_path):
    ok_replies = [{"batch_id": batch_id, "status": 200} for batch_id in range(16)]
    input_dir = tables(**make_edge_case_tables(seed=3) | {"save_replies": ok_replies})
    stream_dir = str(tmp_path / "streamed")
    batch_dir = str(tmp_path / "batch")
    latest_edits = stream_ingest_writes(spark, input_dir, stream_dir)
    ingest_writes_by_batch(spark, input_dir, batch_dir)

    assert_same_rows(
        *[
            collect_dicts(stored(spark, path, "revstore"))
            for path in (stream_dir, batch_dir)
        ]
    )
    records = stored(spark, stream_dir, "app_records").join(
        latest_edits, DOCUMENT_KEY, "semi"
    )
    assert values(records, "id", "body") == values(
        latest_edits.filter("NOT deleted"), "id", "body"
    )


def test_replay_processes_only_new_rows_from_later_exports(spark, tables, store_dir):
    log = [{"id": "a", "rev": "1-a"}, {"id": "a", "rev": "2-a"}]
    for rows in (log[:1], log, log):
        summary = stream_db_info(spark, tables(revstore=rows), store_dir)
    assert values(summary, "update_seq", "doc_count") == [(2, 1)]


def test_feed_deduplicates_redelivered_rows_and_includes_captures(
    spark, tables, store_dir
):
    log = [{"id": "a", "rev": "1-a"}, {"id": "a", "rev": "2-a"}]
    input_dir = tables(
        revstore=log[:1], polled_rows=[{"record": '{"id":"b","last_update":0}'}]
    )
    stream_changes_feed(spark, input_dir, store_dir, Follow())
    Path(input_dir, "revstore.parquet/0.parquet").unlink()
    write_table(Path(input_dir, "revstore.parquet/again.parquet"), "revstore", log)
    stream_capture(spark, input_dir, store_dir, Follow())
    feed = stream_changes_feed(spark, input_dir, store_dir, Follow())
    assert values(feed, "seq", "id") == [(1, "a"), (2, "a"), (3, "b")]


def test_live_feed_resumes_after_crash_compaction_and_new_input(
    spark, tables, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_TAIL_FOLDERS", 2)
    polls = [
        {"record": f'{{"id":"a","last_update":"{at(minute)}"}}'}
        for minute in (5, 9, 7, 60)
    ]
    pushes = [
        {"id": "a", "rev": "2-late"},
        {"id": "b", "rev": "4-gone", "deleted": True},
    ]

    def run_stream(num_polls):
        rows = {"polled_rows": polls[:num_polls], "pushed_docs": pushes}
        input_dir = tables(revstore=[{"id": "a", "rev": "1-a"}], **rows)
        return stream_gateway_feed(spark, input_dir, store_dir, Replay(1))

    with crash_in(Store, "commit", after=True):
        run_stream(3)
    run_stream(3)
    assert values(
        run_stream(4), "seq", "origin", "source_no", "id", "generation", "deleted"
    ) == [
        (2, "poll", 1, "a", 2, False),
        (3, "poll", 2, "a", 3, False),
        (4, "push", 1, "a", 2, False),
        (5, "push", 2, "b", 4, True),
        (6, "poll", 4, "a", 4, False),
    ]
    assert values(
        stored(spark, store_dir, "revstore").filter("NOT applied"), "rev"
    ) == [("2-late",)]


def test_ordered_replay_parts_have_at_least_one_file_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    polls = spark.range(15_000 * cores, numPartitions=cores).toDF("arrival_no")
    polls.write.parquet(str(tmp_path / "polled_rows.parquet"))
    order_cols = {"polled_rows": "arrival_no"}
    stream_dir = Location(spark, tmp_path / "stream")
    sources = StreamSources(InputTables(spark, str(tmp_path)), order_cols, stream_dir)
    staged = Replay()._staged_parts(sources, "polled_rows")
    parts = [spark.read.parquet(part.path) for _, part in staged]
    assert len(parts) == 3 and sum(part.count() for part in parts) == 15_000 * cores
    assert all(len(part.inputFiles()) >= cores for part in parts)
