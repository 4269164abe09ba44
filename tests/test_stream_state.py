"""Tests for data in Spark's state store: recent record versions and current log revisions."""

from pathlib import Path
from random import Random

import pytest

from tests.support import (
    assert_gap_free,
    at,
    crash_in,
    settings,
    stored,
    values,
    write_table,
)
from tidelog.plans.maintenance import import_revision_store, purge_departed_tenants
from tidelog.plans.writes import append_revisions
from tidelog.sources.layouts import MIN_LOOKUP_BYTES_SETTING
from tidelog.sources.store import Store
from tidelog.streaming import log_state
from tidelog.streaming.delivery import Follow, Replay
from tidelog.streaming.intake import (
    stream_capture,
    stream_dedup_changes,
    stream_dedup_recent,
)
from tidelog.streaming.log_state import LogState


def poll(key, updated, **columns):
    return {"record": f'{{"id":"{key}","last_update":"{at(updated)}"}}'} | columns


def test_dedup_evicts_old_state_and_quarantines_late_and_future_rows(
    spark, tables, store_dir
):
    # Every ten minutes, a poll returns a new version and a duplicate of the previous one.
    polls = [
        poll("a", minute - lag, polled_at=at(minute))
        for minute in range(10, 810, 10)
        for lag in (10, 0)
    ]
    polls[20:20] = [poll("from the future", 10**6, polled_at=at(100))]
    polls += [poll("a", 0, polled_at=at(800)), poll("a", 20, polled_at=at(20))]
    result = stream_dedup_recent(
        spark, tables(polled_rows=polls), store_dir, Replay(4), delay=at(30) - at(0)
    )

    first_seen = values(result.filter("outcome = 'first'"), "last_update", "polled_at")
    assert first_seen == [
        (at(minute), at(max(minute, 10))) for minute in range(0, 810, 10)
    ]
    assert values(stored(spark, store_dir, "untimely_polls"), "outcome", "record") == [
        ("behind_watermark", polls[-1]["record"]),
        ("too_new", polls[20]["record"]),
        ("too_old", polls[-2]["record"]),
    ]
    checkpoint = f"{store_dir}/_streams/dedup_recent/checkpoint"
    sizes = [
        spark.read.load(checkpoint, "statestore", batchId=n).count() for n in (1, 2, 3)
    ]
    assert max(sizes) <= 81 / 4 + 10


def test_watermark_delay_bounds_state_without_changing_results(
    spark, tables, store_dir
):
    # Every ten minutes, a poll returns a new version and a random past or future version.
    rng, rows = Random(1), []
    for minute in range(10, 810, 10):
        random_version = rng.choice("ab"), rng.randrange(0, 810, 10)
        rows += [("a", minute, minute), (*random_version, minute)]
    # Late data: these rows were polled early but arrive last.
    rows += [("a", 20, 20), ("c", 20, 20), ("c", 20, 20)]
    first_seen = {}
    for arrival_no, (key, updated, _) in enumerate(rows, 1):
        first_seen.setdefault((key, at(updated)), arrival_no)
    polls = [poll(key, updated, polled_at=at(polled)) for key, updated, polled in rows]
    polls[-2]["record"] = '{"id":"c","last_update":"04.03.2025 00:20"}'
    input_dir = tables(polled_rows=polls)

    def run_stream():
        delay = at(30) - at(0)
        formats = ["dd.MM.yyyy HH:mm"]
        return stream_dedup_changes(
            spark, input_dir, store_dir, Replay(4), delay, formats
        )

    with settings(spark, {MIN_LOOKUP_BYTES_SETTING: "0"}):
        with crash_in(Store, "commit", call=2, after=True):
            run_stream()
        actual = values(run_stream(), "id", "last_update", "arrival_no")
    assert actual == sorted(
        (*version, arrival_no) for version, arrival_no in first_seen.items()
    )
    outcomes = values(stored(spark, store_dir, "late_polls"), "outcome")
    assert {*outcomes} == {("too_old",), ("too_new",), ("behind_watermark",)}
    checkpoint = f"{store_dir}/_streams/dedup_settled/checkpoint"
    sizes = [
        spark.read.load(checkpoint, "statestore", batchId=n).count()
        for n in (1, 2, 3, 4)
    ]
    assert max(sizes) <= 81 / 4 + 10 and len(actual) > 100


@pytest.fixture
def log_folders_read(monkeypatch):
    """Record the store directory prefixes that LogState.history reads in each micro-batch."""
    batches, original_history = [], LogState.history

    def history_spy(state, *args):
        df = original_history(state, *args)
        store_files = [file.partition("/store/")[2] for file in df.inputFiles()]
        batches.append({file.partition("-")[0] for file in store_files if file})
        return df

    monkeypatch.setattr(LogState, "history", history_spy)
    return batches


def test_capture_reads_revisions_from_state_synced_with_log(
    spark, tables, store_dir, log_folders_read, monkeypatch
):
    monkeypatch.setattr(log_state, "FOLDERS_PER_SEED", 3)
    log = [{"id": "a", "rev": "4-a"}, {"id": "a", "rev": "9-lost", "applied": False}]
    input_dir = tables(revstore=log, pushed_docs=[{"id": "a", "rev": "20-pushed"}])
    import_revision_store(spark, input_dir, store_dir)

    def run_capture(file_no, *minutes):
        rows = [poll("a", minute, arrival_no=minute) for minute in minutes]
        write_table(
            Path(input_dir, f"polled_rows.parquet/{file_no}.parquet"),
            "polled_rows",
            rows,
        )
        stream_capture(spark, input_dir, store_dir, Follow())
        entries = stored(spark, store_dir, "revstore")
        assert_gap_free(entries)
        return [int(rev.partition("-")[0]) for _, rev in values(entries, "seq", "rev")]

    with crash_in(Store, "commit", after=True):
        run_capture(1, -5, 5)
    # Another job appends an edit that has not been seeded into the state store yet.
    append_revisions(spark, input_dir, store_dir, at(10))
    assert run_capture(2, 7, 15) == [4, 9, 5, 20, 21]
    assert run_capture(3, 12, 15) == [4, 9, 5, 20, 21]
    assert log_folders_read == [set(), {"revstore/tail"}, set()]

    # A purged tenant's stale state must be ignored when the tenant is registered again.
    purge_departed_tenants(spark, tables(app_dbs=[]), store_dir)
    assert run_capture(4, 1) == [1] and log_folders_read[-1] == set()
