"""Tests for change data capture into a store."""

import json
from datetime import timedelta
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    at,
    collect_dicts,
    read_table,
    settings,
    stored,
    values,
)
from tidelog.plans import capture
from tidelog.schemas import REVISION_KEY
from tidelog.sources.store import Store
from tidelog.sources.tables import InvalidInput


def poll(document_id, last_update, **overrides):
    return {
        "record": json.dumps({"id": document_id, "last_update": last_update})
    } | overrides


def test_capture_logs_changes_checkpoints_and_quarantines_invalid_rows(
    spark, tables, store_dir
):
    input_dir = tables(
        app_dbs=[{}, {"dbname": "quiet"}, {"dbname": "unpolled"}],
        revstore=[{"id": "same", "rev": "1-a"}, {"id": "older", "rev": "3-a"}],
        polled_rows=[
            poll("same", "Mar 4 2025"),
            poll("older", "2025-03-05"),
            poll("older", "2025-03-01"),
            poll("new", at(1).timestamp()),
            poll("new", "soon"),
            poll(7, 0, dbname="quiet"),
            poll("new", 0, dbname="gone"),
            {"record": "<html>"},
        ],
    )
    result_df = capture.capture_changes(spark, input_dir, store_dir, clock=at(60))

    assert values(result_df, "seq", "id", "status", "generation", "last_seq") == [
        (3, "older", "changed", 4, 4),
        (4, "new", "new", 1, 4),
    ]
    appended_df = stored(spark, store_dir, "revstore").where("seq > 2")
    assert values(appended_df, "seq", "rev") == values(result_df, "seq", "rev")
    checkpoints_df = stored(spark, store_dir, "feed_checkpoints")
    assert values(checkpoints_df, "dbname", "seq", "checkpoint_ts") == [
        ("main", 4, at(60)),
        ("quiet", 0, at(60)),
    ]
    assert values(
        stored(spark, store_dir, "rejected_polls"), "arrival_no", "reason"
    ) == [
        (5, "unreadable_time"),
        (6, "no_string_id"),
        (7, "unknown_tenant"),
        (8, "not_an_object"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        capture.capture_changes,
        capture.capture_since_checkpoint,
        capture.mint_revisions,
        capture.tombstone_vanished_records,
    ],
)
def test_generated_revs_are_new_and_independent_of_partitioning(spark, odd_dir, job):
    generated_revs = values(job(spark, odd_dir), *REVISION_KEY, "generation")
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert (
            values(job(spark, odd_dir), *REVISION_KEY, "generation") == generated_revs
        )

    existing_revs = {row["rev"] for row in read_table(odd_dir, "revstore")}
    assert generated_revs
    for *_, rev, generation in generated_revs:
        assert rev.startswith(f"{generation}-") and rev not in existing_revs


def test_lookback_captures_row_committed_after_checkpoint(spark, tables):
    input_dir = tables(
        feed_checkpoints=[{"seq": 0, "checkpoint_ts": at(30)}],
        app_records=[{"id": "late", "last_update": at(29)}],
    )
    assert capture.capture_since_checkpoint(spark, input_dir).isEmpty()
    captured_df = capture.capture_since_checkpoint(
        spark, input_dir, lookback=timedelta(minutes=5)
    )
    assert values(captured_df, "id") == [("late",)]


@pytest.mark.parametrize(
    "job, table",
    [
        (capture.capture_changes, "polled_rows"),
        (capture.capture_since_checkpoint, "app_records"),
        (capture.tombstone_vanished_records, "app_records"),
    ],
)
def test_failed_read_commits_nothing(spark, tables, store_dir, job, table):
    input_dir = tables(revstore=[{"id": "a", "rev": "1-a"}])
    # Simulate a corrupt Parquet file.
    Path(f"{input_dir}/{table}.parquet/1.parquet").write_text(
        "this is not a Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, input_dir, store_dir)
    assert Store(spark, store_dir).version == 0


def test_missing_id_column_raises_instead_of_tombstoning_records(
    spark, tables, store_dir
):
    input_dir = tables(revstore=[{"id": "a", "rev": "1-a"}])
    spark.range(1).toDF("key").toPandas().to_parquet(
        f"{input_dir}/app_records.parquet/0.parquet"
    )
    with pytest.raises(
        InvalidInput, match="app_records.id should be string but is missing"
    ):
        capture.tombstone_vanished_records(spark, input_dir, store_dir)


def test_extracted_table_changes_can_be_captured(spark, tables, output_dir):
    input_dir = tables(app_teams=[{"id": "teams/1"}], app_matches=[{"id": "matches/1"}])
    copytree(input_dir, output_dir, ignore=ignore_patterns("polled_rows.parquet"))
    capture.union_table_changes(spark, input_dir, output_dir)

    captured_df = capture.capture_changes(spark, output_dir)
    assert values(captured_df, "id", "last_update") == [
        ("matches/1", at(0)),
        ("teams/1", at(0)),
    ]


def test_backfill_initializes_store_and_never_overwrites_existing_log(
    spark, tables, tmp_path
):
    input_dir = tables(
        app_dbs=[{}, {"dbname": "empty"}],
        revstore=[{"id": "ignored", "rev": "1-a"}],
        app_teams=[{"id": "b"}, {"id": "a", "last_update": at(1)}],
    )
    new_store_dir = str(tmp_path / "new")
    existing_store_dir = str(tmp_path / "used")
    capture.backfill_revision_log(spark, input_dir, new_store_dir)

    log_df = stored(spark, new_store_dir, "revstore")
    assert values(log_df, "seq", "id") == [(1, "b"), (2, "a")]
    assert all(row["rev"].startswith("1-") for row in collect_dicts(log_df))
    checkpoints_df = stored(spark, new_store_dir, "feed_checkpoints")
    assert values(checkpoints_df, "dbname", "seq") == [("empty", 0), ("main", 2)]

    capture.capture_changes(spark, input_dir, existing_store_dir)
    with pytest.raises(FileExistsError):
        capture.backfill_revision_log(spark, input_dir, existing_store_dir)
