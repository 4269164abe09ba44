"""Tests for syncing tenants across endpoint directories, including endpoint failures."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_gap_free, at, crash_in, stored, values, write_table
from tidelog.plans.endpoints import fetch_from_endpoints, sync_tenant_endpoints
from tidelog.sources.endpoints import Endpoints

REPORT_COLUMNS = [
    "dbname",
    "reachable",
    "captured",
    "delivered",
    "waiting",
    "records",
    "last_seq",
]


def write_app_records(app_dir: Path, records: list[dict]) -> None:
    write_table(app_dir / "records.parquet/0.parquet", "app_records", records)


def write_app_with_string_timestamps(
    app_dir: Path, dbname: str, formats: object, **timestamps: str
) -> None:
    base_row = {"appid": "club", "dbname": dbname, "body": "own"}
    rows = [base_row | {"id": key, "last_update": ts} for key, ts in timestamps.items()]
    app_dir.mkdir()
    pq.write_table(pa.Table.from_pylist(rows), app_dir / "records.parquet")
    (app_dir / "endpoint.json").write_text(json.dumps({"time_formats": formats}))


def saves(app_dir: Path) -> list[list[tuple]]:
    batches = [pq.read_table(path) for path in sorted(app_dir.glob("saves/*"))]
    rows = [
        batch.select(["dbname", "id", "op", "last_update"]).to_pylist()
        for batch in batches
    ]
    return [sorted(tuple(row.values()) for row in batch) for batch in rows]


def test_endpoint_failures_are_isolated_and_pending_edits_are_retried(
    spark, tables, tmp_path, store_dir
):
    shared_dir = tmp_path / "shared é%20"
    string_ts_dir = tmp_path / "spelled"
    app_dirs = {
        "main": shared_dir,
        "second": f"{shared_dir}/",
        "spelled": string_ts_dir,
        "nowhere": None,
    }
    app_dirs |= {name: tmp_path / name for name in ("missing", "corrupt", "full")}
    records = [
        {"id": "a"},
        {"id": "a", "dbname": "second"},
        {"id": "stray", "dbname": "spelled"},
    ]
    write_app_records(
        shared_dir, [*records, {"id": "before the mark", "last_update": at(-60)}]
    )
    formats = ["dd.MM.yyyy HH:mm:ss.SSSSSS", "yyyy/MM/dd hh a XXX"]
    timestamps = {
        "a": "04.03.2025 00:01:00.5",
        "b": "2025/03/04 02 AM +01:00",
        "c": "soon",
    }
    write_app_with_string_timestamps(string_ts_dir, "spelled", formats, **timestamps)
    for name in ("corrupt", "full"):
        write_app_records(app_dirs[name], [{"id": "a", "dbname": name}])
    # Inject synthetic faults: an invalid Parquet file and a file blocking the saves directory.
    (tmp_path / "corrupt/records.parquet/1.parquet").write_text("not a table at all")
    (tmp_path / "full/saves").touch()

    registry = [
        {"dbname": n, "endpoint": path and str(path)} for n, path in app_dirs.items()
    ]
    edits = [
        {"dbname": n, "id": "a", "rev": "2-b", "deleted": n == "second"}
        for n in app_dirs
    ]
    edits += [
        {"id": "a", "rev": "2-a"},
        {"id": "new", "rev": "1-a"},
        {"id": "a", "rev": "2-b"},
    ]
    checkpoint = {"seq": 0, "checkpoint_ts": at(-30)}
    input_dir = tables(
        app_dbs=registry, pushed_docs=edits, feed_checkpoints=[checkpoint]
    )
    assert values(
        sync_tenant_endpoints(spark, input_dir, store_dir, at(90)), *REPORT_COLUMNS
    ) == [
        ("corrupt", False, 0, 0, 1, None, 0),
        ("full", True, 1, 0, 1, 1, 1),
        ("main", True, 1, 2, 0, 3, 4),
        ("missing", False, 0, 0, 1, None, 0),
        ("nowhere", False, 0, 0, 1, None, 0),
        ("second", True, 1, 1, 0, 0, 2),
        ("spelled", True, 2, 1, 0, 3, 3),
    ]
    written = [
        ("main", "a", "update"),
        ("main", "new", "create"),
        ("second", "a", "delete"),
    ]
    assert saves(shared_dir) == [[(*write, at(90)) for write in written]]
    assert saves(string_ts_dir) == [
        [("spelled", "a", "update", "04.03.2025 01:30:00.000000")]
    ]

    def read_stored(name):
        return stored(spark, store_dir, name)

    captured_df = read_stored("revstore").filter("dbname = 'spelled' AND seq < 3")
    assert values(captured_df, "id", "last_update") == [
        ("a", at(1 + 0.5 / 60)),
        ("b", at(60)),
    ]
    assert values(read_stored("revstore").filter("NOT applied"), "dbname", "rev") == [
        ("main", "2-a")
    ]
    assert values(read_stored("rejected_records"), "id", "unreadable_time") == [
        ("c", "soon")
    ]
    expected_checkpoints = [
        ("full", 1),
        ("main", 0),
        ("main", 4),
        ("second", 2),
        ("spelled", 3),
    ]
    assert (
        values(read_stored("feed_checkpoints"), "dbname", "seq") == expected_checkpoints
    )
    errors = dict(values(read_stored("endpoint_problems"), "dbname", "reason"))
    assert errors.keys() == {"corrupt", "full", "missing", "nowhere"}
    assert (
        "1.parquet is unreadable" in errors["corrupt"]
        and "missing" in errors["missing"]
    )

    # The next input omits the edits. One application has merged its batch and made a newer change.
    (tmp_path / "corrupt/records.parquet/1.parquet").unlink()
    (tmp_path / "full/saves").unlink()
    write_app_records(app_dirs["missing"], [])
    write_app_records(
        shared_dir,
        [{"id": "a", "last_update": at(100)}, {"id": "new", "last_update": at(90)}],
    )
    (shared_dir / "saves").rename(shared_dir / "merged")
    retry_report_df = sync_tenant_endpoints(
        spark, tables(app_dbs=registry), store_dir, at(120)
    )
    assert values(retry_report_df, *REPORT_COLUMNS) == [
        ("corrupt", True, 1, 1, 0, 1, 2),
        ("full", True, 0, 1, 0, 1, 2),
        ("main", True, 1, 0, 0, 2, 5),
        ("missing", True, 0, 1, 0, 1, 1),
        ("nowhere", False, 0, 0, 1, None, 0),
        ("second", True, 0, 0, 0, 0, 2),
        ("spelled", True, 0, 0, 0, 3, 3),
    ]
    assert (saves(shared_dir), len(saves(string_ts_dir))) == ([], 1)
    assert_gap_free(read_stored("revstore"))


@pytest.mark.parametrize("after_the_save", [False, True])
def test_retry_after_save_crash_delivers_exactly_once_without_reverting(
    spark, tables, tmp_path, store_dir, after_the_save
):
    write_app_records(tmp_path / "app", [{"id": "a", "last_update": at(5)}])
    input_dir = tables(
        app_dbs=[{"endpoint": str(tmp_path / "app")}],
        revstore=[{"id": "a", "rev": "1-a"}],
        pushed_docs=[{"id": "a", "rev": "2-b", "body": "pushed"}],
    )
    with crash_in(Endpoints, "save", after=after_the_save):
        sync_tenant_endpoints(spark, input_dir, store_dir, at(10))
    report_df = sync_tenant_endpoints(spark, input_dir, store_dir, at(20))

    saved_at = at(10 if after_the_save else 20)
    assert values(report_df, *REPORT_COLUMNS) == [("main", True, 0, 1, 0, 1, 3)]
    assert saves(tmp_path / "app") == [[("main", "a", "update", saved_at)]]
    log_df = stored(spark, store_dir, "revstore")
    assert values(log_df.filter("seq = 3"), "rev", "last_update") == [("2-b", saved_at)]


def test_quarantined_record_is_captured_once_timestamp_is_parseable(
    spark, tables, tmp_path, store_dir
):
    timestamps = {
        "a": "2025-03-04 00:01",
        "b": "March 4th, 2025 at 12:02 am",
        "c": "soon",
    }
    write_app_with_string_timestamps(
        tmp_path / "main", "main", ["yyyy-MM-dd HH:mm"], **timestamps
    )
    write_app_with_string_timestamps(
        tmp_path / "away", "away", ["yyyy-MM-dd HH:mm"], d="soon"
    )
    registry = [
        {"dbname": name, "endpoint": str(tmp_path / name)} for name in ("main", "away")
    ]
    input_dir = tables(app_dbs=registry)
    sync_tenant_endpoints(spark, input_dir, store_dir, at(60))

    # The checkpoint is already past the record when its timestamp format is configured.
    (tmp_path / "main/endpoint.json").write_text(
        json.dumps({"time_formats": ["month_first"]})
    )
    (tmp_path / "away/records.parquet").unlink()
    sync_tenant_endpoints(spark, input_dir, store_dir, at(120))
    logged = values(stored(spark, store_dir, "revstore"), "seq", "id", "last_update")
    assert logged == [(1, "a", at(1)), (2, "b", at(2))]
    quarantined = values(stored(spark, store_dir, "rejected_records"), "dbname", "id")
    assert quarantined == [("away", "d"), ("main", "c")]


def test_fetch_distinguishes_absent_records_from_unusable_endpoints(
    spark, tables, tmp_path, store_dir
):
    write_app_records(tmp_path / "main", [{"id": "a", "body": "own"}])
    invalid_formats = {
        "undeclared": [],
        "no list": "dd.MM.yyyy",
        "no pattern": ["dd.MM.yyyy ['"],
    }
    for name, formats in invalid_formats.items():
        write_app_with_string_timestamps(tmp_path / name, name, formats, a="04.03.2025")
    registry = [
        {"dbname": name, "endpoint": str(tmp_path / name)}
        for name in ("main", *invalid_formats)
    ]
    registry.append({"dbname": "scheme", "endpoint": "unheard-of://host/path"})
    lookup = {"route": "_all_docs", "payload": '["a", "b"]'}
    input_dir = tables(
        app_dbs=registry, sync_requests=[row | lookup for row in registry]
    )

    fetched_df = fetch_from_endpoints(spark, input_dir, store_dir)
    results = values(
        fetched_df.filter("status != 'unreachable'"), "dbname", "id", "status", "body"
    )
    assert results == [("main", "a", "found", "own"), ("main", "b", "absent", None)]
    assert fetched_df.count() == 2 * len(registry)


def test_fetch_scans_only_requested_endpoints(spark, tables, tmp_path, store_dir):
    registry = [
        {"dbname": name, "endpoint": str(tmp_path / name)} for name in ("main", "idle")
    ]
    for tenant in registry:
        write_app_records(
            Path(tenant["endpoint"]), [{"dbname": tenant["dbname"], "id": "a"}]
        )
    request = {"route": "_all_docs", "payload": '["a", "b"]'}
    input_dir = tables(app_dbs=registry, sync_requests=[request])
    with patch.object(
        Endpoints, "_scan", autospec=True, side_effect=Endpoints._scan
    ) as scan_spy:
        fetched_df = fetch_from_endpoints(spark, input_dir, store_dir)
    assert values(fetched_df, "id", "status") == [("a", "found"), ("b", "absent")]
    scanned_paths = [
        str(path) for call in scan_spy.call_args_list for path in call.args[1]
    ]
    assert scanned_paths == [str(tmp_path / "main/records.parquet")]
