from datetime import UTC, datetime, timedelta

import pytest

from tests.support import at, stored, values
from tidelog.cli import build_parser, main
from tidelog.streaming.delivery import Follow, Replay


def test_runs_sync_cycle_with_input_store_and_clock_options(
    spark, tables, store_dir, output_dir
):
    input_dir = tables(pushed_docs=[{"id": "a", "rev": "1-a", "body": "{}"}])
    dir_args = [
        "--input-dir",
        input_dir,
        "--store-dir",
        store_dir,
        "--result-dir",
        output_dir,
    ]
    main(["run_sync_cycle", *dir_args, "--clock", "2025-03-04T03:00+02:00"])

    assert values(spark.read.parquet(output_dir), "pushed", "saved") == [(1, 1)]
    assert values(stored(spark, store_dir, "app_records"), "id", "last_update") == [
        ("a", at(60))
    ]


@pytest.mark.parametrize(
    "arguments, name, expected",
    [
        (["scan_changed_since", "--lookback", "90"], "lookback", timedelta(seconds=90)),
        (["snapshot_at_time", "--time", "2025-03-04"], "time", at(0)),
        (["bundle_writes", "--size", "3"], "size", 3),
        (["union_table_changes", "--collections", "a", "b"], "collections", ["a", "b"]),
        (["import_revision_store", "--strict"], "strict", True),
        (["stream_capture", "--follow"], "delivery", Follow()),
        (["stream_capture", "--follow", "5 seconds"], "delivery", Follow("5 seconds")),
        (["stream_capture", "--replay", "8"], "delivery", Replay(8)),
    ],
)
def test_options_are_parsed_by_parameter_type(arguments, name, expected):
    assert (
        getattr(build_parser().parse_args([*arguments, "--input-dir", "in"]), name)
        == expected
    )


def test_clock_defaults_to_current_time():
    clock = build_parser().parse_args(["capture_changes", "--input-dir", "in"]).clock
    assert datetime.now(UTC) - clock < timedelta(minutes=1)


def test_prints_store_dir_when_not_specified(spark, tables, capsys):
    main(
        [
            "import_revision_store",
            "--input-dir",
            tables(revstore=[{"id": "a", "rev": "1-a"}]),
        ]
    )
    store_dir = capsys.readouterr().err.partition("the store is in ")[2].strip()
    assert values(stored(spark, store_dir, "revstore"), "rev") == [("1-a",)]
