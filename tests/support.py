"""Test helpers for building input tables and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tidelog.sources.store import Store

_TEXT = pa.string()
_LONG = pa.int64()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")
_TENANT = {"appid": _TEXT, "dbname": _TEXT}
_DOCUMENT = _TENANT | {"id": _TEXT}
_REVISION = _DOCUMENT | {"rev": _TEXT}
_RESPONSE = {
    "status": pa.int32(),
    "results": pa.list_(pa.struct({"id": _TEXT, "ok": _FLAG})),
}

# Defined independently of the library's schemas so that the tests can catch errors in them.
TABLE_SCHEMAS = {
    "app_dbs": _TENANT | {"endpoint": _TEXT},
    "revstore": _REVISION
    | {"global_seq": _LONG, "last_update": _TIME, "deleted": _FLAG, "applied": _FLAG},
    "feed_checkpoints": _TENANT | {"seq": _LONG, "checkpoint_ts": _TIME},
    "localdocs": _REVISION | {"doc": _TEXT},
    "app_records": _DOCUMENT | {"last_update": _TIME, "body": _TEXT},
    "app_teams": _DOCUMENT
    | {
        "name": _TEXT,
        "founded": pa.date32(),
        "active": _FLAG,
        "budget": pa.decimal128(12, 2),
        "colours": pa.list_(_TEXT),
        "ground": pa.struct({"name": _TEXT, "seats": pa.int32()}),
        "last_update": _TIME,
    },
    "app_matches": _DOCUMENT
    | {"score": _TEXT, "home": _TEXT, "away": _TEXT}
    | {"attendance": pa.int32(), "last_update": _TIME},
    "polled_rows": _TENANT | {"arrival_no": _LONG, "polled_at": _TIME, "record": _TEXT},
    "pushed_docs": _REVISION
    | {"pos": _LONG, "batch_id": _LONG, "replica": _TEXT, "received_at": _TIME}
    | {"new_edits": _FLAG, "deleted": _FLAG, "body": _TEXT},
    "save_replies": {"batch_id": _LONG} | _RESPONSE,
    "bulk_docs_replies": {"request_id": _LONG} | _RESPONSE,
    "replica_revs": _REVISION
    | {
        "replica": _TEXT,
        "local_seq": _LONG,
        "parent_rev": _TEXT,
        "deleted": _FLAG,
        "body": _TEXT,
    },
    "sync_requests": _TENANT
    | {"request_id": _LONG, "replica": _TEXT, "received_at": _TIME, "route": _TEXT}
    | {"since": _TEXT, "page_limit": _TEXT, "payload": _TEXT},
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on 4 March 2025."""
    return datetime(2025, 3, 4, tzinfo=UTC) + timedelta(minutes=minutes)


def _default_values(row_number: int) -> dict:
    """Return the default column values for a table's nth row."""
    sequence_columns = ("global_seq", "arrival_no", "pos", "request_id", "local_seq")
    return dict.fromkeys(sequence_columns, row_number) | {
        "appid": "club",
        "dbname": "main",
        "replica": "phone",
        "batch_id": 1,
        "last_update": at(0),
        "polled_at": at(row_number),
        "received_at": at(row_number),
        "deleted": False,
        "applied": True,
        "new_edits": False,
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    filled_rows = [
        _default_values(row_number) | row for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(filled_rows, pa.schema(TABLE_SCHEMAS[name])), path
    )


def write_tables(input_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as directories. If omitted, `app_dbs` holds the default tenant."""
    for name in TABLE_SCHEMAS:
        table_rows = ({"app_dbs": [{}]} | rows).get(name, [])
        write_table(input_dir / f"{name}.parquet" / "0.parquet", name, table_rows)
    return str(input_dir)


def read_table(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def query(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in an input directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            rows = pq.read_table(
                f"{input_dir}/{name}.parquet", columns=list(TABLE_SCHEMAS[name])
            )
            connection.from_arrow(rows).create(name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def read_json_lines(directory: str) -> list:
    files = Path(directory).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def _normalize_value(value: object) -> object:
    match value:
        case dict():
            return tuple((name, _normalize_value(item)) for name, item in value.items())
        case list():
            return tuple(map(_normalize_value, value))
        case datetime():
            return value.astimezone(UTC).isoformat()
    return value


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    actual = Counter(map(_normalize_value, actual_rows))
    expected = Counter(map(_normalize_value, expected_rows))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Force small tables through the large-table code paths: groups are sliced and broadcast joins are
# disabled. The time zone is far from UTC and switches to daylight saving time within the test data.
LARGE_SCALE_CONF = {
    "spark.tidelog.minSliceRows": "3",
    "spark.tidelog.maxBroadcastKeys": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def evaluate(
    spark: SparkSession, expression: Column, **columns: list[str | None]
) -> list:
    """Evaluate the expression for each row of the given string columns."""
    df = spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, _TEXT)))
    )
    return df.select(expression).toArrow().column(0).to_pylist()


INVALID_JSON = object()


def parse_exact_json(
    text: str | None, parse_number: Callable[[str], object] = str
) -> object:
    """Parse strict JSON with numbers as ('number', literal), or return INVALID_JSON on failure."""

    def tag_number(literal: str) -> tuple:
        return "number", parse_number(literal)

    try:
        return json.loads(
            text, parse_int=tag_number, parse_float=tag_number, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_in(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash before (or `after`) a method's nth call and assert the enclosed job fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with (
        patch.object(owner, method, crash_on_nth_call),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def stored(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    return Store(spark, store_dir).read(table)


def assert_gap_free(log_df: DataFrame) -> None:
    positions = values(log_df, "appid", "dbname", "seq")
    sizes = Counter(position[:2] for position in positions)
    assert positions == [
        (*tenant, n + 1) for tenant, size in sizes.items() for n in range(size)
    ]


class RevSortKey(NamedTuple):
    generation: int
    text: str
    well_formed: bool


def rev_sort_key(rev: str | None) -> RevSortKey:
    """Return the sort key for a revision ID."""
    digits = re.fullmatch("[0-9]{1,18}", (rev or "").partition("-")[0])
    return RevSortKey(int(digits[0]) if digits else 0, rev, bool(digits))


def plan_nodes(df: DataFrame) -> Iterator[tuple]:
    """Run a query and yield each node of its executed plan with its ancestors, nearest first."""

    def walk(node, ancestors):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            yield from walk(
                node.executedPlan() if name.startswith("Ada") else node.plan(),
                ancestors,
            )
        else:
            yield node, ancestors
            children = node.children()
            for index in range(children.size()):
                yield from walk(children.apply(index), [node.nodeName(), *ancestors])

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), [])


def find_scan_nodes(df: DataFrame, path_fragment: str) -> list[tuple]:
    """Return the file scans in `plan_nodes` whose root paths contain `path_fragment`."""
    return [
        (node, ancestors)
        for node, ancestors in plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
        and path_fragment in node.relation().location().rootPaths().mkString(",")
    ]


def get_scan_metric(
    df: DataFrame, path_fragment: str, metric: str = "numOutputRows"
) -> int:
    """Sum a metric (rows read by default) over the file scans that match `path_fragment`."""
    return sum(
        node.metrics().apply(metric).value()
        for node, _ in find_scan_nodes(df, path_fragment)
    )


def count_rows_on_disk(directory: object) -> int:
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )
