"""Tests for additive schema evolution of tables and records."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import at, crash_in, collect_dicts, get_scan_metric, stored, values
from tidelog.plans.capture import union_table_changes
from tidelog.plans.collections import (
    ROWS_TABLE,
    evolve_collection_tables,
    read_collection,
)
from tidelog.plans.documents import rows_to_json
from tidelog.plans.writes import write_back_typed_table
from tidelog.sources import store as store_module
from tidelog.sources.evolution import TypeConflictError
from tidelog.sources.store import Append, Store, Upsert
from tidelog.sources.tables import InvalidInput


def add_file(input_dir, table, **row):
    base_row = {"appid": "club", "dbname": "main", "last_update": at(1)}
    path = Path(input_dir, f"{table}.parquet/later.parquet")
    pq.write_table(pa.Table.from_pylist([base_row | row]), path)


def test_new_column_is_null_for_rows_from_older_files(spark, tables):
    input_dir = tables(app_teams=[{"id": "old", "ground": {"name": "Field"}}])
    add_file(input_dir, "app_teams", id="new", coach="Sam", ground={"roofed": True})
    changes_df = union_table_changes(spark, input_dir).withColumnRenamed(
        "record", "body"
    )
    for result_df in (changes_df, rows_to_json(spark, input_dir)):
        new, old = (json.loads(body) for _, body in values(result_df, "id", "body"))
        assert (new["coach"], new["name"], old["coach"]) == ("Sam", None, None)
        assert new["ground"] == {"name": None, "seats": None, "roofed": True}
        assert old["ground"] == {"name": "Field", "seats": None, "roofed": None}


def test_type_conflict_between_files_fails_job(spark, tables):
    input_dir = tables(app_matches=[{"id": "old", "attendance": 5}])
    add_file(input_dir, "app_matches", id="new", attendance="many")
    with pytest.raises(TypeConflictError, match="app_matches.*INT.*STRING"):
        union_table_changes(spark, input_dir)


def test_write_backs_persist_when_export_adds_column(spark, tables, store_dir):
    def make_edits(key):
        return [
            {
                "id": f"matches/{key}",
                "rev": "1-a",
                "body": '{"score":"1-0","referee":"Kim"}',
            }
        ]

    write_back_typed_table(spark, tables(pushed_docs=make_edits(1)), store_dir)
    evolved_dir = tables(pushed_docs=make_edits(2))
    add_file(evolved_dir, "app_matches", id="matches/3", referee="Lee")
    write_back_typed_table(spark, evolved_dir, store_dir)
    assert values(
        stored(spark, store_dir, "app_matches"), "id", "score", "referee"
    ) == [
        ("matches/1", "1-0", None),
        ("matches/2", "1-0", "Kim"),
        ("matches/3", None, "Lee"),
    ]


def test_stored_table_schema_evolves_across_compactions(spark, store_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_TAIL_FOLDERS", 3)
    store = Store(spark, store_dir)
    projections = [
        "1 key, array(struct(1 x)) s",
        "2 key, 'b' `a.b`",
        "3 key, array(struct(3 y)) s",
    ]
    for projection in projections:
        df = spark.sql(f"SELECT {projection}")
        store.commit({"keyed": Upsert(df, ["key"]), "listed": Append(df)})
    with pytest.raises(
        TypeConflictError, match=r"listed.s\[].x is int but comes as string"
    ):
        store.commit({"listed": Append(spark.sql("SELECT array(struct('one' x)) s"))})
    for name in ("keyed", "listed"):
        assert collect_dicts(stored(spark, store_dir, name).orderBy("key")) == [
            {"key": 1, "s": [{"x": 1, "y": None}], "a.b": None},
            {"key": 2, "s": None, "a.b": "b"},
            {"key": 3, "s": [{"x": None, "y": 3}], "a.b": None},
        ]


def poll(day, arrival_no, doc_id, fields_json):
    record = (
        f'{{"id":"{doc_id}","last_update":0{"," if fields_json else ""}{fields_json}}}'
    )
    return {"polled_at": at(day * 24 * 60), "arrival_no": arrival_no, "record": record}


def collect_field_values(df):
    return {
        (row["id"], row["field"], row["kind"]): row[f"{row['kind']}_value"]
        for row in collect_dicts(df)
    }


def test_creates_one_column_per_field_name_and_type(spark, tables):
    fields_json = (
        r'"n":1,"N":1.0,"n_integer":1e2,"a.b":"x","a_b":"7","`":false,"":[1.50,{"k":null}],'
        r'"n2":-0,"max":9223372036854775807,"over":9223372036854775808,"gone":null,'
        r'"twice":"first","twice":true,"appid":"other"'
    )
    result_df = evolve_collection_tables(
        spark, tables(polled_rows=[poll(0, 1, "", fields_json)])
    )
    assert {
        key[1:]: value for key, value in collect_field_values(result_df).items()
    } == {
        ("n", "integer"): 1,
        ("N", "double"): 1.0,
        ("n_integer", "double"): 100.0,
        ("a.b", "string"): "x",
        ("a_b", "string"): "7",
        ("`", "boolean"): False,
        ("", "json"): '[1.50,{"k":null}]',
        ("n2", "integer"): 0,
        ("max", "integer"): 2**63 - 1,
        ("over", "double"): 2.0**63,
        ("twice", "boolean"): True,
        ("appid", "string"): "other",
    }


def test_daily_loads_add_columns_and_resume_after_crash(spark, tables, store_dir):
    polls = [poll(0, 1, "teams/a", '"size":1'), poll(0, 9, "teams/b", '"size":2')]
    polls += [poll(0, 2, "teams/c", '"size":3'), poll(0, 3, "notes/a", '"text":"hi"')]
    polls += [
        poll(1, 4, "teams/b", '"late":true'),
        poll(1, 5, "teams/c", '"size":"big"'),
    ]
    polls += [poll(1, 6, "broken", "junk")]
    input_dir = tables(polled_rows=polls)
    with crash_in(Store, "commit", call=2):
        evolve_collection_tables(spark, input_dir, store_dir)
    assert read_collection(Store(spark, store_dir), "teams").columns[5:] == [
        "size_integer"
    ]

    for _ in range(2):
        result_df = evolve_collection_tables(spark, input_dir, store_dir)
    store = Store(spark, store_dir)
    teams_df = read_collection(store, "teams")
    notes_df = read_collection(store, "notes")
    assert values(teams_df, "id", *teams_df.columns[5:]) == [
        ("teams/a", None, 1, None),
        ("teams/b", None, 2, None),
        ("teams/c", None, None, "big"),
    ]
    assert values(result_df.filter("id = 'teams/a'"), "field", "kind", "added_on") == [
        ("late", "boolean", date(2025, 3, 5)),
        ("size", "integer", date(2025, 3, 4)),
        ("size", "string", date(2025, 3, 5)),
    ]
    assert (
        values(notes_df, "text_string") == [("hi",)]
        and get_scan_metric(notes_df, ROWS_TABLE) == 1
    )
    assert values(store.read("unusable_polls"), "arrival_no", "reason") == [
        (6, "not_an_object")
    ]

    over_limit_dir = tables(polled_rows=[poll(2, 10, "teams/a", '"wide":1')])
    with pytest.raises(InvalidInput, match="more than 4 typed columns"):
        evolve_collection_tables(spark, over_limit_dir, store_dir, max_columns=4)
    assert Store(spark, store_dir).version == 2
