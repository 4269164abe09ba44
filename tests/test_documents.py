"""Tests for conversions between typed rows, records and documents."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    parse_exact_json,
    read_json_lines,
    rev_sort_key,
    read_table,
    settings,
    stored,
    values,
)
from tidelog.operators import documents
from tidelog.plans.capture import union_table_changes
from tidelog.plans.conflicts import push_field_diff
from tidelog.plans.documents import from_documents, rows_to_json, to_documents
from tidelog.plans.requests import unpack_bulk_docs
from tidelog.plans.writes import write_back_typed_table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def key_of(row):
    return row["appid"], row["dbname"], row["id"]


def omit_keys(mapping, *keys):
    return {key: value for key, value in mapping.items() if key not in keys}


def stable_text(value):
    match value:
        case dict():
            return (
                "{"
                + ",".join(f'"{name}":{stable_text(v)}' for name, v in value.items())
                + "}"
            )
        case list():
            return "[" + ",".join(map(stable_text, value)) + "]"
        case datetime():
            return '"' + f"{value:%Y-%m-%dT%H:%M:%S.%f}".rstrip("0").rstrip(".") + '"'
        case date():
            return f'"{value}"'
        case Decimal():
            return str(value)
    return json.dumps(value, ensure_ascii=False).replace("\\u001f", "\\u001F")


def test_rows_to_json_is_independent_of_session_time_zone(spark, input_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = {
            key_of(row): row["body"]
            for row in collect_dicts(rows_to_json(spark, input_dir))
        }
    teams = read_table(input_dir, "app_teams")
    assert actual == {
        key_of(row): stable_text(omit_keys(row, "appid", "dbname")) for row in teams
    }


def test_union_table_changes_converts_rows_to_records(spark, input_dir):
    rows = {
        (name, *key_of(row)): omit_keys(row, "appid", "dbname")
        for name in ("teams", "matches")
        for row in read_table(input_dir, f"app_{name}")
    }
    changes = collect_dicts(union_table_changes(spark, input_dir))
    assert changes
    for change in changes:
        row, record = rows[change["table_name"], *key_of(change)], parse_exact_json(
            change["record"]
        )
        assert datetime.fromisoformat(record.pop("last_update")) == row["last_update"]
        assert record == parse_exact_json(stable_text(omit_keys(row, "last_update")))


def test_arbitrary_schema_round_trips_through_json(spark):
    source_df = spark.sql(
        """SELECT 5L AS `a.b`, 1.5D AS ratio, 1.50BD AS price, DATE'2025-03-04' AS day,
                  array(named_struct('at', TIMESTAMP'2025-03-04 09:05:00.250Z'), NULL) AS visits,
                  map('z', TIMESTAMP_NTZ'2025-03-04 09:05:00', 'a', NULL) AS times"""
    )
    bodies_df = source_df.select(documents.row_as_json(source_df).alias("body"))
    assert bodies_df.first().body == (
        '{"a.b":5,"ratio":1.5,"price":1.50,"day":"2025-03-04",'
        '"visits":[{"at":"2025-03-04T09:05:00.25"},null],'
        '"times":{"a":null,"z":"2025-03-04T09:05:00"}}'
    )
    typed_df = documents.cast_to_schema(bodies_df, source_df.schema)
    assert (
        typed_df.filter("reason IS NULL").select("typed.*").collect()
        == source_df.collect()
    )


def test_cast_to_schema_rejects_coercion_and_data_loss(spark):
    schema = StructType.fromDDL(
        "n int, price decimal(4, 2), tags array<string>, at struct<x: date>"
    )
    reasons = {
        '{"n":-2147483648,"price":1.500,"tags":[null],"at":{},"other":1}': None,
        '{"n":null}': None,
        '{"n":2147483648}': "n is not int",
        '{"n":1.0}': "n is not int",
        '{"n":1e2}': "n is not int",
        '{"n":"1"}': "n is not int",
        '{"price":1.005}': "price is not decimal(4,2)",
        '{"price":100}': "price is not decimal(4,2)",
        '{"tags":["a",1]}': "tags is not array<string>",
        '{"at":{"x":"2025-02-30"}}': "at is not struct<x:date>",
        "[]": "body is not a JSON object",
    }
    bodies_df = spark.createDataFrame([(body,) for body in reasons], "body string")
    assert (
        dict(values(documents.cast_to_schema(bodies_df, schema), "body", "reason"))
        == reasons
    )


def test_schema_mismatch_is_quarantined_without_fallback_to_lower_rev(
    spark, tables, store_dir
):
    input_dir = tables(
        app_teams=[{"id": "teams/1", "name": "Old"}],
        pushed_docs=[
            {"id": "teams/1", "rev": "2-a", "body": '{"name":"Lesser"}'},
            {"id": "teams/1", "rev": "3-a", "body": '{"name":7}'},
            {
                "id": "teams/2",
                "rev": "1-a",
                "body": '{"name":"New","ground":{"seats":40}}',
            },
        ],
    )
    write_back_typed_table(spark, input_dir, store_dir, collection="teams")

    teams_df = stored(spark, store_dir, "app_teams").selectExpr("name", "ground.seats")
    assert values(teams_df, "name", "seats") == [("New", 40), ("Old", None)]
    quarantined_df = stored(spark, store_dir, "misfit_edits")
    assert values(quarantined_df, "rev", "reason") == [("3-a", "name is not string")]


def test_to_documents_adds_metadata_and_preserves_other_fields(
    spark, input_dir, output_dir
):
    records = {key_of(row): row for row in read_table(input_dir, "app_records")}
    exported = collect_dicts(to_documents(spark, input_dir, output_dir=output_dir))

    for row in exported:
        record = records[key_of(row)]
        document = parse_exact_json(row["doc"])
        last_update = document.pop("last_update")
        assert (last_update and datetime.fromisoformat(last_update)) == record[
            "last_update"
        ]
        body_fields = omit_keys(parse_exact_json(record["body"]), "id", "last_update")
        assert document == body_fields | {"_id": row["id"], "_rev": row["rev"]}
    written = [line["doc"] for line in read_json_lines(f"{output_dir}/documents")]
    assert sorted(json.dumps(doc, sort_keys=True) for doc in written) == sorted(
        json.dumps(json.loads(row["doc"]), sort_keys=True) for row in exported
    )
    invalid_keys = {
        key
        for key, row in records.items()
        if not isinstance(parse_exact_json(row["body"]), dict)
    }
    assert (
        set(map(key_of, collect_dicts(spark.read.parquet(f"{output_dir}/quarantine"))))
        == invalid_keys
    )


def test_record_round_trips_through_document(spark):
    records_df = spark.createDataFrame(
        [("a", "2-x", at(0), '{"n":1.50}'), ("b", "1-x", None, "[]")],
        ["id", "rev", "last_update", "body"],
    )
    restored_df = documents.from_documents(
        documents.to_documents(records_df).select("doc")
    )
    assert values(restored_df, "id", "rev", "deleted", "body") == [
        (None, None, None, None),
        ("a", "2-x", False, '{"last_update":"2025-03-04T00:00:00Z","n":1.50}'),
    ]


@pytest.mark.parametrize(
    "job, column", [(unpack_bulk_docs, "body"), (from_documents, "record")]
)
def test_unpacked_documents_preserve_non_metadata_fields(spark, input_dir, job, column):
    payloads = {
        row["request_id"]: row["payload"]
        for row in read_table(input_dir, "sync_requests")
    }
    unpacked = collect_dicts(job(spark, input_dir))
    assert unpacked
    for row in unpacked:
        source_doc = parse_exact_json(payloads[row["request_id"]])["docs"][
            row["doc_index"]
        ]
        id_field = {"id": source_doc["_id"]} if column == "record" else {}
        assert (
            parse_exact_json(row[column])
            == omit_keys(source_doc, "_id", "_rev", "_deleted") | id_field
        )


def test_field_diff_matches_python_reference(spark, input_dir):
    edits = [
        row
        for row in read_table(input_dir, "pushed_docs")
        if row["new_edits"] is False and row["id"] is not None
        if rev_sort_key(row["rev"]).well_formed
    ]
    edits.sort(key=lambda row: (rev_sort_key(row["rev"]), -row["pos"]))
    bodies = {key_of(row): row["body"] for row in read_table(input_dir, "app_records")}

    expected = []
    for key, edit in {key_of(row): row for row in edits}.items():
        old, new = parse_exact_json(bodies.get(key), Decimal), parse_exact_json(
            edit["body"], Decimal
        )
        if not edit["deleted"] and isinstance(old, dict) and isinstance(new, dict):
            changes = {
                name: "changed" for name in old.keys() & new if old[name] != new[name]
            }
            changes |= dict.fromkeys(new.keys() - old, "added")
            changes |= dict.fromkeys(old.keys() - new, "removed")
            expected += [
                (*key, name, edit["rev"], change) for name, change in changes.items()
            ]

    diff_df = push_field_diff(spark, input_dir)
    assert expected
    assert_same_rows(
        collect_dicts(diff_df), [dict(zip(diff_df.columns, row)) for row in expected]
    )
