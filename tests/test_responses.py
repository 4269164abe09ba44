"""Tests for the response files written for read requests."""

import json

import pytest

from tests.support import read_json_lines, values
from tidelog.plans import feed, reads
from tidelog.plans.requests import validate_requests

DOCUMENT_X = {
    "_id": "x",
    "_rev": "2-c",
    "last_update": "2025-03-04T00:00:00Z",
    "n": None,
}


@pytest.fixture
def respond(spark, tables, output_dir):
    """Provide a job runner that returns ordered responses and quarantined requests' verdicts."""

    def run_job(job, route, *requests):
        input_dir = tables(
            revstore=[
                {"id": "x", "rev": "1-a"},
                {"id": "w", "rev": "1-e", "dbname": "other"},
                {"id": "y", "rev": "1-b"},
                {"id": "x", "rev": "2-c"},
            ],
            app_records=[{"id": "x", "body": '{"n":null,"_id":"fake"}'}],
            localdocs=[
                {"id": "c", "rev": "9-z", "doc": "{}"},
                {"id": "c", "rev": "10-a", "doc": '{"n":1}'},
            ],
            sync_requests=[{"route": route} | request for request in requests],
        )
        job(spark, input_dir, output_dir=output_dir)
        lines = sorted(
            read_json_lines(f"{output_dir}/responses"),
            key=lambda line: line["request_id"],
        )
        envelope_keys = ("request_id", "appid", "dbname")
        responses = [
            {k: v for k, v in line.items() if k not in envelope_keys} for line in lines
        ]
        quarantined = values(spark.read.parquet(f"{output_dir}/quarantine"), "verdict")
        return responses, [verdict for (verdict,) in quarantined]

    return run_job


def payload(value, **fields):
    return {"payload": json.dumps(value)} | fields


def test_feed_pages_include_resume_cursor(respond):
    requests = [{"since": "1", "page_limit": "1"}, {"since": "9"}, {"since": "now"}]
    entry = {"seq": 2, "id": "y", "changes": [{"rev": "1-b"}]}
    assert respond(feed.nest_changes, "_changes", *requests) == (
        [
            {"results": [entry], "last_seq": 3, "next_since": 2},
            {"results": [], "last_seq": 3, "next_since": 9},
        ],
        ["malformed"],
    )


def test_revs_diff_isolates_tenants_and_preserves_order_and_duplicates(respond):
    revs_by_id = {"x": ["3-z", "1-a", "3-a", "3-z"], "y": ["1-b"], "w": ["1-e"]}
    requests = [
        payload(revs_by_id),
        payload({}),
        payload({"x": [1]}),
        payload(revs_by_id, dbname="other"),
    ]
    missing = {"x": ["3-z", "3-a", "3-z"], "y": [], "w": ["1-e"]}
    assert respond(reads.revs_diff, "_revs_diff", *requests) == (
        [
            {"results": {key: {"missing": revs} for key, revs in missing.items()}},
            {"results": {}},
        ],
        ["malformed", "unknown_tenant"],
    )


def test_key_lookup_returns_response_even_without_matches(respond):
    row = {"id": "x", "key": "x", "value": {"_rev": "2-c"}, "doc": DOCUMENT_X}
    responses, _ = respond(
        reads.all_docs, "_all_docs", payload(["x", "y", "x", "_local/c"]), {}
    )
    assert responses == [
        {"offset": 0, "total_rows": 1, "rows": [row]},
        {"offset": 0, "total_rows": 0, "rows": []},
    ]


@pytest.mark.parametrize("job", [reads.bulk_get, reads.nest_bulk_get])
def test_bulk_get_returns_document_or_error_per_revision(respond, job):
    requested_docs = [{"id": "x", "rev": "1-a"}, {"id": "x", "rev": "2-c"}]
    error = {"id": "x", "rev": "1-a", "error": "not_found", "reason": "deleted"}
    requests = [payload({"docs": requested_docs}), payload({"docs": [{"id": "x"}]})]
    assert respond(job, "_bulk_get", *requests) == (
        [{"id": "x", "docs": [{"ok": DOCUMENT_X}, {"error": error}]}],
        ["malformed"],
    )


def test_local_document_response_includes_id_and_rev(respond):
    assert respond(
        reads.get_local_docs, "_local", {"payload": "c"}, {"payload": "C"}, {}
    ) == (
        [{"doc": {"_id": "_local/c", "_rev": "10-a", "n": 1}}],
        ["malformed"],
    )


def test_drain_feed_writes_contiguous_pages_covering_full_feed(
    spark, tables, output_dir
):
    log_rows = [
        {"id": f"doc{n % 4}", "rev": f"{n}-a", "global_seq": 100 - n} for n in range(8)
    ]
    feed.drain_feed(
        spark, tables(revstore=log_rows), output_dir=output_dir, page_limit=3
    )

    pages = sorted(
        read_json_lines(f"{output_dir}/pages"), key=lambda page: page["since"]
    )
    assert [(page["since"], page["next_since"]) for page in pages] == [
        (0, 3),
        (3, 6),
        (6, 8),
    ]
    revs = [entry["changes"][0]["rev"] for page in pages for entry in page["results"]]
    assert revs == [row["rev"] for row in reversed(log_rows)]


def test_requests_are_split_by_verdict_and_route(spark, tables, output_dir):
    info_request = {"route": "info", "request_id": 1, "received_at": None}
    requests = [info_request, info_request, {"route": "_all_docs", "payload": "[1]"}]
    validate_requests(spark, tables(sync_requests=requests), output_dir)

    assert values(
        spark.read.parquet(f"{output_dir}/servable/route=info"), "copies"
    ) == [(2,)]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert values(quarantine_df, "verdict", "payload") == [("malformed", "[1]")]
