"""End-to-end tests that exactly one response is written for each served request."""

import json

from tests.support import at, read_json_lines, stored, values
from tidelog.plans.feed import capture_and_serve_feed
from tidelog.plans.reads import answer_bulk_get
from tidelog.plans.writes import answer_bulk_docs


def read_responses(output_dir):
    return sorted(
        read_json_lines(f"{output_dir}/responses"), key=lambda row: row["request_id"]
    )


def test_feed_request_captures_paginates_and_checkpoints(
    spark, tables, store_dir, output_dir
):
    input_dir = tables(
        revstore=[{"id": "a", "rev": "1-a"}],
        feed_checkpoints=[{"seq": 1, "checkpoint_ts": at(10)}],
        app_records=[
            {"id": key, "last_update": at(n)} for key, n in zip("abc", (12, 11, 10))
        ],
        sync_requests=[
            {"route": "_changes", "since": since} for since in ("1", "7", "junk")
        ],
    )
    pages = capture_and_serve_feed(
        spark, input_dir, store_dir, output_dir, clock=at(20)
    )
    assert values(
        pages, "request_id", "seq", "id", "generation", "minted", "last_seq"
    ) == [
        (1, 2, "b", 1, True, 3),
        (1, 3, "a", 2, True, 3),
        (2, 0, None, None, None, 3),
    ]
    entries = values(stored(spark, store_dir, "revstore"), "seq", "id", "rev")[1:]
    results = [
        {"seq": seq, "id": key, "changes": [{"rev": rev}]} for seq, key, rev in entries
    ]
    actual = [
        (r["results"], r["last_seq"], r["next_since"])
        for r in read_responses(output_dir)
    ]
    assert actual == [(results, 3, 3), ([], 3, 7)]
    checkpoints = stored(spark, store_dir, "feed_checkpoints")
    assert values(checkpoints, "seq", "checkpoint_ts") == [(1, at(10)), (3, at(20))]


def test_bulk_docs_persists_edits_and_responds_in_order(
    spark, tables, store_dir, output_dir
):
    def make_push(minute, *docs, **flags):
        documents = [{"_id": key, "_rev": rev, "at": minute} for key, rev in docs]
        payload = json.dumps({"docs": documents} | flags)
        return {"route": "_bulk_docs", "received_at": at(minute), "payload": payload}

    input_dir = tables(
        sync_requests=[
            make_push(
                9,
                ("a", "1-x"),
                ("b", "1-x"),
                ("c", "junk"),
                ("a", "1-x"),
                new_edits=False,
            ),
            make_push(5, ("a", "2-x"), new_edits=False),
            make_push(6, ("d", "1-x"), new_edits=False),
            make_push(7, ("_local/n", "4-x"), ("e", None)),
        ],
        bulk_docs_replies=[
            {"status": 200, "results": [{"id": "b", "ok": False}]},
            {"status": 201},
        ],
    )
    responses = answer_bulk_docs(spark, input_dir, store_dir, output_dir)
    [(new_rev,)] = values(stored(spark, store_dir, "localdocs"), "rev")
    assert new_rev.startswith("5-")
    assert values(responses, "request_id", "status", "local_revs", "last_seq") == [
        (1, 200, [], 2),
        (2, 200, [], 1),
        (3, 503, [], 1),
        (4, 200, [new_rev], 1),
    ]
    first, _, failed, local = read_responses(output_dir)
    assert [item.get("error") for item in first["results"]] == [
        None,
        "refused",
        "invalid",
        None,
    ]
    assert failed["error"] == "save_failed" and "results" not in failed
    assert local["results"] == [
        {"ok": True, "id": "_local/n", "rev": new_rev},
        {"ok": False, "id": "e", "error": "unauthorized"},
    ]
    log, records = (
        stored(spark, store_dir, name) for name in ("revstore", "app_records")
    )
    assert values(log, "seq", "rev", "applied") == [(1, "2-x", True), (2, "1-x", False)]
    assert values(records, "id", "last_update", "body") == [("a", at(5), '{"at":5}')]


def test_bulk_get_returns_one_response_with_found_ids_first(spark, tables, output_dir):
    pairs = [
        {"id": "a", "rev": "1-a"},
        {"id": "b", "rev": "1-a"},
        *[{"id": "b", "rev": "2-b"}] * 2,
    ]
    input_dir = tables(
        revstore=[{"id": "b", "rev": "2-b"}],
        app_records=[
            {"id": "b", "last_update": None, "body": '{"n":1.5,"id":7,"none":null}'}
        ],
        sync_requests=[
            {"route": "_bulk_get", "payload": json.dumps({"docs": docs})}
            for docs in (pairs, [])
        ],
    )
    responses = answer_bulk_get(spark, input_dir, output_dir=output_dir)
    document = {"_id": "b", "_rev": "2-b", "last_update": None, "n": 1.5, "none": None}
    not_found = {"error": {"error": "not_found", "reason": "deleted"}}
    results = [
        {"id": "b", "docs": [{"ok": document}, not_found]},
        {"id": "a", "docs": [not_found]},
    ]
    rows = values(responses, "request_id", "served", "not_found", "reply")
    assert [(*row[1:3], json.loads(row[3])) for row in rows] == [
        (1, 2, {"results": results}),
        (0, 0, {"results": []}),
    ]
    assert [response["results"] for response in read_responses(output_dir)] == [
        results,
        [],
    ]
