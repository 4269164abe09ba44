"""Tests that the backlog job matches a reference gateway that processes events sequentially."""

import json
from collections import defaultdict
from itertools import groupby

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_gap_free,
    assert_same_rows,
    at,
    collect_dicts,
    parse_exact_json,
    rev_sort_key,
    query,
    read_table,
    settings,
    stored,
    values,
)
from tidelog.catalog import with_shared_definitions
from tidelog.operators import log as log_module
from tidelog.plans.backlog import process_gateway_backlog

EVENTS_SQL = """
    SELECT *, (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs) AS registered FROM (
        SELECT polled_at AS time, 'poll' AS source, arrival_no AS event_id, 0 AS item, *,
               arrival_no < max(arrival_no) FILTER (last_update IS NOT NULL)
                   OVER (PARTITION BY appid, dbname, id, polled_at) AS superseded
        FROM polls
        UNION ALL BY NAME
        SELECT received_at AS time, 'push' AS source, batch_id AS event_id, pos AS item, *
        FROM pushes JOIN save_errors USING (pos)
        UNION ALL BY NAME
        SELECT received_at AS time, 'request' AS source, request_id AS event_id, 0 AS item,
               * EXCLUDE (body) FROM requests
    )"""
ROUTES = [
    "info",
    "_local",
    "_changes",
    "_revs_diff",
    "_all_docs",
    "_bulk_get",
    "_bulk_docs",
]
RECORD_COLUMNS = ["appid", "dbname", "id", "body"]


def moment(event):
    return (
        event["time"],
        event["source"],
        event["event_id"],
        event["appid"],
        event["dbname"],
    )


class ReferenceTenant:
    """Model one tenant's state event by event, reusing the revision suffixes the job generated."""

    def __init__(self, responses, suffixes):
        self.answers, self.suffixes = responses, suffixes
        self.log = []
        self.history = defaultdict(list)
        self.local = defaultdict(list)
        self.records, self.checkpoints = {}, {}

    def say(self, event, outcome, **fields):
        defaults = dict.fromkeys(["id", "rev", "seq", "body"])
        event_key = {name: event[name] for name in ("source", "event_id", "item")}
        self.answers.append(event_key | {"outcome": outcome} | defaults | fields)

    def append(self, entry):
        self.log.append(entry)
        self.history[entry["id"]].append(entry)
        return len(self.log)

    def current(self, key):
        return next(
            (entry for entry in reversed(self.history[key]) if entry["applied"]), {}
        )

    def mint(self, event, parent_rev):
        suffix = self.suffixes.get((event["source"], event["event_id"], event["item"]))
        return f"{rev_sort_key(parent_rev).generation + 1}-{suffix}"

    def poll(self, event):
        key = event["id"]
        last_update = event["last_update"]
        record = parse_exact_json(event["record"])
        skip_reasons = {
            "unknown_tenant": not event["registered"],
            "not_an_object": not isinstance(record, dict),
            "no_string_id": key is None,
            "unreadable_time": last_update is None,
            "superseded": event["superseded"],
            "unchanged": self.current(key).get("last_update") == last_update,
        }
        if any(skip_reasons.values()):
            return self.say(event, next(filter(skip_reasons.get, skip_reasons)), id=key)
        rev = self.mint(event, self.current(key).get("rev"))
        seq = self.append(event | {"rev": rev, "deleted": False, "applied": True})
        fields = json.loads(event["record"])
        del fields["id"], fields["last_update"]
        self.records[key] = json.dumps(fields)
        return self.say(event, "captured", id=key, rev=rev, seq=seq)

    def push(self, documents):
        new_revs = {}
        for doc in documents:
            key, rev = doc["id"], doc["rev"]
            if not doc["registered"]:
                self.say(doc, "unknown_tenant", id=key, rev=rev)
            elif doc["new_edits"] is not False:
                self.put_local(doc)
            elif key is None or not rev_sort_key(rev).well_formed:
                self.say(doc, "invalid", id=key, rev=rev)
            elif (
                doc["error"]
                or (key, rev) in new_revs
                or rev in [e["rev"] for e in self.history[key]]
            ):
                self.say(doc, doc["error"] or "replay", id=key, rev=rev)
            else:
                new_revs[key, rev] = doc
        outcomes = [self.judge(key, rev, new_revs) for key, rev in new_revs]
        for ((key, rev), doc), outcome in zip(new_revs.items(), outcomes):
            seq = self.append(
                doc | {"applied": outcome == "applied", "last_update": doc["time"]}
            )
            self.say(doc, outcome, id=key, rev=rev, seq=seq)
            if outcome == "applied":
                self.records[key] = doc["body"]
                if doc["deleted"]:
                    del self.records[key]

    def judge(self, key, rev, batch):
        if any(
            rev_sort_key(other_rev) > rev_sort_key(rev)
            for doc_id, other_rev in batch
            if doc_id == key
        ):
            return "superseded"
        generations = [
            rev_sort_key(entry["rev"]).generation for entry in self.history[key]
        ]
        return (
            "stale"
            if rev_sort_key(rev).generation < max(generations, default=0)
            else "applied"
        )

    def put_local(self, doc):
        key, rev = doc["id"], doc["rev"]
        if not (key or "").startswith("_local/"):
            self.say(doc, "unauthorized", id=key, rev=rev)
        elif (
            isinstance(parse_exact_json(doc["body"]), dict)
            and rev_sort_key(rev or "0").well_formed
        ):
            self.local[key].append((rev_sort_key(self.mint(doc, rev)), doc["body"]))
            self.say(doc, "stored", id=key, rev=self.mint(doc, rev))
        else:
            self.say(doc, "invalid", id=key)

    def request(self, event):
        if event["route"] not in ROUTES:
            self.say(event, "unknown_route")
        elif not event["registered"] or not event["well_formed"]:
            self.say(event, "malformed" if event["registered"] else "unknown_tenant")
        else:
            self.say(event, "ok", seq=len(self.log))
            getattr(self, "serve_" + event["route"].lstrip("_"))(event)

    def serve_info(self, event):
        deleted_flags = [self.current(key).get("deleted") for key in self.history]
        counts = {
            "doc_count": deleted_flags.count(False),
            "doc_del_count": deleted_flags.count(True),
        }
        self.say(
            event,
            "summary",
            item=1,
            body=json.dumps({"update_seq": len(self.log)} | counts),
        )

    def serve_local(self, event):
        self.fetch_local(event, 1, "_local/" + event["payload"])

    def serve_changes(self, event):
        since = int(event["since"] or 0)
        limit = int(event["page_limit"] or 100)
        self.checkpoints.setdefault(len(self.log), event["time"])
        for item, entry in enumerate(self.log[since : since + limit], 1):
            outcome = "deleted" if entry["deleted"] else "changed"
            self.say(
                event,
                outcome,
                item=item,
                id=entry["id"],
                rev=entry["rev"],
                seq=since + item,
            )

    def serve_revs_diff(self, event):
        for key, revs in json.loads(event["payload"]).items():
            known = {entry["rev"] for entry in self.history[key]}
            for item, rev in enumerate(revs, 1):
                self.say(
                    event,
                    "known" if rev in known else "missing",
                    item=item,
                    id=key,
                    rev=rev,
                )

    def serve_all_docs(self, event):
        for item, key in enumerate(json.loads(event["payload"] or "[]"), 1):
            (self.fetch_local if key.startswith("_local/") else self.fetch)(
                event, item, key
            )

    def serve_bulk_get(self, event):
        for item, doc_ref in enumerate(json.loads(event["payload"])["docs"], 1):
            self.fetch(event, item, doc_ref["id"], doc_ref["rev"])

    def serve_bulk_docs(self, event):
        batch = json.loads(event["payload"])
        documents = []
        for item, doc in enumerate(batch["docs"], 1):
            metadata = {name: doc.pop(f"_{name}", None) for name in ("id", "rev")}
            fields = {
                name: value if isinstance(value, str) else None
                for name, value in metadata.items()
            }
            fields["deleted"] = doc.pop("_deleted", None) is True
            fields["body"] = json.dumps(
                doc, ensure_ascii=False, separators=",:", sort_keys=True
            )
            documents.append(
                event | fields | {"item": item, "new_edits": batch.get("new_edits")}
            )
        self.push(documents)

    def fetch(self, event, item, key, rev=None):
        current_rev = self.current(key).get("rev")
        if (
            key in self.records
            and current_rev is not None
            and rev in (None, current_rev)
        ):
            self.say(
                event,
                "found",
                item=item,
                id=key,
                rev=current_rev,
                body=self.records[key],
            )
        else:
            self.say(event, "not_found", item=item, id=key, rev=rev)

    def fetch_local(self, event, item, key):
        if self.local[key]:
            rev, body = max(self.local[key])
            self.say(event, "found", item=item, id=key, rev=rev.text, body=body)
        else:
            self.say(event, "not_found", item=item, id=key)


def process_sequentially(input_dir, suffixes):
    responses = []
    tenants = defaultdict(lambda: ReferenceTenant(responses, suffixes))

    def read_tenant_rows(table):
        rows = sorted(
            read_table(input_dir, table), key=lambda row: row.get("global_seq", 0)
        )
        return [(tenants[row["appid"], row["dbname"]], row) for row in rows]

    for tenant, row in read_tenant_rows("revstore"):
        tenant.append(row)
    for tenant, row in read_tenant_rows("app_records"):
        tenant.records[row["id"]] = row["body"]
    for tenant, row in read_tenant_rows("localdocs"):
        tenant.local["_local/" + row["id"]].append(
            (rev_sort_key(row["rev"]), row["doc"])
        )
    for tenant, row in read_tenant_rows("feed_checkpoints"):
        tenant.checkpoints[row["seq"]] = row["checkpoint_ts"]

    events = query(input_dir, with_shared_definitions(EVENTS_SQL)).to_pylist()
    events.sort(key=lambda event: (moment(event), event["item"]))
    for (_, source, _, *tenant_key), group in groupby(events, moment):
        handler = getattr(tenants[tuple(tenant_key)], source)
        handler(list(group) if source == "push" else next(group))
    return responses, tenants


def with_parsed_bodies(rows):
    def normalize_body(body):
        is_object = isinstance(parse_exact_json(body), dict)
        return json.dumps(json.loads(body), sort_keys=True) if is_object else body

    return [row | {"body": normalize_body(row["body"])} for row in rows]


@pytest.mark.parametrize(
    "folder, changed", [("sample_dir", {}), ("odd_dir", LARGE_SCALE_CONF)]
)
def test_responses_and_state_match_sequential_model(
    spark, request, store_dir, folder, changed
):
    input_dir = request.getfixturevalue(folder)
    with settings(spark, changed):
        result_df = process_gateway_backlog(spark, input_dir, store_dir)
    response_columns = [
        "source",
        "event_id",
        "item",
        "outcome",
        "id",
        "rev",
        "seq",
        "body",
    ]
    actual_responses = collect_dicts(result_df.select(response_columns))
    generated = [
        row for row in actual_responses if row["outcome"] in ("captured", "stored")
    ]
    suffixes = {
        (r["source"], r["event_id"], r["item"]): r["rev"].partition("-")[2]
        for r in generated
    }
    expected_responses, tenants = process_sequentially(input_dir, suffixes)
    assert_same_rows(
        with_parsed_bodies(actual_responses), with_parsed_bodies(expected_responses)
    )

    def assert_stored(table, columns, expected):
        stored_df = stored(spark, store_dir, table)
        assert values(stored_df, "appid", "dbname", *columns) == sorted(expected)

    entries, checkpoints, records = [], [], []
    for key, tenant in tenants.items():
        entries += [
            (*key, seq, e["rev"], e["applied"]) for seq, e in enumerate(tenant.log, 1)
        ]
        checkpoints += [
            (*key, *checkpoint) for checkpoint in tenant.checkpoints.items()
        ]
        records += [
            dict(zip(RECORD_COLUMNS, (*key, *record)))
            for record in tenant.records.items()
        ]
    assert_stored("revstore", ["seq", "rev", "applied"], entries)
    assert_stored("feed_checkpoints", ["seq", "checkpoint_ts"], checkpoints)
    stored_records = collect_dicts(
        stored(spark, store_dir, "app_records").select(RECORD_COLUMNS)
    )
    assert_same_rows(with_parsed_bodies(stored_records), with_parsed_bodies(records))


def test_rerun_does_not_reprocess_events(spark, odd_dir, store_dir):
    def run():
        response_count = process_gateway_backlog(spark, odd_dir, store_dir).count()
        return response_count, [
            stored(spark, store_dir, t).count() for t in ("revstore", "localdocs")
        ]

    assert run() == run()
    assert_gap_free(stored(spark, store_dir, "revstore"))


@pytest.mark.parametrize("cuts", [[99], [6, 99]], ids=["whole", "cut in two"])
def test_polled_write_backs_are_not_captured_regardless_of_batch_boundaries(
    spark, tables, store_dir, cuts
):
    def push(minute, rev):
        row = {
            "batch_id": minute,
            "received_at": at(minute),
            "id": "a",
            "rev": rev,
            "body": "{}",
        }
        return "pushed_docs", row

    def poll(minute, update_minute):
        record = json.dumps(
            {"id": "a", "last_update": str(at(update_minute)), "polled": minute}
        )
        return "polled_rows", {"polled_at": at(minute), "record": record}

    def fetch(minute):
        row = {"received_at": at(minute), "route": "_all_docs", "payload": '["a"]'}
        return "sync_requests", row

    events = [
        push(1, "2-b"),
        poll(2, 1),
        push(3, "2-c"),
        poll(4, 3),
        push(5, "2-d"),
        poll(6, 5.5),
    ]
    events += [fetch(7), push(8, "2-e"), poll(9, 8), push(10, "3-f"), poll(11, 8)]
    for end in cuts:
        rows = {
            name: [row for table, row in events[:end] if table == name]
            for name, _ in events
        }
        input_dir = tables(
            revstore=[{"id": "a", "rev": "1-a"}],
            app_records=[{"id": "a", "body": '{"old":true}'}],
            save_replies=[{"batch_id": minute, "status": 200} for minute in range(12)],
            **rows,
        )
        responses_df = process_gateway_backlog(spark, input_dir, store_dir)

    responses = values(
        responses_df, "event_time", "item", "outcome", "rev", "seq", "body"
    )
    assert [
        (outcome, rev_sort_key(rev).generation, seq)
        for *_, outcome, rev, seq, _ in responses
    ] == [
        *[
            ("applied", 2, 2),
            ("unchanged", 0, None),
            ("applied", 2, 3),
            ("unchanged", 0, None),
        ],
        *[("applied", 2, 4), ("captured", 3, 5), ("ok", 0, 5), ("found", 3, None)],
        *[("stale", 2, 6), ("captured", 4, 7), ("stale", 3, 8), ("unchanged", 0, None)],
    ]
    assert responses[7][-1] == '{"polled":6}'


def test_exported_log_is_sequenced_once_and_committed_with_responses(
    spark, tables, tmp_path, monkeypatch
):
    sort_orders = []
    over_groups = log_module.over_groups

    def spy_over_groups(rows, keys, order, *args, **kwargs):
        sort_orders.append(order)
        return over_groups(rows, keys, order, *args, **kwargs)

    monkeypatch.setattr(log_module, "over_groups", spy_over_groups)
    input_dir = tables(
        revstore=[{"id": "a", "rev": "1-a"}], sync_requests=[{"route": "_changes"}]
    )
    responses_df = process_gateway_backlog(spark, input_dir, str(tmp_path))
    assert values(responses_df, "item", "outcome", "seq") == [
        (0, "ok", 1),
        (1, "changed", 1),
    ]
    assert sort_orders.count(["global_seq"]) == 1
    assert len(list(tmp_path.glob("_versions/*.json"))) == 1
