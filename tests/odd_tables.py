"""Small random tables of synthetic test data with duplicates, nulls and malformed values.

Values are drawn from small pools so that all kinds of collisions occur. Only the tables' key and
NOT NULL constraints are respected.
"""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

TENANTS = [("brivano-league", "season")] * 5 + [
    ("brivano-league", "Season"),
    ("club", ""),
    ("", "club"),
    ("gone", "season"),
]
IDS = ["matches/1"] * 5 + [f"notes/{n}" for n in range(14)]
IDS += ["matches/2", "matches/3", "matches/3 ", "Matches/3", "teams/é", "teams/é", ""]
IDS += [
    'teams/"a,b"',
    "teams/\U0001f945",
    "teams/￮",
    "_local/pull/phone",
    "_local/",
    "7",
]
REVS = [
    f"{generation}-{suffix}" for generation in (1, 2, 3, 9, 10, 11) for suffix in "abz"
]
REVS += [
    "01-a",
    "0-a",
    "3",
    "2-",
    "2-a-b",
    "",
    "-a",
    "x-1",
    "1\n",
    "٣-a",
    "9" * 19 + "-a",
]
REPLICAS = ["phone", "phone", "tablet", "", "a/b"]
COUNTS = [
    None,
    "",
    "0",
    "1",
    "5",
    "007",
    "40",
    "130",
    "9" * 18,
    "9" * 19,
    "-1",
    "2.5",
    "5\n",
    " 5",
]
START = datetime(2025, 3, 9, 5, tzinfo=UTC)
TIMES = [START - timedelta(days=days) for days in (0, 1, 6, 7, 13, 14, 22, 27, 28, 40)]
TIMES += [START - timedelta(hours=1), START + timedelta(microseconds=1500)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _TableGenerator(seed).tables()


class _TableGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        registered_tenants = sorted(set(TENANTS[:-1])) + [("empty", "db")]
        requests = self.rows(420, self.request, counter="request_id")
        document_key = ["appid", "dbname", "id"]
        return {
            "app_dbs": [
                {
                    "appid": appid,
                    "dbname": dbname,
                    "endpoint": self.choice([None, "", "app"]),
                }
                for appid, dbname in registered_tenants
            ],
            "revstore": self.rows(300, self.log_row, counter="global_seq"),
            "feed_checkpoints": self.rows(
                40, self.checkpoint, key=["appid", "dbname", "seq"]
            ),
            "localdocs": self.rows(
                60, self.local_doc, key=[*document_key, "rev", "doc"]
            ),
            "app_records": self.rows(190, self.record, key=document_key),
            "app_teams": self.rows(60, self.team, key=document_key),
            "app_matches": self.rows(60, self.match, key=document_key),
            "polled_rows": self.rows(300, self.poll, counter="arrival_no"),
            "pushed_docs": self.rows(420, self.push, counter="pos"),
            "save_replies": self.rows(30, self.reply, key=["batch_id"]),
            "replica_revs": self.rows(
                420, self.held_rev, key=[*document_key, "replica", "rev"]
            ),
            "sync_requests": requests + self.choices(requests, k=60),
            "bulk_docs_replies": [
                row | self.reply() for row in requests if self.random() < 0.9
            ],
        }

    def rows(self, count, make_row, counter=None, key=None) -> list[dict]:
        rows = [
            dict(zip(("appid", "dbname"), self.choice(TENANTS))) | make_row()
            for _ in range(count)
        ]
        if key:
            return list(
                {tuple(row[name] for name in key): row for row in rows}.values()
            )
        numbers = self.sample(range(-count, 4 * count), count)
        return [row | {counter: 2**54 * (n % 2) + n} for row, n in zip(rows, numbers)]

    def maybe(self, value, null_rate=0.15):
        return None if self.random() < null_rate else value

    def time(self):
        return self.maybe(self.choice(TIMES))

    def moment(self):
        return START + timedelta(
            minutes=10 * self.choice([0, 1, 2, 3, 6, 7, 11, 14, -400])
        )

    def text_of(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        if self.random() < 0.85:
            return text
        return self.choice(
            [None, "", "[]", "{}", "null", "5", text[:-1], text + "x", text + text]
        )

    def fields(self) -> dict:
        pool = [
            *self.sample(IDS, 6),
            None,
            7,
            7.0,
            "7",
            2**31,
            True,
            [1, None],
            {"a": {}},
        ]
        names = [
            "parent",
            "team",
            "home",
            "attendance",
            "score",
            "a.b",
            "id",
            "_rev",
            "Home",
        ]
        return {
            name: self.choice(pool) for name in self.sample(names, self.randrange(5))
        }

    def revision(self) -> dict:
        return {
            "id": self.choice(IDS),
            "rev": self.choice(REVS),
            "deleted": self.random() < 0.2,
        }

    def log_row(self) -> dict:
        return self.revision() | {
            "last_update": self.time(),
            "applied": self.random() < 0.75,
        }

    def checkpoint(self) -> dict:
        seq = self.choice([-1, 0, 1, 5, 7, 20, 40, 100, 999])
        return {"seq": seq, "checkpoint_ts": self.time()}

    def local_doc(self) -> dict:
        last_seq = self.choice(
            [3, 8, 8, 20, 20, 90, 10**18 - 1, 10**18, -1, 2.0, "4", None]
        )
        return {
            "id": self.choice(["pull/", "pull/", "push/", "Pull/"])
            + self.choice(REPLICAS),
            "rev": self.choice(REVS),
            "doc": self.text_of({"last_seq": last_seq}) or "",
        }

    def record(self) -> dict:
        row = {"id": self.choice(IDS), "last_update": self.time()}
        return row | {"body": self.text_of(self.fields())}

    def team(self) -> dict:
        return self.record() | {
            "name": self.maybe(self.choice(['a"\\/\n\t\x1f\x7f', "\U0001f945 ", ""])),
            "founded": self.maybe(self.choice([date(999, 1, 2), date(2001, 12, 31)])),
            "active": self.maybe(self.random() < 0.5),
            "budget": self.maybe(Decimal(self.choice(["0.00", "-0.05", "1200.50"]))),
            "colours": self.maybe(self.choice([[], ["red", None]])),
            "ground": self.maybe(
                {"name": self.maybe("Field"), "seats": self.maybe(9, 0.5)}
            ),
        }

    def match(self) -> dict:
        return self.record() | {
            "score": self.maybe("1-0"),
            "attendance": self.maybe(12),
        }

    def poll(self) -> dict:
        time = self.choice(TIMES)
        timestamp_variants = [
            time.timestamp(),
            int(time.timestamp()),
            time.isoformat(),
            time.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(" "),
            time.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            time.strftime("%a, %d %b %Y %H:%M:%S GMT"),
            f"{time:%b} {time.day} {time:%Y %H:%M:%S}",
            self.choice([None, "soon", "2025-02-30", 1741522060000, "1741522060", [1]]),
        ]
        record = {
            "id": self.choice([*IDS, 7, None]),
            "last_update": self.choice(timestamp_variants),
        }
        return {
            "polled_at": self.moment(),
            "record": self.text_of(self.fields() | record),
        }

    def push(self) -> dict:
        return {
            name: self.maybe(value, 0.05) for name, value in self.revision().items()
        } | {
            "batch_id": self.randrange(16),
            "replica": self.maybe(self.choice(REPLICAS)),
            "received_at": self.moment(),
            "new_edits": self.choice([False] * 5 + [True, None]),
            "body": self.text_of(self.fields()),
        }

    def reply(self) -> dict:
        results = [
            {"id": self.maybe(self.choice(IDS)), "ok": self.maybe(self.random() < 0.5)}
            for _ in range(self.randrange(5))
        ]
        return {
            "batch_id": self.randrange(17),
            "status": self.choice([200] * 6 + [399, 400, 503, None]),
            "results": self.maybe([*results, *results[:1], None]),
        }

    def held_rev(self) -> dict:
        return self.revision() | {
            "replica": self.choice(REPLICAS),
            "local_seq": self.randrange(-2, 60),
            "parent_rev": self.maybe(self.choice(REVS)),
            "body": self.maybe(self.text_of(self.fields())),
        }

    def request(self) -> dict:
        def make_list(make_item):
            return [
                make_item() if self.random() < 0.97 else 7
                for _ in range(self.randrange(6))
            ]

        def make_document():
            metadata = {
                f"_{name}": self.maybe(value) for name, value in self.revision().items()
            }
            return self.fields() | metadata

        bulk_options = self.choice(
            [{}, {"new_edits": False}, {"new_edits": False}, {"new_edits": None}]
        )
        payloads = {
            "_all_docs": make_list(lambda: self.choice(IDS)),
            "_revs_diff": {
                key: make_list(lambda: self.choice(REVS))
                for key in self.choices(IDS, k=2)
            },
            "_bulk_get": {"docs": make_list(self.revision) + make_list(self.revision)},
            "_bulk_docs": {"docs": make_list(make_document)} | bulk_options,
        }
        route = self.choice(
            [*payloads, "_changes", "_changes", "_local", "info", "_Changes"]
        )
        payload = self.text_of(payloads.get(route))
        return {
            "replica": self.maybe(self.choice(REPLICAS)),
            "received_at": self.moment(),
            "route": route,
            "since": self.choice(COUNTS),
            "page_limit": self.choice(COUNTS),
            "payload": (
                self.choice(["pull/phone", "", None]) if route == "_local" else payload
            ),
        }
