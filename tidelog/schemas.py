"""Key columns and table schemas.

A tenant is one database of one application. Ids, revs and replica names aren't unique across
tenants, so every key starts with the tenant columns.
"""

from typing import NamedTuple

TENANT_KEY = ["appid", "dbname"]
DOCUMENT_KEY = [*TENANT_KEY, "id"]
REVISION_KEY = [*DOCUMENT_KEY, "rev"]
POSITION_KEY = [*TENANT_KEY, "seq"]
REPLICA_KEY = [*TENANT_KEY, "replica"]
REPLICA_DOCUMENT_KEY = [*REPLICA_KEY, "id"]
REPLICA_REVISION_KEY = [*REPLICA_DOCUMENT_KEY, "rev"]

LOG_ENTRY_COLUMNS = [*REVISION_KEY, "last_update", "deleted", "applied", "seq"]


class Layout(NamedTuple):
    """A table's DDL schema and primary key columns."""

    ddl: str
    key: list[str]


TABLES = {
    "app_dbs": Layout("appid string, dbname string, endpoint string", TENANT_KEY),
    "revstore": Layout(
        "global_seq bigint, appid string, dbname string, id string, rev string,"
        " last_update timestamp, deleted boolean, applied boolean",
        ["global_seq"],
    ),
    "feed_checkpoints": Layout(
        "appid string, dbname string, seq bigint, checkpoint_ts timestamp", POSITION_KEY
    ),
    "localdocs": Layout(
        "appid string, dbname string, id string, rev string, doc string",
        [*REVISION_KEY, "doc"],
    ),
    "app_records": Layout(
        "appid string, dbname string, id string, last_update timestamp, body string",
        DOCUMENT_KEY,
    ),
    "polled_rows": Layout(
        "arrival_no bigint, appid string, dbname string, polled_at timestamp, record string",
        ["arrival_no"],
    ),
    "pushed_docs": Layout(
        "pos bigint, batch_id bigint, appid string, dbname string, replica string,"
        " received_at timestamp, new_edits boolean, id string, rev string, deleted boolean,"
        " body string",
        ["pos"],
    ),
    "save_replies": Layout(
        "batch_id bigint, status int, results array<struct<id: string, ok: boolean>>",
        ["batch_id"],
    ),
    "bulk_docs_replies": Layout(
        "request_id bigint, status int, results array<struct<id: string, ok: boolean>>",
        ["request_id"],
    ),
    "replica_revs": Layout(
        "appid string, dbname string, replica string, local_seq bigint, id string, rev string,"
        " parent_rev string, deleted boolean, body string",
        REPLICA_REVISION_KEY,
    ),
    "sync_requests": Layout(
        "request_id bigint, appid string, dbname string, replica string, received_at timestamp,"
        " route string, since string, page_limit string, payload string",
        ["request_id"],
    ),
}
