"""The gateway's end-to-end sync cycle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidelog import defaults
from tidelog.operators import capture, writes
from tidelog.operators.joins import union_by_name
from tidelog.operators.log import advance_heads, to_log_entries
from tidelog.operators.tenants import sum_counts_per_tenant
from tidelog.plans.capture import captured_entries, build_checkpoint_change
from tidelog.plans.writes import rejected_pushes, extract_screened_edits
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY, TENANT_KEY
from tidelog.session import run_in_parallel
from tidelog.sources.gateway import Gateway
from tidelog.sources.scratch import materialize
from tidelog.sources.store import Append, Upsert


def run_sync_cycle(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    clock: datetime = defaults.CURRENT_TIME,
) -> DataFrame:
    """Run a scheduled sync: capture changes, ingest pushed edits, write back and checkpoint.

    Capture runs first, so an edit based on an older generation can't overwrite a newer application
    change. Inputs are checked before anything is written, and all changes are committed
    atomically. Returns a report with one row per registered tenant.
    """
    gateway = Gateway(spark, input_dir, store_dir)
    gateway.check_inputs(
        "app_dbs", "app_records", "revstore", "pushed_docs", "feed_checkpoints"
    )
    records = gateway.registered("app_records")
    validated, heads = run_in_parallel(
        spark,
        lambda: materialize(writes.validate_pushes(gateway.pushes, gateway.registry)),
        lambda: gateway.heads,
    )

    changes = capture.capture(
        records, gateway.log_by_document, heads, drawn_from=gateway.records
    )
    captured = materialize(captured_entries(changes))
    edits = extract_screened_edits(validated)
    known_revs = union_by_name(
        [gateway.history_around(edits), captured.select(REVISION_KEY)]
    )
    resolved = materialize(
        writes.resolve_edits(edits, known_revs, advance_heads(heads, captured), ["pos"])
    )

    entries = union_by_name([captured, to_log_entries(resolved, last_update=clock)])
    winners = writes.get_last_applied_edits(resolved, edits, ["pos"])
    gateway.commit(
        {
            "app_records": Upsert(
                writes.build_record_changes(winners, clock), DOCUMENT_KEY
            ),
            "revstore": Append(entries),
            "feed_checkpoints": build_checkpoint_change(
                gateway, gateway.registry, entries, clock
            ),
            "rejected_pushes": rejected_pushes(validated),
        }
    )
    return sum_counts_per_tenant(
        gateway.registry,
        captured.selectExpr(*TENANT_KEY, "1 AS captured"),
        resolved.selectExpr(
            *TENANT_KEY,
            "1 AS pushed",
            "int(outcome = 'stale') AS stale",
            "int(applied AND NOT deleted) AS saved",
            "int(applied AND deleted) AS removed",
        ),
        gateway.records.selectExpr(*TENANT_KEY, "1 AS records"),
        gateway.heads.withColumnRenamed("head", "last_seq"),
    )
