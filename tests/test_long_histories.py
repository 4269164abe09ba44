"""Tests that writes avoid unnecessary shuffles and copies of a long revision log."""

from tests.support import plan_nodes, stored, values
from tidelog.operators import writes
from tidelog.sources import gateway as gateway_module
from tidelog.sources.gateway import INDEX_TABLE, Gateway, replace_log


def test_resolve_edits_does_not_shuffle_document_history(spark, tables):
    log_rows = [{"id": "a", "rev": f"{generation}-a"} for generation in range(1, 5_001)]
    pushed_revs = [
        (1, "7-a"),
        (1, "8-b"),
        (2, "5000-b"),
        (2, "5001-b"),
        (3, "5000-c"),
        (3, "5001-b"),
    ]
    pushes = [
        {"id": "a", "batch_id": batch_id, "rev": rev} for batch_id, rev in pushed_revs
    ]
    gateway = Gateway(spark, tables(revstore=log_rows, pushed_docs=pushes))
    edits_df = writes.extract_edits(gateway.pushes)
    order_cols = ["batch_id", "pos"]
    resolved_df = writes.resolve_edits(
        edits_df, gateway.log, gateway.heads, order_cols, by_batch=True
    )
    shuffles = [
        node for node, _ in plan_nodes(resolved_df) if node.nodeName() == "Exchange"
    ]
    assert (
        sum(node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles)
        < 500
    )
    assert values(resolved_df, "seq", "rev", "outcome") == [
        (5_001, "8-b", "stale"),
        (5_002, "5000-b", "superseded"),
        (5_003, "5001-b", "applied"),
        (5_004, "5000-c", "stale"),
    ]


def test_new_log_is_indexed_without_extra_materialization(
    spark, tables, store_dir, monkeypatch
):
    input_dir = tables(revstore=[{"id": "a", "rev": "1-a"}, {"id": "a", "rev": "2-a"}])
    gateway = Gateway(spark, input_dir, store_dir, builds_index=True)
    monkeypatch.delattr(gateway_module, "materialize")
    gateway.commit({"revstore": replace_log(gateway.log)})
    for table in ("revstore", INDEX_TABLE):
        assert values(stored(spark, store_dir, table), "seq", "rev") == [
            (1, "1-a"),
            (2, "2-a"),
        ]
