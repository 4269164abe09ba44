"""Rows are prefiltered and validated without a shuffle, and no matching row is dropped."""

import pytest

from tests.support import plan_nodes, settings, values
from tidelog.operators.joins import MAX_BROADCAST_KEYS_SETTING, sift
from tidelog.operators.tenants import mark_registered, find_unregistered_tenants
from tidelog.operators.writes import with_save_errors
from tidelog.schemas import TABLES, TENANT_KEY


@pytest.mark.parametrize("limit, most", [(2_000_000, 1_600), (200, 3_000), (0, 20_000)])
def test_prefilter_keeps_all_matching_keys_regardless_of_broadcast_limit(
    spark, limit, most
):
    with settings(spark, {MAX_BROADCAST_KEYS_SETTING: str(limit)}):
        filtered = values(sift(spark.range(20_000), spark.range(1_000), ["id"]), "id")
    assert (
        filtered[:1_000] == [(key,) for key in range(1_000)] and len(filtered) <= most
    )


def test_push_validation_does_not_shuffle(spark):
    rows = [(1, "main", "a"), (1, "main", "b"), (2, "other", "c"), (None, None, "d")]
    pushed = spark.createDataFrame(rows, "batch_id long, dbname string, id string")
    pushed = pushed.selectExpr("*", "'club' AS appid", "id AS body")
    replies = spark.createDataFrame(
        [(1, 200, [("b", False)])], TABLES["save_replies"].ddl
    )
    registry = spark.createDataFrame([("club", "main", None)], TABLES["app_dbs"].ddl)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unregistered = find_unregistered_tenants(
            pushed.select(TENANT_KEY).distinct(), registry
        )
        validated = mark_registered(with_save_errors(pushed, replies), unregistered)
        assert "Exchange" not in [node.nodeName() for node, _ in plan_nodes(validated)]
    assert values(validated, "id", "error", "registered") == [
        ("a", None, True),
        ("b", "refused", True),
        ("c", "batch_failed", False),
        ("d", "batch_failed", False),
    ]
