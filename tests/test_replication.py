"""Tests for end-to-end replication and traversal of revision chains and record links."""

import json
from shutil import copytree, ignore_patterns
from unittest.mock import patch

from tests.support import at, collect_dicts, stored, values
from tidelog.operators import links
from tidelog.plans import replication
from tidelog.plans.capture import tombstone_vanished_records
from tidelog.plans.cycle import run_sync_cycle
from tidelog.plans.reads import fetch_linked_records


def test_edits_propagate_between_replicas_via_application(spark, tables, store_dir):
    team = {"id": "teams/1", "body": '{"name":"Otters"}'}
    match = {"id": "matches/1", "body": "{}"}
    initial_dir = tables(app_records=[team, match])
    for replica in ("phone", "tablet"):
        snapshot_df = replication.bootstrap_replica(
            spark, initial_dir, store_dir, replica
        )
        assert dict(values(snapshot_df, "id", "body")) == {
            "matches/1": "{}",
            "teams/1": team["body"],
        }
    assert replication.replica_divergence(spark, initial_dir, store_dir).isEmpty()

    replica_rows = collect_dicts(stored(spark, store_dir, "replica_revs"))
    base_rev = next(row["rev"] for row in replica_rows if row["id"] == "matches/1")
    offline_edits = [
        {"id": "teams/2", "rev": "1-new", "body": '{"name":"Herons"}'},
        {
            "id": "matches/1",
            "rev": "2-edit",
            "parent_rev": base_rev,
            "body": '{"score":"1-1"}',
        },
    ]
    updated_dir = tables(
        app_records=[team, match], replica_revs=replica_rows + offline_edits
    )
    forks_df = replication.replica_fork_points(spark, updated_dir, store_dir)
    assert values(forks_df, "id", "state") == [
        ("matches/1", "fast_forward"),
        ("teams/2", "new"),
    ]

    pushed_df = replication.replicate_push(spark, updated_dir, store_dir, clock=at(60))
    assert values(pushed_df, "id", "op", "applied") == [
        ("matches/1", "update", True),
        ("teams/2", "create", True),
    ]
    assert values(
        run_sync_cycle(spark, updated_dir, store_dir), "captured", "records"
    ) == [(0, 3)]
    pulled_df = replication.replicate_pull(spark, updated_dir, store_dir)
    assert values(pulled_df, "replica", "body") == [
        ("tablet", e["body"]) for e in offline_edits
    ]
    assert (
        replication.replica_digests(spark, updated_dir, store_dir)
        .filter("NOT in_sync")
        .isEmpty()
    )
    lag_df = replication.replica_lag(spark, updated_dir, store_dir)
    assert values(lag_df, "pull_cursor", "pending_entries") == [(4, 0), (4, 0)]


def test_first_bootstrap_does_not_require_replica_tables(
    spark, tables, tmp_path, store_dir
):
    ignore_replica_tables = ignore_patterns("localdocs.parquet", "replica_revs.parquet")
    input_dir = copytree(
        tables(app_records=[{"id": "a"}]),
        f"{tmp_path}/input",
        ignore=ignore_replica_tables,
    )
    replication.bootstrap_replica(spark, input_dir, store_dir)

    log_df, replica_df = (
        stored(spark, store_dir, name) for name in ("revstore", "replica_revs")
    )
    assert values(replica_df, "id", "rev") == values(log_df, "id", "rev")
    cursors_df = stored(spark, store_dir, "localdocs")
    assert values(cursors_df, "id", "doc") == [("pull/bootstrap", '{"last_seq":1}')]


def test_application_deletes_propagate_to_replicas(spark, tables, store_dir):
    revision = {"id": "a", "rev": "1-a"}
    input_dir = tables(revstore=[revision], replica_revs=[revision])
    tombstone_vanished_records(spark, input_dir, store_dir)
    replication.replicate_pull(spark, input_dir, store_dir)
    replica_df = stored(spark, store_dir, "replica_revs")
    assert values(replica_df, "local_seq", "deleted") == [(1, False), (2, True)]


def test_two_way_sync_converges_on_highest_revision(spark, tables, output_dir):
    input_dir = tables(
        revstore=[{"id": "a", "rev": "9-z"}],
        replica_revs=[
            {"id": "a", "rev": "10-a"},
            {"id": "b", "rev": "1-a", "replica": "tablet"},
        ],
    )
    replication.sync_two_way(spark, input_dir, output_dir=output_dir)
    assert values(spark.read.parquet(f"{output_dir}/stores"), "replica", "rev") == [
        (store, rev) for store in (None, "phone", "tablet") for rev in ("1-a", "10-a")
    ]


def test_digest_depends_only_on_set_of_id_rev_pairs(spark, tables):
    pairs_by_replica = {
        "one": [("n/a", "1-x"), ("n/b", "1-y")],
        "reordered": [("n/b", "1-y"), ("n/a", "1-x")],
        "swapped": [("n/a", "1-y"), ("n/b", "1-x")],
        "shifted": [("n/a1", "-x"), ("n/b", "1-y")],
    }
    replica_rows = [
        {"replica": name, "id": key, "rev": rev}
        for name in pairs_by_replica
        for key, rev in pairs_by_replica[name]
    ]
    result_df = replication.replica_digests(spark, tables(replica_revs=replica_rows))
    digests = dict(values(result_df, "replica", "replica_digest"))
    assert digests["one"] == digests["reordered"] and len(set(digests.values())) == 3


def test_long_offline_edit_chain_resolves_to_base_revision(spark, tables):
    chain = [
        {"id": "a", "rev": f"{n}-a", "parent_rev": f"{n - 1}-a"} for n in range(2, 1002)
    ]
    log_rows = [{"id": "a", "rev": "1-a"}, {"id": "a", "rev": "2-b"}]
    input_dir = tables(revstore=log_rows, replica_revs=chain)
    forks_df = replication.replica_fork_points(spark, input_dir)
    assert values(forks_df, "rev", "base_rev", "depth", "state") == [
        ("1001-a", "1-a", 1000, "fork")
    ]


def test_link_traversal_finds_shortest_paths_in_few_iterations(spark, tables):
    num_nodes = 700
    graph = {n: {"parent": (n + 1) % num_nodes} for n in range(num_nodes)}
    for source, target in [(40, 300), (310, 100), (120, 650), (500, 500), (30, 9999)]:
        graph[source]["team"] = target
    expected_hops, frontier = {0: 0}, [0]
    for node in frontier:
        for target in graph[node].values():
            if target in graph and target not in expected_hops:
                expected_hops[target] = expected_hops[node] + 1
                frontier.append(target)

    input_dir = tables(
        app_records=[
            {
                "id": str(n),
                "body": json.dumps(
                    {name: str(target) for name, target in body.items()}
                ),
            }
            for n, body in graph.items()
        ],
        sync_requests=[{"route": "_all_docs", "payload": '["0"]'}],
    )
    with patch.object(links, "_improved", wraps=links._improved) as iteration_spy:
        actual = values(fetch_linked_records(spark, input_dir), "id", "hops")
    assert {int(node): distance for node, distance in actual} == expected_hops
    assert max(expected_hops.values()) > 300 and iteration_spy.call_count < 25
