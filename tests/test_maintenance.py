"""Tests for store import, compaction, migration and backup."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, at, collect_dicts, stored, values
from tidelog.plans import maintenance
from tidelog.plans.conflicts import stored_generation
from tidelog.plans.feed import db_info
from tidelog.plans.history import current_revisions
from tidelog.plans.replication import replica_lag
from tidelog.plans.writes import append_revisions, ingest_writes
from tidelog.sources.store import Store
from tidelog.sources.tables import InvalidInput


def test_single_tenant_read_prunes_by_tenant_bucket(spark, sample_dir, store_dir):
    log_df = maintenance.import_revision_store(spark, sample_dir, store_dir)
    tenant_df = Store(spark, store_dir).read("revstore", ("brivano-league", "season"))

    expected_df = log_df.filter("appid = 'brivano-league' AND dbname = 'season'")
    assert values(tenant_df, "seq", "rev") == values(expected_df, "seq", "rev")
    assert (
        "PartitionFilters: [isnotnull(tenant_bucket"
        in tenant_df._jdf.queryExecution().toString()
    )


def test_duplicate_revision_is_reported_or_fails_strict_import(
    spark, tables, store_dir
):
    input_dir = tables(revstore=[{"id": "a", "rev": "1-a"}] * 2)
    with pytest.raises(InvalidInput):
        maintenance.import_revision_store(spark, input_dir, store_dir, strict=True)
    assert maintenance.import_revision_store(spark, input_dir, store_dir).count() == 2
    assert values(stored(spark, store_dir, "repeated_revisions"), "rev", "copies") == [
        ("1-a", 2)
    ]


def test_compaction_preserves_results_and_archives_removed_rows(
    spark, sample_dir, store_dir
):
    retained_count = maintenance.compact_revision_log(
        spark, sample_dir, store_dir
    ).count()
    archived_count = stored(spark, store_dir, "archived_revisions").count()
    assert archived_count > 0
    assert (
        retained_count + archived_count
        == spark.read.parquet(f"{sample_dir}/revstore.parquet").count()
    )

    for job in (current_revisions, stored_generation, db_info, replica_lag):
        after_df = job(spark, sample_dir, store_dir)
        before_df = job(spark, sample_dir)
        assert_same_rows(
            collect_dicts(after_df.drop("revisions")),
            collect_dicts(before_df.drop("revisions")),
        )


def test_sequence_numbers_are_not_reused_after_compaction_or_restore(
    spark, tables, store_dir, output_dir
):
    input_dir = tables(
        revstore=[
            {"id": "a", "rev": "2-a"},
            {"id": "a", "rev": "1-a", "applied": False},
        ],
        pushed_docs=[{"id": "b", "rev": "1-a"}],
    )
    assert values(
        maintenance.compact_revision_log(spark, input_dir, store_dir), "seq"
    ) == [(1,)]
    maintenance.dump_and_restore_store(spark, input_dir, store_dir, output_dir)
    for store_path in (store_dir, f"{output_dir}/store"):
        assert values(append_revisions(spark, input_dir, store_path), "seq") == [(3,)]


def test_extracted_tenant_works_as_standalone_store(
    spark, odd_dir, output_dir, tmp_path
):
    maintenance.scope_tenant(
        spark, odd_dir, output_dir=output_dir, appid="club", dbname=""
    )
    tenant_info_df = db_info(spark, str(tmp_path / "no input"), f"{output_dir}/store")
    assert collect_dicts(tenant_info_df) == collect_dicts(
        db_info(spark, odd_dir).filter("appid = 'club'")
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda lines: lines[:1],
        lambda lines: [lines[0], lines[0]],
        lambda lines: [lines[0], lines[1].replace('"seq":2', '"seq":3')],
    ],
    ids=["row lost", "key repeated", "value changed"],
)
def test_restore_rejects_corrupted_dump(spark, tables, output_dir, store_dir, damage):
    input_dir = tables(
        feed_checkpoints=[{"seq": 1, "checkpoint_ts": at(1)}, {"seq": 2}]
    )
    maintenance.dump_and_restore_store(spark, input_dir, output_dir=output_dir)

    # Simulate corruption. Delete the .crc file so Hadoop's checksum check doesn't catch it first.
    [file] = Path(f"{output_dir}/dump/feed_checkpoints").glob("part-*")
    file.write_text("\n".join(damage(file.read_text().splitlines())))
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(InvalidInput, match="feed_checkpoints"):
        maintenance.restore_store(spark, f"{output_dir}/dump", store_dir)
    assert Store(spark, store_dir).version == 0


def test_incremental_import_appends_unless_logs_have_diverged(spark, tables, store_dir):
    def import_revisions(*revs):
        input_dir = tables(revstore=[{"id": "a", "rev": rev} for rev in revs])
        return values(
            maintenance.import_revision_store(spark, input_dir, store_dir), "seq", "rev"
        )

    assert import_revisions("1-a") == [(1, "1-a")]
    assert import_revisions("1-a", "2-a") == [(1, "1-a"), (2, "2-a")]
    with pytest.raises(InvalidInput, match="diverged"):
        import_revisions("1-a", "2-other")
    append_revisions(spark, tables(pushed_docs=[{"id": "b", "rev": "1-b"}]), store_dir)
    with pytest.raises(InvalidInput, match="diverged"):
        import_revisions("1-a", "2-a", "3-a")


def test_replay_of_archived_edit_is_detected(spark, tables, store_dir, output_dir):
    input_dir = tables(
        revstore=[{"id": "a", "rev": "2-a"}, {"id": "a", "rev": "2-b"}],
        app_records=[{"id": "a", "body": "newer"}],
        pushed_docs=[{"id": "a", "rev": "2-a", "body": "older"}],
    )
    assert values(
        maintenance.compact_revision_log(spark, input_dir, store_dir), "seq"
    ) == [(2,)]
    maintenance.dump_and_restore_store(spark, input_dir, store_dir, output_dir)
    for store_path in (store_dir, f"{output_dir}/store"):
        assert values(ingest_writes(spark, input_dir, store_path), "outcome") == [
            ("replay",)
        ]
        assert values(stored(spark, store_path, "app_records"), "body") == [("newer",)]


def test_purge_is_idempotent_and_requires_readable_registry(spark, tables, store_dir):
    log_rows = [
        {"id": "a", "rev": "1-a", "dbname": name} for name in ("main", "Main", "Main")
    ]
    input_dir = tables(
        revstore=log_rows, feed_checkpoints=[{"seq": 0, "dbname": "main "}]
    )
    expected = [("Main", True, 2, 0), ("main", False, 1, 0), ("main ", True, 0, 1)]
    for _ in range(2):
        report_df = maintenance.purge_departed_tenants(spark, input_dir, store_dir)
        assert (
            values(report_df, "dbname", "purged", "log_rows", "checkpoints") == expected
        )
    with pytest.raises(InvalidInput):
        maintenance.purge_departed_tenants(spark, f"{input_dir}/elsewhere", store_dir)
    assert values(stored(spark, store_dir, "revstore"), "dbname", "seq") == [
        ("main", 1)
    ]
    assert values(stored(spark, store_dir, "departed_revstore"), "global_seq") == [
        (2,),
        (3,),
    ]
