"""Jobs that write to a store can be rerun after a failure without data loss or duplicates."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_gap_free, assert_same_rows, collect_dicts
from tidelog.catalog import discover_jobs
from tidelog.sources.store import Store

JOBS = discover_jobs()

# Per job, a predicate matching result rows that would indicate a rerun processed new data.
NEW_WORK = {
    "answer_bulk_docs": "false",
    "append_revisions": "true",
    "apply_changes": "false",
    "backfill_revision_log": "false",
    "bootstrap_replica": "true",
    "capture_and_serve_feed": "minted",
    "capture_changes": "true",
    "capture_since_checkpoint": "true",
    "evolve_collection_tables": "false",
    "import_revision_store": "false",
    "index_revision_log": "false",
    "ingest_writes": "seq IS NOT NULL",
    "ingest_writes_by_batch": "seq IS NOT NULL",
    "prune_local_docs": "dropped > 0",
    "purge_departed_tenants": "false",
    "put_local_docs": "false",
    "record_checkpoints": "added",
    "replicate_pull": "true",
    "replicate_push": "true",
    "run_sync_cycle": "captured + pushed > 0",
    "tombstone_vanished_records": "true",
    "write_back_typed_table": "false",
}


def read_store_tables(spark, store_dir):
    store = Store(spark, store_dir)
    names = [
        folder.name for folder in Path(store_dir).iterdir() if store.holds(folder.name)
    ]
    return {name: collect_dicts(store.read(name)) for name in names}


def stop_and_rerun(spark, input_dir, store_dir, name):
    job = JOBS[name]
    # A file at this directory's path makes the job fail after all its tables are written.
    blocking_file = Path(store_dir, "_versions")
    blocking_file.touch()
    with pytest.raises(Exception, match="_versions"):
        job(spark, input_dir, store_dir)
    blocking_file.unlink()
    assert any(Path(store_dir).iterdir()) and not read_store_tables(spark, store_dir)

    job(spark, input_dir, store_dir)
    before_rerun = read_store_tables(spark, store_dir)
    assert job(spark, input_dir, store_dir).filter(NEW_WORK[name]).isEmpty()

    after_rerun = read_store_tables(spark, store_dir)
    assert before_rerun and before_rerun.keys() == after_rerun.keys()
    for table, rows in before_rerun.items():
        assert_same_rows(after_rerun[table], rows)
    if "revstore" in before_rerun:
        assert_gap_free(Store(spark, store_dir).read("revstore"))


@pytest.fixture(scope="module")
def trials(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs' restart checks concurrently in separate stores and yield futures."""
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            stop_and_rerun, spark, odd_dir, str(tmp_path_factory.mktemp(name)), name
        )
        for name in (item.callspec.params["name"] for item in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", NEW_WORK)
def test_job_is_atomic_and_idempotent(trials, name):
    trials[name].result()
