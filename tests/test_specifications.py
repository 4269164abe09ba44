"""Every job with a reference SQL query returns the same rows and schema as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    query,
    settings,
    write_tables,
)
from tidelog.catalog import discover_jobs, load_reference_queries

JOBS = discover_jobs()
SPECIFICATIONS = load_reference_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), app_dbs=[])


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark):
    """Yield an input directory and a future per selected job. The small jobs run concurrently."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    selected = request.session.items
    cases = [item.callspec.params for item in selected if item.module is request.module]
    names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_job(name):
        return (
            JOBS[name](spark, input_dir)
            .drop(*SPECIFICATIONS[name].leaves_out)
            .toArrow()
        )

    with settings(spark, LARGE_SCALE_CONF if request.param == "odd" else {}):
        pool = ThreadPoolExecutor(4)
        yield input_dir, {name: pool.submit(run_job, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SPECIFICATIONS))
def test_job_matches_reference_query(runs, name):
    input_dir, futures = runs
    actual = futures[name].result()
    expected = query(input_dir, SPECIFICATIONS[name].sql)

    actual_schema, expected_schema = (
        from_arrow_schema(tbl.schema) for tbl in (actual, expected)
    )
    assert actual_schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
