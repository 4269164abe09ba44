"""Tests that approximate results stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor
from pathlib import Path
from random import Random

import pytest

from tests.support import at, collect_dicts, read_table, values
from tidelog.plans import estimates
from tidelog.schemas import REVISION_KEY


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_active_document_estimates_are_within_tolerance(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    ids_by_tenant_day = defaultdict(list)
    for row in read_table(input_dir, "revstore"):
        if row["last_update"]:
            ids_by_tenant_day[
                row["appid"], row["dbname"], row["last_update"].date()
            ].append(row["id"])
    actual = collect_dicts(estimates.approx_active_documents(spark, input_dir))

    assert len(actual) == len(ids_by_tenant_day)
    for row in actual:
        week = [row["update_date"] - timedelta(days=offset) for offset in range(7)]
        daily_ids = [
            ids_by_tenant_day[row["appid"], row["dbname"], day] for day in week
        ]
        assert row["revisions"] == len(daily_ids[0])
        assert row["documents_day"] == pytest.approx(len(set(daily_ids[0])), rel=0.03)
        assert row["documents_week"] == pytest.approx(
            len(set().union(*daily_ids)), rel=0.03
        )


def test_duplicates_do_not_change_estimates_at_high_cardinality(spark, tables):
    log = [
        {"id": str(n), "rev": "1-a", "last_update": at(n % 2 * 1440)}
        for n in range(60_000)
    ]

    def estimate_counts(rows):
        counts_df = estimates.approx_active_documents(spark, tables(revstore=rows))
        return values(counts_df, "update_date", "documents_day", "documents_week")

    baseline = estimate_counts(log)
    assert estimate_counts(log[::-3] + log) == baseline
    assert baseline[1][1:] == pytest.approx((30_000, 60_000), rel=0.03)


def test_delay_quantiles_use_first_poll_of_each_unlogged_change(spark, tables):
    delays = sorted(Random(0).choices(range(-50, 90_000), k=30_000))
    polls = [
        {
            "record": f'{{"id":"{n}","last_update":"{at(0)}"}}',
            "polled_at": at(delay / 60 + offset),
        }
        for n, delay in enumerate([*delays, 10**6])
        for offset in (500, 0)
    ]
    input_dir = tables(
        polled_rows=polls, revstore=[{"id": str(len(delays)), "rev": "1-a"}]
    )
    [stats] = collect_dicts(estimates.approx_capture_delay(spark, input_dir))

    assert (stats["changes"], stats["max_seconds"]) == (len(delays), delays[-1])
    for percentile in (50, 90, 99):
        min_rank = floor((percentile - 0.1) * 300)
        max_rank = ceil((percentile + 0.1) * 300)
        assert delays[min_rank] <= stats[f"p{percentile}_seconds"] <= delays[max_rank]


def test_detects_hot_tenants_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    log_df = spark.range(400_000, numPartitions=80).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN -1"
        " WHEN id % 3 = 1 THEN int(400000 / id) ELSE id END) AS appid",
        "'a\"b' AS dbname",
    )
    log_df.write.parquet(f"{tmp_path}/revstore.parquet")
    exact_counts = Counter(log_df.toArrow().column("appid").to_pylist())
    actual = collect_dicts(estimates.approx_hot_tenants(spark, str(tmp_path)))

    assert {row["appid"] for row in actual} >= {
        name for name, n in exact_counts.items() if n >= 800
    }
    for row in actual:
        assert (row["dbname"], row["total_rows"]) == ('a"b', 400_000)
        assert exact_counts[row["appid"]] >= 400
        assert abs(row["estimated_rows"] - exact_counts[row["appid"]]) <= 200


def test_revs_filter_is_compact_reusable_and_has_no_false_negatives(
    spark, sample_dir, output_dir
):
    log = read_table(sample_dir, "revstore")
    logged_keys = {tuple(row[name] for name in REVISION_KEY) for row in log}
    diff_df = estimates.approx_revs_diff(spark, sample_dir, output_dir=output_dir)
    results = values(diff_df, *REVISION_KEY, "maybe_logged")

    logged_flags = [row[-1] for row in results if row[:-1] in logged_keys]
    unlogged_flags = [row[-1] for row in results if row[:-1] not in logged_keys]
    assert logged_flags and all(logged_flags)
    assert sum(unlogged_flags) < 0.01 * len(unlogged_flags)
    assert sum(
        file.stat().st_size for file in Path(output_dir).glob("filter/*")
    ) < 4 * len(log)
    reused_df = estimates.approx_revs_diff(spark, sample_dir, summary_dir=output_dir)
    assert values(reused_df, *REVISION_KEY, "maybe_logged") == results


@pytest.mark.parametrize(
    "name", ["active_documents", "capture_delay", "hot_tenants", "revs_diff"]
)
def test_empty_input_returns_no_estimates(spark, tables, name):
    assert getattr(estimates, f"approx_{name}")(spark, tables()).isEmpty()
