"""Skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, collect_dicts, settings
from tidelog.operators import joins, ordering
from tidelog.operators.feed import range_join_entries
from tidelog.operators.joins import (
    fan_out_join,
    lookup_join,
    prefilter_by_keys,
    many_to_many_join,
)


def make_skewed_df(spark, num_rows):
    """Build rows with a third on one hot key, some on a second or null key, the rest spread out."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN 'warm'"
        "     WHEN id % 97 > 0 THEN string(id % 500) END AS key",
        "IF(id % 5 = 0, NULL, pmod(hash(id), 4)) AS time",
        "id",
        "IF(id % 4 = 0, NULL, hash(id, 1)) AS value",
    )


@pytest.mark.parametrize("min_slice_rows", [1, 100, 1_000_000])
def test_sliced_windows_match_native_window_functions(spark, min_slice_rows):
    df = make_skewed_df(spark, 6000)
    with settings(spark, {ordering.MIN_SLICE_ROWS_SETTING: str(min_slice_rows)}):
        actual = ordering.over_groups(
            df,
            ["key"],
            ["time", "id"],
            number=ordering.row_number(),
            total=ordering.running_sum("value"),
            least=ordering.running_min("value"),
            greatest_before=ordering.running_max("value", inclusive=False),
            before=ordering.previous_row("value"),
            after=ordering.next_row("value"),
        )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = df.select(
        "*",
        row_number().over(window).alias("number"),
        coalesce(F.sum("value").over(window), lit(0)).alias("total"),
        F.min("value").over(window).alias("least"),
        lag(F.max("value").over(window)).over(window).alias("greatest_before"),
        lag(struct("value")).over(window).alias("before"),
        lead(struct("value")).over(window).alias("after"),
    )
    assert_same_rows(collect_dicts(actual), collect_dicts(expected))


def test_skewed_window_partition_is_split_across_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ordering.over_groups(
            make_skewed_df(spark, 1_800_000),
            ["key"],
            ["time", "id"],
            number=ordering.row_number(),
        )
        hot_rows = numbered.withColumn("task", spark_partition_id()).where(
            "key = 'hot'"
        )
        task_stats = hot_rows.groupBy("task").agg(count("*"), F.max("number")).collect()
    assert max(row_count for _, row_count, _ in task_stats) < 600_000 / 3
    assert max(max_row_number for _, _, max_row_number in task_stats) == 600_000


def test_query_planning_handles_large_cluster_slice_counts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_SLICES_PER_PARTITION", 10_000)
    with settings(spark, {ordering.MIN_SLICE_ROWS_SETTING: "2"}):
        df = spark.range(100_000).withColumn("key", col("id") % 2)
        numbered = ordering.over_groups(
            df, ["key"], ["id"], number=ordering.row_number()
        )
    assert numbered.where("number = id div 2 + 1").count() == 100_000


def test_lookup_join_on_aggregated_table_uses_aqe_skew_join(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_conf):
        df = make_skewed_df(spark, 100_000)
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_fan_out_join_distributes_hot_key_output_across_tasks(spark):
    df = make_skewed_df(spark, 90_000)
    lookup = spark.range(40).selectExpr(
        "IF(id < 30, 'hot', string(id)) AS key", "id AS entry"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = fan_out_join(df, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        actual = joined.select("id", "entry", "task").toPandas()

    expected = df.join(lookup, "key").select("id", "entry").toPandas()
    assert sorted(actual.id * 40 + actual.entry) == sorted(
        expected.id * 40 + expected.entry
    )
    assert actual.task.value_counts().max() < len(actual) / 3


@pytest.mark.parametrize("limit, rows_left", [(3, 3), (2, 1000)])
def test_keys_are_broadcast_only_within_key_count_limit(spark, limit, rows_left):
    with settings(spark, {joins.MAX_BROADCAST_KEYS_SETTING: str(limit)}):
        assert (
            prefilter_by_keys(spark.range(1000), spark.range(3), ["id"]).count()
            == rows_left
        )


def test_range_join_is_exact_across_bin_boundaries(spark):
    tenant_cols = ["'a' AS appid", "'b' AS dbname"]
    entries = spark.range(1, 2_200_001).selectExpr(*tenant_cols, "id AS seq")
    bounds = [(0, 127), (127, 128), (126, 257), (5, 5), (9, 3)]
    bounds += [(1_048_570, 1_048_580), (1, 2_200_000)]
    ranges = spark.createDataFrame(bounds, "since long, until long").selectExpr(
        *tenant_cols, "*"
    )
    matched = range_join_entries(ranges, entries)
    actual = matched.groupBy("since", "until").agg(count("*"), F.sum("seq"))
    assert sorted(map(tuple, actual.collect())) == sorted(
        (since, until, until - since, sum(range(since + 1, until + 1)))
        for since, until in bounds
        if since < until
    )


@pytest.mark.parametrize("documents, replicas", [(3_000, 400), (100, 12_000)])
def test_many_to_many_join_distributes_hot_key_output_across_tasks(
    spark, documents, replicas
):
    left = spark.range(documents + 50).selectExpr(
        "IF(id < 50, id, -1) key", "id document"
    )
    right = spark.range(replicas + 40).selectExpr(
        "IF(id < 40, id, -1) key", "id replica"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = many_to_many_join(left, right, ["key"])
        sizes = [
            size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == pairs.distinct().count() == documents * replicas + 40
    assert max(sizes) < sum(sizes) / 3
