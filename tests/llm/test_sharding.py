from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    extra_columns_preserved,
    final_plan,
    table,
    with_extra_columns,
)
from tidelog.llm import jobs
from tidelog.llm.sharding import assign_shards, build_lookup_table, write_shards
from tidelog.sources.output import Output


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup = build_lookup_table(range(10), 1_009)
    assert set(Counter(lookup).values()) == {100, 101} and set(lookup) == set(range(10))
    assert lookup == build_lookup_table([*reversed(range(10)), 3], 1_009)


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert sum(
        old != new and old != 17 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(4, 100), (4, 1), (0, 7), (8, 7), (4, 15_485_863)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_shards_edge_case_rows_by_key_without_python_udf_or_shuffle(spark):
    rows = [(None, None), (None, ""), (1, "a"), (1, "a"), (2, "x" * 1_000_000)]
    docs = with_extra_columns(table(spark, rows), "slot", "shard")
    sharded = assign_shards(docs, "doc_id", range(5), 101)
    actual = sharded.withColumn("hash", xxhash64("doc_id")).collect()
    lookup = build_lookup_table(range(5), 101)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        (row.slot, row.shard) == (row.hash % 101, lookup[row.hash % 101])
        for row in actual
    )
    assert extra_columns_preserved(actual[0]) and len(sharded.columns) == len(
        docs.columns
    )
    assert "Python" not in final_plan(sharded) and "hashpartitioning" not in final_plan(
        sharded
    )


def test_empty_input_writes_no_rows(spark, output_dir):
    sharded = assign_shards(table(spark, []), "doc_id", range(3))
    assert write_shards(sharded, Output(spark, output_dir)).collect() == []


def test_job_writes_every_document_once(spark, sample_dir, output_dir):
    written = jobs.shard_documents(spark, sample_dir, shards=4, output_dir=output_dir)
    docs = jobs.read_table(spark, sample_dir, "documents")
    assert sorted(written.select(docs.columns).collect()) == sorted(docs.collect())
    assert len(list(Path(output_dir, "shards").glob("shard=*"))) == 4


def test_lookup_table_matches_round_robin_over_full_preference_lists():
    num_slots, preferences, shard_by_slot = 101, {}, {}
    for shard in (2, 3, 5, 8):
        digest = int(sha256(str(shard).encode()).hexdigest(), 16)
        stride = 1 + digest // num_slots % (num_slots - 1)
        preferences[shard] = [
            (digest + i * stride) % num_slots for i in range(num_slots)
        ]
        assert sorted(preferences[shard]) == list(range(num_slots))
    while len(shard_by_slot) < num_slots:
        for shard, preferred_slots in preferences.items():
            shard_by_slot |= dict.fromkeys(
                [slot for slot in preferred_slots if slot not in shard_by_slot][:1],
                shard,
            )
    assert build_lookup_table(preferences, num_slots) == [
        shard_by_slot[slot] for slot in range(num_slots)
    ]
