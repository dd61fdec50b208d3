"""Test consistent-hash sharding: load balance, clockwise assignment and limited data movement on resharding."""

import bisect
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.queries import query_shard_assignments
from cardsieve.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    assert_native_plan,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    sample,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) == set(range(num_shards))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_sample_shards_are_balanced(spark, sample_dir):
    sharded_df = query_shard_assignments(spark, sample_dir)
    assert_native_plan(sharded_df)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 24)
    texts = [
        (doc_id, text.encode()) for doc_id, text, *_ in sample(sample_dir, "documents")
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(raw) + 8, zlib.crc32(raw), "rows") for doc_id, raw in texts
    )


def test_assignments_match_clockwise_ring_traversal(spark):
    keys_df = spark.range(500).withColumn("hash", F.xxhash64(F.lit(0), "id"))
    rows = assign_shards(keys_df, 5, "id", virtual_nodes=3).collect()
    vnode_hashes, vnode_shards = zip(*build_hash_ring(5, 3, seed=0))
    sorted_keys = sorted(
        (bisect.bisect_left(vnode_hashes, row.hash) % 15, row.hash, row.id)
        for row in rows
    )
    loads, expected = Counter(), {}
    for max_probes in (1, 15):
        for vnode, _, key in sorted_keys:
            available_shards = [
                shard
                for probe in range(max_probes)
                if loads[shard := vnode_shards[(vnode + probe) % 15]] < 100
            ]
            if available_shards and key not in expected:
                expected[key] = (
                    available_shards[0],
                    loads[available_shards[0]],
                    vnode_shards[vnode],
                )
                loads[available_shards[0]] += 1
    assert {row.id: (row.shard, row.slot, row.home_shard) for row in rows} == expected
    assert any(row.shard != row.home_shard for row in rows)


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.12), (0.25, 0.05)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        dict(
            assign_shards(spark.range(24_000), num_shards, "id", slack=slack)
            .select("id", "shard")
            .collect()
        )
        for num_shards in (24, 25)
    )
    assert max(Counter(before.values()).values()) <= 1000 * (1 + slack)
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)


def test_hot_key_and_edge_case_assignments_are_independent_of_partitioning(spark):
    docs = (
        EDGE_CASE_DOCS
        + [make_doc(7, "same")] * 40
        + [make_doc(None, str(i)) for i in range(40)]
    )
    first, second = (
        assign_shards(
            add_conflicting_columns(make_df(spark, docs, partitions=n)), 7
        ).collect()
        for n in (1, 5)
    )
    assert to_multiset(first) == to_multiset(second) and to_multiset(
        row[:5] for row in first
    ) == to_multiset(docs)
    assert_shards_balanced_and_contiguous(first, 7)
    assert_extra_columns_preserved(first, "shard", "slot")


def test_written_shards_are_sorted_by_slot_across_files(spark, tmp_path):
    write_shards(assign_shards(spark.range(90), 3, "id"), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, []), 3).isEmpty()
