"""Test SimHash grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cardsieve.llm.components import find_connected_components
from cardsieve.llm.frames import workspace
from cardsieve.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    choose_partition_count,
)
from cardsieve.llm.queries import query_simhash_groups
from cardsieve.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    to_multiset,
    add_conflicting_columns,
    make_doc,
    make_df,
    random_text,
    sample,
    split_words,
)

NEAR_DUPLICATES = [
    make_doc(doc_id, f"{random_text('base', 900).upper()} {doc_id}")
    for doc_id in range(20)
]


def reference_simhash(text) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicate_components(fingerprints, distance=3) -> dict:
    pairs = itertools.combinations(fingerprints, 2)
    return components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance],
    )


def expected_groups(docs) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in docs]
    roots = find_near_duplicate_components(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    group_ids = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        group_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, f"{fingerprint:016x}", group_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    assert to_multiset(
        query_simhash_groups(spark, sample_dir).collect()
    ) == to_multiset(expected_groups(sample(sample_dir, "documents")))


def test_edge_case_groups_match_brute_force(spark):
    docs = EDGE_CASE_DOCS + NEAR_DUPLICATES
    assert to_multiset(
        find_near_duplicate_groups(
            add_conflicting_columns(make_df(spark, docs))
        ).collect()
    ) == to_multiset(expected_groups(docs))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_rows = drop_near_duplicates(
        add_conflicting_columns(make_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATES))
    ).collect()
    assert to_multiset([row.doc_id] for row in deduplicated_rows) == to_multiset(
        [n] for n in [*range(-10, -2), -10, 0, None, 2**62]
    )
    assert {row[:5] for row in deduplicated_rows} <= {*EDGE_CASE_DOCS, *NEAR_DUPLICATES}
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("partitions, distance", [(2, 3), (3, 3), (4, 3), (6, 1)])
def test_groups_are_independent_of_bit_partition_count(
    spark, setting, partitions, distance
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(partitions)
    skewed_fingerprints = [rng.getrandbits(30) for _ in range(150)]
    fingerprints = [
        0,
        2**64 - 1,
        *skewed_fingerprints,
        *(rng.getrandbits(64) for _ in range(100)),
    ]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64)
    with workspace(spark, "test") as store:
        fingerprints_df = spark.createDataFrame(
            pa.table({"code": signed_fingerprints})
        ).coalesce(2)
        edges = find_hamming_edges(
            fingerprints_df, distance, store, partitions, tile_rows=4
        ).collect()
    assert components(
        signed_fingerprints.tolist(), edges
    ) == find_near_duplicate_components(signed_fingerprints.tolist(), distance)


def test_connected_components_map_chains_and_stars_to_min_node(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (8000, 7000),
        (8000, 7000),
    ]
    edges_df = make_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        pa.schema({"high": pa.int64(), "low": pa.int64()}),
    )
    with workspace(spark, "test") as store:
        actual = dict(find_connected_components(edges_df, store).collect())
    roots = components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(3).exponential(size=(3, 5, 50)).cumsum(axis=1))
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: sum(c[t + 1, i] for c, t in zip(costs, allocation)),
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(4).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, [0]]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(groups[0]) == list(range(0, 64, 4)) and sorted(
        itertools.chain(*groups)
    ) == list(range(64))


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [
        choose_partition_count(corpus_size, 3) for corpus_size in (10**5, 10**7, 10**10)
    ] == [4, 3, 2]
