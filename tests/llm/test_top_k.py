"""Test block-max top-k search against brute-force scoring of all pairs."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.queries import query_nearest_vectors
from cardsieve.llm.queries_sql import NEAREST_VECTORS_SQL
from cardsieve.llm.top_k import BlockIndex, quantize_vector, top_k_search
from tests.llm.corpus import to_multiset, add_conflicting_columns, make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(queries, corpus, k):
    def filter_valid_vectors(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in set(filter_valid_vectors(queries)):
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid_vectors(corpus)
            if vec_id != query_id
        )
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in dot_products
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_sample_nearest_vectors_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        assert to_multiset(
            query_nearest_vectors(spark, sample_dir).collect()
        ) == to_multiset(connection.sql(NEAREST_VECTORS_SQL).fetchall())


@pytest.mark.parametrize("largest", [2, 2**14, 2**40])
def test_ranking_matches_brute_force_for_ties_and_edge_cases(spark, largest):
    rng = random.Random(largest)
    corpus = [
        (vec_id, [rng.choice([-largest, -1, 0, 1, largest - 1]) for _ in range(4)])
        for vec_id in range(900)
    ]
    edge_cases = [
        (None, [9] * 4),
        (-1, None),
        (-2, [1, None]),
        (-3, []),
        (-4, [3]),
        (-5, [2] * 9),
        (5, [1] * 4),
    ]
    corpus += edge_cases + [(-6, [largest] * 4)] * 300
    queries = corpus[:40] + corpus[900:910]
    input_dfs = (
        add_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, corpus)
    )
    result_df = top_k_search(*input_dfs, 5, segment_rows=500, group_rows=20)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_top_k(queries, corpus, 5)
    )


def test_search_handles_small_and_empty_inputs(spark):
    two_row_df = make_df(spark, [(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert sorted(top_k_search(two_row_df, two_row_df, 5).collect()) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert sorted(
        top_k_search(two_row_df, two_row_df, 1, exclude_own=False).collect()
    ) == [(1, 1, 1, 1), (2, 1, 2, 9)]
    assert (
        top_k_search(two_row_df, empty_df, 5).isEmpty()
        and top_k_search(empty_df, two_row_df, 5).isEmpty()
    )


def test_quantization_rounds_down_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.001, 0.0039],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
    ]
    vectors_df = make_df(spark, rows, pa.schema({"embedding": pa.list_(pa.float32())}))
    assert vectors_df.select(
        quantize_vector(F.col("embedding"), 256)
    ).dropna().collect() == [([128, -1, 0],)]


def test_search_prunes_most_blocks_for_sparse_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(1, 100, (8000, 200)) * (rng.random((8000, 200)) < 0.02)
    ).astype(np.float32)
    index = BlockIndex(np.arange(8000), vectors, block_rows=8)
    ids, _ = index.search(vectors[:20], 5)
    assert (
        ids == np.argsort(-vectors[:20] @ vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert index.blocks_scored < 0.15 * 20 * 1000
