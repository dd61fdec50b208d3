"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension is treated as a term. A block stores a forward index of weights for a range of documents, plus each
term's maximum and minimum weight. These give an upper bound on a query's scores in the block. Blocks are scanned in
descending order of upper bound, stopping at the first whose bound is below the query's k-th best score.

The corpus is partitioned into segments and the queries into groups, both of bounded size, and each task searches one
segment for one group. Neither side is broadcast, and only k rows per query and segment need to be merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUERY_BATCH_SIZE = 64
_ROW_BATCH_SIZE = 128
_INT64_LIMITS = np.iinfo(np.int64)


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or a null or non-finite component."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    exclude_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_rows: int = 8,
    segment_rows: int = 8192,
    group_rows: int = 8192,
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, one-based ``rank``, the match's ID and ``score``.

    Both inputs must have integer IDs and integer vectors. Ties are broken by ascending ID, and ``exclude_own`` skips
    candidates with the query's ID. Rows with a null ID, vector or component are dropped. Shorter vectors are
    zero-padded, and scores saturate at the int64 limits. Duplicate corpus rows are separate candidates, while duplicate
    queries are deduplicated. The result is empty if either input is empty. Other columns are ignored.
    """
    if min(k, block_rows, segment_rows, group_rows) < 1:
        raise ValueError("k and the sizes must be positive")

    def deduplicate_and_partition(
        df: DataFrame, rows_per_partition: int
    ) -> tuple[DataFrame, int]:
        vectors_df = df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
        )
        valid_df = (
            vectors_df.toDF("id", "vector")
            .dropna()
            .where(~F.exists("vector", lambda weight: weight.isNull()))
        )
        num_partitions = max(math.ceil(df.count() / rows_per_partition), 1)
        partition_id = F.pmod(F.xxhash64("id", "vector"), F.lit(num_partitions)).cast(
            "int"
        )
        return (
            valid_df.groupBy("id", "vector").count().withColumn("part", partition_id),
            num_partitions,
        )

    def explode_partition_ids(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    query_groups_df, num_groups = deduplicate_and_partition(queries_df, group_rows)
    segments_df, num_segments = deduplicate_and_partition(corpus_df, segment_rows)
    query_groups_df = query_groups_df.withColumnRenamed("part", "group").withColumn(
        "segment", explode_partition_ids(num_segments)
    )
    segments_df = segments_df.withColumnRenamed("part", "segment").withColumn(
        "group", explode_partition_ids(num_groups)
    )
    versioned_df = query_groups_df.withColumn("version", F.xxhash64("vector"))
    tiles = versioned_df.groupBy("group", "segment").cogroup(
        segments_df.groupBy("group", "segment")
    )
    candidates_df = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, exclude_own, block_rows),
        "query_id long, version long, id long, score long",
    )

    rank_window = Window.partitionBy("query_id", "version").orderBy(
        F.desc("score"), "id"
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).where(F.col("rank") <= k)
    return ranked_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


class BlockIndex:
    """Block-max index for one segment. Documents are sorted by their largest-magnitude term to tighten the bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.lexsort((ids, np.hstack([vectors, -vectors]).argmax(axis=1)))
        slots = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = order[np.minimum(slots, len(ids) - 1)]
        self.filled = slots < len(ids)
        self.ids = ids[row_indices]
        self.forward = vectors[row_indices]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k document IDs and scores, by descending score. Unfilled slots score ``-inf``."""
        upper_bounds = _clip_to_int64(
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        block_order = np.argsort(-upper_bounds, axis=1)
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), -math.inf, queries.dtype)
        active = np.arange(len(queries))
        stride = max(_ROW_BATCH_SIZE // self.ids.shape[1], 1)
        for start in range(0, len(self.ids), stride):
            # Don't prune a block whose bound equals the k-th score: it may contain a tie with a smaller ID.
            active = active[
                upper_bounds[active, block_order[active, start]]
                >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[active, start : start + stride]
            self.blocks_scored += blocks.size
            ids = self.ids[blocks].reshape(len(active), -1)
            eligible = self.filled[blocks].reshape(len(active), -1)
            if exclude_ids is not None:
                eligible &= ids != exclude_ids[active, None]
            products = (
                self.forward[blocks].reshape(*ids.shape, -1) @ queries[active, :, None]
            )
            scores = np.where(eligible, _clip_to_int64(products[:, :, 0]), -math.inf)

            update_mask = scores.max(axis=1) >= best_scores[active, -1]
            update_indices = active[update_mask]
            ids = np.hstack([best_ids[update_indices], ids[update_mask]])
            scores = np.hstack([best_scores[update_indices], scores[update_mask]])
            top_indices = (
                np.arange(len(update_indices))[:, None],
                np.lexsort((ids, -scores))[:, :k],
            )
            best_ids[update_indices], best_scores[update_indices] = (
                ids[top_indices],
                scores[top_indices],
            )
        return best_ids, best_scores


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, exclude_own: bool, block_rows: int
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(corpus):
        # Cap duplicates at k copies, since no more can appear in a top-k result.
        corpus = corpus.take(
            np.arange(len(corpus)).repeat(np.minimum(corpus["count"].to_numpy(), k))
        )
        query_vectors, corpus_vectors = _build_aligned_matrices(
            queries["vector"], corpus["vector"]
        )
        index = BlockIndex(corpus["id"].to_numpy(), corpus_vectors, block_rows)
        query_ids = queries["id"].to_numpy()
        versions = queries["version"].to_numpy()
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            ids, scores = index.search(
                query_vectors[batch], k, query_ids[batch] if exclude_own else None
            )
            filled = scores > -math.inf
            rows = start + np.nonzero(filled)[0]
            results.append(
                np.stack(
                    [
                        query_ids[rows],
                        versions[rows],
                        ids[filled],
                        scores[filled].astype(np.int64),
                    ]
                )
            )
    return pa.table(
        list(np.hstack(results)), names=["query_id", "version", "id", "score"]
    )


def _build_aligned_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build matrices over the columns' shared dimensions, using the fastest dtype that keeps inner products exact."""
    width = max(
        min(pc.max(pc.list_value_length(column)).as_py() for column in vector_columns),
        1,
    )
    matrices = []
    for column in vector_columns:
        column = pc.list_slice(column, 0, width, return_fixed_size_list=True)
        matrices.append(
            pc.list_flatten(column).fill_null(0).to_numpy().reshape(-1, width)
        )
    max_abs_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    dtype = (
        np.float32
        if max_abs_score <= 2**24
        else np.float64 if max_abs_score <= 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )
