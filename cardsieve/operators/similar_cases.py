"""Approximate nearest-neighbour search over labelled transactions, using an inverted file (IVF) index of k-means cells.

Each case is assigned to its nearest centroid. The first pass probes the nearest cells for each message, and all cells
for a sample of messages. The sample estimates how many probes are needed to reach the target recall. The second pass
probes up to that number, plus any cell that could contain a case at under half the current k-th neighbour's distance.
Distances are exact. A neighbour can be missed, but no result is more than twice as far as the true k-th neighbour.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.functions.verdicts import is_labelled
from cardsieve.schema import FEATURES, MESSAGE_POSITION
from cardsieve.sources.scratch import create_session_folder, written

CASES_PER_CELL = 500
# The centroids are fitted on at most MAX_CELLS * SAMPLE_PER_CELL cases.
MAX_CELLS = 4096
SAMPLE_PER_CELL = 32
# Approximate number of rows per side (messages and cases) that a task compares. Larger cells are split into tiles.
TILE_ROWS = 20_000
# The first pass probes enough cells to cover this many cases on average.
FIRST_CASES = 32_000
# About this many messages are searched exhaustively. The rest use the probe count that reaches RECALL on that sample.
SAMPLED_MESSAGES = 256
RECALL = 0.99

# Rows per block of the distance matrix, small enough to fit in the CPU cache.
_BLOCK_ROWS = 32
# Features are clipped to this magnitude for ranking, so that their squares do not overflow.
_LARGEST = 1e150
_FOUND = "shard_id bigint, msg_offset bigint, place int, txn_id bigint, case_clazz double, distance double"


def find_similar_cases(
    messages: DataFrame, history: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``k`` cases per message, ranked (``case_no``) by Euclidean ``distance``. Skip rows with non-finite features."""
    folder = create_session_folder(history.sparkSession, "cases")
    has_finite_features = is_finite(*FEATURES)
    feature_vector = F.array(*FEATURES).alias("point")
    cases = history.where(is_labelled() & has_finite_features).select(
        "txn_id", F.col("clazz").alias("case_clazz"), feature_vector
    )
    centroids = _fit_centroids(cases)
    cases = written(
        cases.withColumn("cell", _nearest_cell(centroids)), f"{folder}/cells"
    )
    cell_sizes = _count_rows_per_cell(cases, len(centroids))
    queries = written(
        messages.where(has_finite_features).select(*MESSAGE_POSITION, feature_vector),
        f"{folder}/asked",
    )

    def run_search_pass(
        pass_name: str, rows: DataFrame, start: int, stop: Column, radius: Column
    ) -> DataFrame:
        routed = written(
            rows.withColumn(
                "cells", _cells_to_probe(centroids, cell_sizes, start, stop, radius)
            ),
            f"{folder}/{pass_name}",
        )
        probes = routed.select(
            *queries.columns, F.posexplode("cells").alias("place", "cell")
        )
        return _search_cells(probes, cases, cell_sizes, k)

    is_sampled = _uniform_hash(*MESSAGE_POSITION) * queries.count() < SAMPLED_MESSAGES
    initial_probes = min(
        math.ceil(FIRST_CASES * len(centroids) / max(cell_sizes.sum(), 1)),
        len(centroids),
    )
    first_pass = run_search_pass(
        "first",
        queries,
        0,
        F.when(is_sampled, len(centroids)).otherwise(initial_probes),
        F.lit(0.0),
    )
    first_pass = written(_best(first_pass, k).drop("case_no"), f"{folder}/found")

    probe_rank_cutoff = (
        first_pass.where(is_sampled).agg(F.percentile("place", RECALL)).first()[0]
    )
    required_probes = (
        len(centroids)
        if probe_rank_cutoff is None
        else math.ceil(probe_rank_cutoff) + 1
    )
    position = F.struct(*MESSAGE_POSITION).alias("position")
    radius = (
        F.when(F.count("*") == k, F.max("distance") / 2)
        .otherwise(math.inf)
        .alias("radius")
    )
    unsampled_queries = (
        queries.where(~is_sampled)
        .select("*", position)
        .join(first_pass.groupBy(position).agg(radius), "position")
    )
    second_pass = run_search_pass(
        "second",
        unsampled_queries,
        initial_probes,
        F.lit(required_probes),
        F.col("radius"),
    )
    return _best(first_pass.union(second_pass), k).select(
        *MESSAGE_POSITION, "case_no", "txn_id", "case_clazz", "distance"
    )


def _search_cells(
    probes: DataFrame, cases: DataFrame, cell_sizes: np.ndarray, k: int
) -> DataFrame:
    """Return the ``k`` nearest cases from each tile of every ``cell`` that a message probes."""
    sizes_by_axis = {
        "row": _count_rows_per_cell(probes, len(cell_sizes)),
        "column": cell_sizes,
    }
    tile_counts = {
        axis: F.lit(-(-sizes // TILE_ROWS))[F.col("cell")]
        for axis, sizes in sizes_by_axis.items()
    }

    def assign_tiles(
        rows: DataFrame, identity: list[str], salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salted = rows.where(tile_counts[replica_axis] > 0).withColumn(
            salt_axis, F.pmod(F.xxhash64(*identity), tile_counts[salt_axis])
        )
        return salted.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), tile_counts[replica_axis] - 1))
        )

    def search_tile(query_table: pa.Table, case_table: pa.Table) -> pa.Table:
        flat_features = (
            table["point"].combine_chunks().flatten()
            for table in (query_table, case_table)
        )
        query_vectors, case_vectors = (
            values.to_numpy().reshape(-1, len(FEATURES)) for values in flat_features
        )
        clipped_cases = case_vectors.clip(-_LARGEST, _LARGEST)
        squared_norms = (clipped_cases**2).sum(axis=1)
        weights = -2 * clipped_cases.T
        num_neighbours = min(k, len(case_vectors))
        neighbour_indices = [np.empty(0, int)]
        for block in (
            np.array_split(
                query_vectors.clip(-_LARGEST, _LARGEST),
                len(query_vectors) // _BLOCK_ROWS + 1,
            )
            if num_neighbours
            else ()
        ):
            distance_scores = block @ weights
            block_indices = []
            distance_scores += squared_norms
            for _ in range(num_neighbours):
                block_indices.append(distance_scores.argmin(axis=1))
                distance_scores[np.arange(len(block)), block_indices[-1]] = np.inf
            neighbour_indices.append(np.column_stack(block_indices).ravel())
        query_indices = np.arange(len(query_vectors)).repeat(num_neighbours)
        case_indices = np.concatenate(neighbour_indices)
        columns = {
            name: query_table[name].take(query_indices)
            for name in (*MESSAGE_POSITION, "place")
        }
        columns |= {
            name: case_table[name].take(case_indices)
            for name in ("txn_id", "case_clazz")
        }
        return pa.table(
            {
                **columns,
                "distance": np.hypot.reduce(
                    query_vectors[query_indices] - case_vectors[case_indices], axis=1
                ),
            }
        )

    message_tiles = assign_tiles(probes, MESSAGE_POSITION, "row", "column").groupBy(
        "cell", "row", "column"
    )
    case_tiles = assign_tiles(cases, ["txn_id"], "column", "row").groupBy(
        "cell", "row", "column"
    )
    return message_tiles.cogroup(case_tiles).applyInArrow(search_tile, _FOUND)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    case_no = F.row_number().over(
        Window.partitionBy(*MESSAGE_POSITION).orderBy("distance", "txn_id")
    )
    return candidates.withColumn("case_no", case_no).where(F.col("case_no") <= k)


def _uniform_hash(*identity: str) -> Column:
    return F.xxhash64(*identity) / 2.0**64 + 0.5


def _fit_centroids(cases: DataFrame, num_iterations: int = 6) -> np.ndarray:
    num_cases = cases.count()
    num_cells = min(math.ceil(num_cases / CASES_PER_CELL), MAX_CELLS) or 1
    sample_hash = _uniform_hash("txn_id")
    sampled_rows = (
        cases.where(sample_hash * num_cases < 4 * num_cells * SAMPLE_PER_CELL)
        .orderBy(sample_hash)
        .head(num_cells * SAMPLE_PER_CELL)
    )
    sample = np.array(
        [row.point for row in sampled_rows] or [[0.0] * len(FEATURES)]
    ).clip(-_LARGEST, _LARGEST)
    centroids = sample[:num_cells]
    for _ in range(num_iterations):
        assignments = _make_cell_assigner(centroids)(sample)
        centroids = np.array(
            [
                sample[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    return centroids


def _make_cell_assigner(centroids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that assigns points to cells. It captures only arrays, so executors do not need this package."""
    weights = np.vstack([-2 * centroids.T, (centroids**2).sum(axis=1)])

    def assign_cells(points: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack(
            [points.clip(-_LARGEST, _LARGEST), np.ones(len(points))]
        )
        blocks = np.array_split(design_matrix, len(design_matrix) // _BLOCK_ROWS + 1)
        return np.concatenate([(block @ weights).argmin(axis=1) for block in blocks])

    return assign_cells


def _nearest_cell(centroids: np.ndarray) -> Column:
    assign_cells = _make_cell_assigner(centroids)

    def assign_cells_arrow(points: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(points.flatten().to_numpy().reshape(-1, len(FEATURES))),
            pa.int32(),
        )

    return F.arrow_udf(assign_cells_arrow, "int")("point")


def _cells_to_probe(
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    start: int,
    stop: Column,
    radius: Column,
) -> Column:
    """Rank non-empty cells by centroid distance and return ranks ``start`` up to ``stop``, plus later cells in range.

    A cell's cases lie beyond the hyperplane halfway between its centroid and the centroid nearest to the query point.
    The cell is in range if that hyperplane passes within ``radius`` of the point.
    """
    cell_ids = (
        np.flatnonzero(cell_sizes).astype(np.int32)
        if cell_sizes.any()
        else np.zeros(1, np.int32)
    )
    active_centroids = centroids[cell_ids]
    squared_norms = (active_centroids**2).sum(axis=1)
    weights = -2 * active_centroids.T
    ranks = np.arange(len(active_centroids))

    def select_cells(points: pa.Array, stops: pa.Array, radii: pa.Array) -> pa.Array:
        vectors = (
            points.flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
            .clip(-_LARGEST, _LARGEST)
        )
        columns = (vectors, stops.to_numpy()[:, None], radii.to_numpy()[:, None])
        cells = []
        for block, block_stops, block_radii in zip(
            *(
                np.array_split(column, len(vectors) // _BLOCK_ROWS + 1)
                for column in columns
            )
        ):
            distance_scores = squared_norms + block @ weights
            order = np.argsort(distance_scores)
            centroid_distances = np.sqrt(
                np.abs(
                    squared_norms
                    + active_centroids[order[:, 0]] @ weights
                    + squared_norms[order[:, :1]]
                )
            )
            out_of_range = (
                distance_scores - distance_scores.min(axis=1, keepdims=True)
                >= 2 * block_radii * centroid_distances
            )
            probe_mask = (ranks >= start) & (
                (ranks < block_stops) | ~np.take_along_axis(out_of_range, order, axis=1)
            )
            cells += [
                cell_ids[row_order[row_mask]]
                for row_order, row_mask in zip(order, probe_mask)
            ]
        return pa.array(cells, pa.list_(pa.int32()))

    return F.arrow_udf(select_cells, "array<int>")("point", stop, radius)


def _count_rows_per_cell(rows: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(rows.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)])
