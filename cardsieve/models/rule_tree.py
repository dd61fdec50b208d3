"""Train a single deterministic decision tree that can be interpreted as fraud rules.

Spark ML derives split thresholds from a sample, so its trees depend on the partitioning. This module uses exact
quantiles instead. The tree grows one level per pass: Spark counts rows by node, feature and bin, and only these
histograms, whose size does not depend on the row count, are collected to choose the splits.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardsieve.models.training import BIN_COUNT, MAX_DEPTH
from cardsieve.operators.distributions import compute_exact_quantiles
from cardsieve.operators.features import filter_trainable_rows
from cardsieve.operators.matrices import Blocks
from cardsieve.operators.projection import unpivot_values
from cardsieve.schema import FEATURES
from cardsieve.sources.tables import create_small_dataframe

# Gains within this tolerance of each other are tied, and gains at or below it are treated as zero.
GAIN_TOLERANCE = 1e-12

_SCHEMA = "node_no int, feature string, threshold double, txns bigint, frauds bigint"


@dataclass(frozen=True)
class _Split:
    """A split that sends a row to the left child if its bin for ``feature`` is at most ``last_left_bin``."""

    feature: int
    last_left_bin: int


def grow_tree(
    txns: DataFrame, max_depth: int = MAX_DEPTH, num_bins: int = BIN_COUNT
) -> DataFrame:
    """Fit a tree and return one row per node. The root is 1; node i sends values <= threshold to 2i, others to 2i + 1."""
    train_df = filter_trainable_rows(txns)
    quantiles = sorted(
        compute_exact_quantiles(unpivot_values(train_df, FEATURES), num_bins).collect()
    )
    if not quantiles:
        return create_small_dataframe(
            txns.sparkSession, [(1, None, None, 0, 0)], _SCHEMA
        )
    edges = np.array([edge.value for edge in quantiles]).reshape(
        len(FEATURES), num_bins - 1
    )

    def to_bins(block: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(feature_edges, block[:, i])
            for i, feature_edges in enumerate(edges)
        ]
        return np.array([*bin_indices, block[:, -1]], np.min_scalar_type(num_bins)).T

    with Blocks.of(train_df, [*FEATURES, "clazz"]).kept(to_bins) as binned:
        splits, node_counts = _grow(binned, max_depth, num_bins)
    rules = {
        node: (FEATURES[split.feature], edges[split.feature, split.last_left_bin])
        for node, split in splits.items()
    }
    nodes = [
        (node, *rules.get(node, (None, None)), *node_counts[node].tolist())
        for node in sorted(node_counts)
    ]
    return create_small_dataframe(txns.sparkSession, nodes, _SCHEMA)


def _grow(
    binned: Blocks, max_depth: int, num_bins: int
) -> tuple[dict[int, _Split], dict[int, np.ndarray]]:
    """Return the split of each internal node and the (txns, frauds) counts of every node."""
    splits, node_counts, frontier = {}, {}, [1]
    while frontier:
        histograms = _compute_level_histograms(binned, splits, frontier, num_bins)
        frontier = []
        for node, histogram in histograms.items():
            node_counts[node] = histogram[0].sum(axis=0)
            if node < 2 ** max_depth and (split := _find_best_split(histogram)):
                splits[node] = split
                left_counts = histogram[split.feature, : split.last_left_bin + 1].sum(
                    axis=0
                )
                for child, child_counts in (
                    (2 * node, left_counts),
                    (2 * node + 1, node_counts[node] - left_counts),
                ):
                    node_counts[child] = child_counts
                    if child < 2**max_depth and 0 < child_counts[1] < child_counts[0]:
                        frontier.append(child)
    return splits, node_counts


def _compute_level_histograms(
    binned: Blocks, splits: dict[int, _Split], frontier: list[int], num_bins: int
) -> dict[int, np.ndarray]:
    """Return the (txns, frauds) counts by feature and bin for each frontier node."""
    ordered_splits = [
        (node, split.feature, split.last_left_bin)
        for node, split in sorted(splits.items())
    ]
    num_cells = 2 * max(frontier) * num_bins * 2

    def count_by_label(block: np.ndarray) -> np.ndarray:
        node_ids = np.ones(len(block), int)
        for node, feature, last_left_bin in ordered_splits:
            node_ids += (node_ids == node) * (
                node + (block[:, feature] > last_left_bin)
            )
        offsets = node_ids * num_bins * 2 + block[:, -1]
        counts = [
            np.bincount(offsets + 2 * column.astype(int), minlength=num_cells)
            for column in block.T[:-1]
        ]
        return np.reshape(counts, (len(counts), -1, num_bins, 2))[:, frontier]

    counts = binned.sum(count_by_label).astype(np.int64).swapaxes(0, 1)
    return dict(zip(frontier, np.stack([counts.sum(axis=-1), counts[..., 1]], axis=-1)))


def _find_best_split(histogram: np.ndarray) -> _Split | None:
    """Return the split with the highest Gini gain, if any. Break ties by lowest feature, then lowest threshold."""
    cumulative = histogram.cumsum(axis=1).astype(float)
    parent = cumulative[0, -1]
    left = cumulative[:, :-1]
    gains = (
        _weighted_gini(parent) - _weighted_gini(left) - _weighted_gini(parent - left)
    ) / parent[0]
    if gains.max() <= GAIN_TOLERANCE:
        return None
    is_valid_split = (0 < left[..., 0]) & (left[..., 0] < parent[0])
    return _Split(
        *np.argwhere(is_valid_split & (gains >= gains.max() - GAIN_TOLERANCE))[
            0
        ].tolist()
    )


def _weighted_gini(counts: np.ndarray) -> np.ndarray:
    """Return Gini impurity multiplied by the row count, for (txns, frauds) pairs on the last axis."""
    txns, frauds = counts[..., 0], counts[..., 1]
    return 2 * frauds * (txns - frauds) / np.maximum(txns, 1)
