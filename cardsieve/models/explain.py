"""Explainability for a saved forest: reason codes, node drift, permutation importance and partial dependence."""

import json
import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import name_at
from cardsieve.functions.verdicts import is_flagged, is_fraud
from cardsieve.models.forest import Forest, Node, to_node_table
from cardsieve.operators.features import is_scorable, filter_trainable_rows
from cardsieve.operators.matrices import Blocks
from cardsieve.operators.scoring import score, with_leaves
from cardsieve.sources.tables import create_small_dataframe


def compute_reason_codes(
    txns: DataFrame, forest: Forest, max_reasons: int = 3
) -> DataFrame:
    """Return the features with the largest positive contributions to each flagged transaction's fraud probability.

    Each split on a decision path attributes the change in fraud rate to its feature. Contributions depend only on the
    leaf, so they are precomputed per leaf and summed over each row's leaves without a shuffle.
    """
    features = list(forest.features)
    contributions = [[0.0] * len(features) for _ in forest.paths]
    for leaf_contributions, path in zip(contributions, forest.paths):
        for parent, child in pairwise(path):
            leaf_contributions[parent.feature_index] += (
                child.fraud_share - parent.fraud_share
            )
    contributions_by_leaf = F.from_json(
        F.lit(json.dumps(contributions)), "array<array<double>>"
    )

    totals = F.aggregate(
        "leaves",
        F.array_repeat(F.lit(0.0), len(features)),
        lambda acc, leaf: F.zip_with(
            acc, contributions_by_leaf[leaf], lambda x, y: x + y
        ),
    )
    # Negate so that one ascending sort orders by contribution descending, then by feature index ascending.
    entries = F.transform(
        totals,
        lambda total, i: F.struct(
            (-total / len(forest.trees)).alias("negated"), i.alias("at")
        ),
    )
    top_reasons = F.slice(
        F.sort_array(F.filter(entries, lambda entry: entry["negated"] < 0)),
        1,
        max_reasons,
    )
    return (
        with_leaves(score(txns, forest).where(is_flagged()), forest)
        .select("*", F.posexplode(top_reasons).alias("position", "reason"))
        .select(
            "txn_id",
            (F.col("position") + 1).alias("reason_no"),
            name_at(features, "reason.at").alias("feature"),
            F.array(*features)[F.col("reason.at")].alias("feature_value"),
            (-F.col("reason.negated")).alias("contribution"),
            "fraud_probability",
        )
    )


def recount_nodes(txns: DataFrame, forest: Forest) -> DataFrame:
    """Return the forest's node table with per-node ``txns``, ``frauds`` and ``new_share`` computed from the input.

    Rows are counted at the leaves only; the counts are then rolled up to each leaf's ancestors.
    """
    spark = txns.sparkSession
    leaf_counts = (
        with_leaves(filter_trainable_rows(txns, forest.features), forest)
        .select(F.explode("leaves").alias("leaf"), "clazz")
        .groupBy("leaf")
        .agg(F.count("*").alias("txns"), F.count_if(is_fraud()).alias("frauds"))
    )
    path_nodes = [
        (leaf, node.tree_no, node.node_no)
        for leaf, path in enumerate(forest.paths)
        for node in path
    ]
    node_counts = (
        leaf_counts.join(
            create_small_dataframe(
                spark, path_nodes, "leaf int, tree_no bigint, node_no bigint"
            ),
            "leaf",
        )
        .groupBy("tree_no", "node_no")
        .agg(F.sum("txns").alias("txns"), F.sum("frauds").alias("frauds"))
    )
    nodes = (
        to_node_table(spark, forest)
        .join(node_counts, ["tree_no", "node_no"], "left")
        .fillna(0, ["txns", "frauds"])
    )
    return nodes.withColumn(
        "new_share", F.coalesce(F.try_divide("frauds", "txns"), "fraud_share")
    )


def refresh_node_table(node_counts: DataFrame, model_id: int) -> DataFrame:
    """Convert the output of ``recount_nodes`` into the node table of a new model with the same splits."""
    updates = {
        "model_id": F.lit(model_id).cast("bigint"),
        "train_rows": F.col("txns"),
        "fraud_share": F.col("new_share"),
    }
    return node_counts.withColumns(updates).select(*Node._fields)


def compute_permutation_importance(txns: DataFrame, forest: Forest) -> DataFrame:
    """Compute the increase in mean squared error when each feature is resampled from its marginal distribution.

    This is the exact expectation, with no sampling or shuffle. The forest's split thresholds divide each feature into
    a few bins, within which its value does not affect the prediction. The first pass computes the bin frequencies,
    and the second weights every row's error in each bin by that frequency.
    """
    features = list(forest.features)
    valid_df = filter_trainable_rows(txns, features)
    thresholds = _get_split_thresholds(forest)
    max_bins = max(map(len, thresholds)) + 1

    def assign_bins(block: np.ndarray) -> np.ndarray:
        return np.array(
            [np.searchsorted(edges, block[:, i]) for i, edges in enumerate(thresholds)]
        )

    def count_rows_per_bin(block: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(feature_bins, minlength=max_bins)
                for feature_bins in assign_bins(block)
            ]
        )

    bin_counts = Blocks.of(valid_df, features).sum(count_rows_per_bin)
    num_rows = bin_counts[0].sum()
    bin_weights = bin_counts / max(num_rows, 1)
    num_leaves = len(forest.paths)
    conditions = _get_leaf_conditions(forest, thresholds)

    def sum_squared_errors(block: np.ndarray) -> np.ndarray:
        """Return the block's squared error increase for each feature, followed by its baseline squared error."""
        bins = assign_bins(block)
        residual = block[:, -2] - block[:, -1]
        totals = np.append(np.zeros(len(thresholds)), residual @ residual)
        violations = [
            (~allowed).take(bins[i], axis=1)
            for i, (_, allowed, _) in enumerate(conditions)
        ]
        violations_by_leaf = np.zeros((num_leaves, len(block)), np.uint8)
        for (leaves, _, _), violated in zip(conditions, violations):
            violations_by_leaf[leaves] += violated
        for i, (leaves, allowed, votes) in enumerate(conditions):
            reachable = violations_by_leaf[leaves] == violations[i]
            scores_by_bin = (allowed.T * votes) @ reachable.astype(float)
            delta = scores_by_bin - scores_by_bin[bins[i], np.arange(len(block))]
            totals[i] = bin_weights[i, : len(delta)] @ (
                np.einsum("ij,ij->i", delta, delta) + 2 * delta @ residual
            )
        return totals

    error_sums = Blocks.of(
        score(valid_df, forest), [*features, "fraud_probability", "clazz"]
    ).sum(sum_squared_errors)
    *increases, base_error = (
        float(total / num_rows) if num_rows else None for total in error_sums
    )
    records = [
        (name, base_error, increase) for name, increase in zip(features, increases)
    ]
    return create_small_dataframe(
        txns.sparkSession,
        records,
        "feature string, base_error double, error_increase double",
    )


def compute_partial_dependence(txns: DataFrame, forest: Forest) -> DataFrame:
    """For each feature and bin between its split thresholds, compute the mean probability if all rows were in that bin.

    A row would then reach any leaf that allows the bin and whose conditions on the other features it satisfies.
    A single pass counts those rows per leaf and feature, which avoids rescoring each row for every bin.
    """
    thresholds = _get_split_thresholds(forest)
    max_bins = max(map(len, thresholds)) + 1
    conditions = _get_leaf_conditions(forest, thresholds)
    all_votes = np.array([path[-1].fraud_share for path in forest.paths]) / len(
        forest.trees
    )

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        """Return, per feature and bin, the bin's row count and the probability summed over all rows."""
        bins = [
            np.searchsorted(edges, block[:, i]) for i, edges in enumerate(thresholds)
        ]
        violations = [
            (~allowed).take(feature_bins, axis=1)
            for feature_bins, (_, allowed, _) in zip(bins, conditions)
        ]
        violations_by_leaf = np.zeros((len(all_votes), len(block)), np.uint8)
        for (leaves, _, _), violated in zip(conditions, violations):
            violations_by_leaf[leaves] += violated
        vote_sums = all_votes * (violations_by_leaf == 0).sum(axis=1)
        totals = np.zeros((len(thresholds), 2, max_bins))
        for i, (leaves, allowed, votes) in enumerate(conditions):
            reachable_counts = (violations_by_leaf[leaves] == violations[i]).sum(axis=1)
            totals[i, 0] = np.bincount(bins[i], minlength=max_bins)
            totals[i, 1, : allowed.shape[1]] = (
                np.delete(vote_sums, leaves).sum()
                + (votes * reachable_counts) @ allowed
            )
        return totals

    records = []
    totals = Blocks.of(txns.where(is_scorable(forest.features)), forest.features).sum(
        aggregate_block
    )
    for name, edges, (bin_counts, probability_sums) in zip(
        forest.features, thresholds, totals.tolist()
    ):
        for bin_index, bounds in enumerate(pairwise([None, *edges.tolist(), None])):
            mean = (
                probability_sums[bin_index] / sum(bin_counts)
                if any(bin_counts)
                else None
            )
            records.append(
                (name, bin_index + 1, *bounds, round(bin_counts[bin_index]), mean)
            )
    schema = "feature string, range_no int, lower_bound double, upper_bound double, txns bigint, avg_probability double"
    return create_small_dataframe(txns.sparkSession, records, schema)


def _get_split_thresholds(forest: Forest) -> list[np.ndarray]:
    splits = [node for node in forest.nodes if not node.is_leaf]
    feature_indices = range(len(forest.features))
    return [
        np.unique([node.threshold for node in splits if node.feature_index == i])
        for i in feature_indices
    ]


def _get_leaf_conditions(
    forest: Forest, thresholds: list[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return, per feature, the leaves whose paths split on it, their allowed-bin masks, and their votes."""
    lower_bounds = np.zeros((len(thresholds), len(forest.paths), 1))
    upper_bounds = np.full_like(lower_bounds, math.inf)
    for leaf, path in enumerate(forest.paths):
        for parent, child in pairwise(path):
            feature_index = parent.feature_index
            bin_index = np.searchsorted(thresholds[feature_index], parent.threshold)
            if child.node_no == parent.left_no:
                upper_bounds[feature_index, leaf] = np.minimum(
                    upper_bounds[feature_index, leaf], bin_index
                )
            else:
                lower_bounds[feature_index, leaf] = np.maximum(
                    lower_bounds[feature_index, leaf], bin_index + 1
                )
    votes = np.array([path[-1].fraud_share for path in forest.paths]) / len(
        forest.trees
    )
    conditions = []
    for lower, upper, edges in zip(lower_bounds, upper_bounds, thresholds):
        bins = np.arange(len(edges) + 1)
        allowed = (lower <= bins) & (bins <= upper)
        leaves = np.flatnonzero(~allowed.all(axis=1))
        conditions.append((leaves, allowed[leaves], votes[leaves]))
    return conditions
