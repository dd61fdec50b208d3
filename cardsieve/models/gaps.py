"""Scoring for transactions with missing feature values. When a split's feature is missing, both branches are used."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import is_number
from cardsieve.models.forest import Forest, Tree

MISSING_VALUE_SCORE_COLUMNS = [
    "fraud_probability",
    "lowest_probability",
    "highest_probability",
]


def score_with_missing_features(txns: DataFrame, forest: Forest) -> DataFrame:
    """Score and return only the rows in which some, but not all, features are null or NaN.

    Adds ``missing_features`` and ``MISSING_VALUE_SCORE_COLUMNS``. At a split on a missing feature, the fraud probability
    weights both branches by their training row counts. The other two scores take the minimum and the maximum, so they
    bound the regular score under any imputation.
    """
    trees = [_tree_to_tuples(tree, 0) for tree in forest.trees]

    def score_batch(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]

        def score_subtree(node: tuple | float) -> np.ndarray:
            if not isinstance(node, tuple):
                return np.full((3, 1), node)
            feature, threshold, left_weight, *children = node
            left, right = map(score_subtree, children)
            expected = left_weight * left[0] + (1 - left_weight) * right[0]
            combined = np.stack(
                [expected, np.minimum(left[1], right[1]), np.maximum(left[2], right[2])]
            )
            return np.where(
                np.isnan(values[feature]),
                combined,
                np.where(values[feature] <= threshold, left, right),
            )

        totals = sum(map(score_subtree, trees), np.zeros((3, len(columns[0]))))
        return pa.StructArray.from_arrays(
            list(totals / len(trees)), MISSING_VALUE_SCORE_COLUMNS
        )

    missing_count = sum((~is_number(name)).cast("int") for name in forest.features)
    with_missing_count = txns.withColumn("missing_features", missing_count)
    incomplete_df = with_missing_count.where(
        F.col("missing_features").between(1, len(forest.features) - 1)
    )
    scores = F.arrow_udf(
        score_batch, ", ".join(f"{name} double" for name in MISSING_VALUE_SCORE_COLUMNS)
    )(*forest.features)
    return incomplete_df.withColumn("_scores", scores).select(
        *with_missing_count.columns, "_scores.*"
    )


def _tree_to_tuples(tree: Tree, node_no: int) -> tuple | float:
    """Convert a tree to nested tuples, so that executors do not need this package installed."""
    node = tree[node_no]
    if node.is_leaf:
        return node.fraud_share
    left_count = tree[node.left_no].train_rows
    right_count = tree[node.right_no].train_rows
    left_weight = (
        left_count / (left_count + right_count)
        if left_count > 0 and right_count > 0
        else 0.5
    )
    return (
        node.feature_index,
        node.threshold,
        left_weight,
        _tree_to_tuples(tree, node.left_no),
        _tree_to_tuples(tree, node.right_no),
    )
