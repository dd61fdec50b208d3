"""Forest inference as column expressions over scorable rows, with no join or shuffle.

A typical forest is translated to nested ``CASE`` expressions, which Spark compiles and runs in the JVM at little
more than the cost of the scan. Planning and compilation time grow with the node count, so larger forests are sent to
executors as arrays and traversed with NumPy, one batch at a time. Both methods give bit-identical results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.values import case_when_sql, double_literal_sql
from cardsieve.models.forest import Forest, Node, Tree

MAX_COMPILED_NODES = 5_000


def sum_tree_votes(forest: Forest) -> Column:
    """Sum the fraud share of the leaf reached in each tree. A fixed summation order gives equal rows equal scores."""
    return _sum_votes_sql(forest) if _can_compile([forest]) else _sum_votes_udf(forest)


def probabilities(forests: Sequence[Forest]) -> dict[int, Column]:
    """Return fraud probabilities by ``model_id`` for one projection, compiling forests up to a shared node limit."""
    compiled, columns = [], {}
    for forest in forests:
        if within_limit := _can_compile([*compiled, forest]):
            compiled.append(forest)
        columns[forest.model_id] = (_sum_votes_sql if within_limit else _sum_votes_udf)(
            forest
        ) / len(forest.trees)
    return columns


def predict_leaf_indices(forest: Forest) -> Column:
    """Return an array column with the leaf reached in each tree, as an index into ``forest.paths``."""
    index_by_leaf = {path[-1]: index for index, path in enumerate(forest.paths)}
    if _can_compile([forest]):
        return F.expr(
            f"array({', '.join(_compile_trees_to_sql(forest, lambda leaf: str(index_by_leaf[leaf])))})"
        )
    traverse = _make_tree_traverser(forest, index_by_leaf.get)

    def predict_leaves(*features: pa.Array) -> pa.Array:
        leaf_indices = np.column_stack(list(traverse(features)))
        offsets = np.arange(0, leaf_indices.size + 1, leaf_indices.shape[1])
        return pa.ListArray.from_arrays(offsets, leaf_indices.ravel().astype(np.int32))

    return F.arrow_udf(predict_leaves, "array<int>")(*forest.features)


def _can_compile(forests: Sequence[Forest]) -> bool:
    return sum(len(forest.nodes) for forest in forests) <= MAX_COMPILED_NODES


def _sum_votes_sql(forest: Forest) -> Column:
    return F.expr(
        " + ".join(
            _compile_trees_to_sql(
                forest, lambda leaf: double_literal_sql(leaf.fraud_share)
            )
        )
    )


def _sum_votes_udf(forest: Forest) -> Column:
    traverse = _make_tree_traverser(forest, lambda leaf: leaf.fraud_share)

    def fraud_votes(*features: pa.Array) -> pa.Array:
        return pa.array(sum(traverse(features)))

    return F.arrow_udf(fraud_votes, "double")(*forest.features)


def _compile_trees_to_sql(forest: Forest, leaf_sql: Callable[[Node], str]) -> list[str]:
    def compile_subtree(tree: Tree, node_no: int) -> str:
        node = tree[node_no]
        if node.is_leaf:
            return leaf_sql(node)
        feature = forest.features[node.feature_index]
        return case_when_sql(
            feature,
            node.threshold,
            compile_subtree(tree, node.left_no),
            compile_subtree(tree, node.right_no),
        )

    return [compile_subtree(tree, 0) for tree in forest.trees]


def _make_tree_traverser(
    forest: Forest, leaf_value: Callable[[Node], float]
) -> Callable:
    """Return a function that takes a batch's feature columns and yields, for each tree, the leaf value of every row.

    The closure captures only arrays, so executors do not need this package installed.
    """
    nodes, depth = forest.nodes, forest.depth
    node_index = {
        (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
    }
    roots = [index for (_, node_no), index in node_index.items() if node_no == 0]
    # Leaves point to themselves so that all rows can take the same number of steps.
    left = np.array(
        [
            node_index[node.tree_no, node.node_no if node.is_leaf else node.left_no]
            for node in nodes
        ]
    )
    right = np.array(
        [
            node_index[node.tree_no, node.node_no if node.is_leaf else node.right_no]
            for node in nodes
        ]
    )
    feature = np.array([node.feature_index for node in nodes])
    threshold = np.array([node.threshold for node in nodes])
    value = np.array([leaf_value(node) if node.is_leaf else 0 for node in nodes])

    def traverse(columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        batch = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        rows = np.arange(len(batch))
        for root in roots:
            current = np.full(len(batch), root)
            for _ in range(depth):
                current = np.where(
                    batch[rows, feature[current]] <= threshold[current],
                    left[current],
                    right[current],
                )
            yield value[current]

    return traverse
