"""In-memory representation of a random forest loaded from a node table.

A forest's size is bounded by its hyperparameters, regardless of data volume. It is collected to the driver subject to
a size limit, and shipped to the executors with the query.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.schema import FEATURES, FRAUD_THRESHOLD, NODE_SCHEMA
from cardsieve.sources.tables import create_small_dataframe

MAX_LOADED_NODES = 1_000_000


class Node(NamedTuple):
    """One row of a node table. A leaf has -1 in ``feature_index``, ``left_no`` and ``right_no``."""

    model_id: int
    tree_no: int
    node_no: int
    feature_index: int
    threshold: float
    left_no: int
    right_no: int
    train_rows: int
    fraud_share: float

    @property
    def is_leaf(self) -> bool:
        return self.left_no < 0


Tree = dict[int, Node]


@dataclass(frozen=True)
class Forest:
    """A random forest with trees in ``tree_no`` order. Rows go left when the feature value is <= the threshold."""

    model_id: int
    trees: list[Tree]
    features: Sequence[str] = tuple(FEATURES)

    @cached_property
    def paths(self) -> list[list[Node]]:
        """All root-to-leaf paths, in tree order. A leaf is identified by its index in this list."""
        return [
            path for tree in self.trees for path in _iter_leaf_paths(tree, [tree[0]])
        ]

    @cached_property
    def nodes(self) -> list[Node]:
        return [node for tree in self.trees for node in tree.values()]

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return max(map(len, self.paths)) - 1

    def cut_at(self, depth: int, model_id: int) -> "Forest":
        """Return a copy pruned to ``depth``. Trees grow top-down, so this matches training with that depth limit."""
        pruned_trees = (_prune_to_depth(tree, tree[0], depth) for tree in self.trees)
        trees = [
            {node.node_no: node._replace(model_id=model_id) for node in nodes}
            for nodes in pruned_trees
        ]
        return Forest(model_id, trees, self.features)


def collect_forests(
    nodes: DataFrame, features: Sequence[str] = FEATURES
) -> list[Forest]:
    """Collect every forest in a node table to the driver, oldest first."""
    sorted_nodes = nodes.select(*Node._fields).orderBy("model_id", "tree_no", "node_no")
    rows = sorted_nodes.limit(MAX_LOADED_NODES + 1).collect()
    if len(rows) > MAX_LOADED_NODES:
        raise ValueError(
            f"More than {MAX_LOADED_NODES:,} tree nodes; load fewer or smaller models at a time"
        )
    models: dict[int, dict[int, Tree]] = {}
    for node in map(Node._make, rows):
        models.setdefault(node.model_id, {}).setdefault(node.tree_no, {})[
            node.node_no
        ] = node
    return [
        Forest(model_id, list(trees.values()), tuple(features))
        for model_id, trees in models.items()
    ]


def get_latest_forest(nodes: DataFrame, loaded: Forest | None = None) -> Forest:
    """Load only the forest with the highest ``model_id``, reusing ``loaded`` if it already has that id."""
    latest = nodes.select("model_id").orderBy(F.desc("model_id")).first()
    if latest is None:
        raise ValueError("The node table holds no model")
    if loaded and loaded.model_id == latest.model_id:
        return loaded
    return collect_forests(nodes.where(F.col("model_id") == latest.model_id))[0]


def to_node_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Convert the forest to a node table."""
    return create_small_dataframe(spark, forest.nodes, NODE_SCHEMA)


def _iter_leaf_paths(tree: Tree, path: list[Node]) -> Iterator[list[Node]]:
    node = path[-1]
    if node.is_leaf:
        yield path
    else:
        yield from _iter_leaf_paths(tree, [*path, tree[node.left_no]])
        yield from _iter_leaf_paths(tree, [*path, tree[node.right_no]])


def _prune_to_depth(tree: Tree, node: Node, depth: int) -> list[Node]:
    """Return the subtree's nodes down to ``depth``. As in Spark ML, sibling leaves with the same prediction merge."""
    if depth and not node.is_leaf:
        descendants = [
            *_prune_to_depth(tree, tree[node.left_no], depth - 1),
            *_prune_to_depth(tree, tree[node.right_no], depth - 1),
        ]
        if (
            len(
                {
                    leaf.fraud_share > FRAUD_THRESHOLD
                    for leaf in descendants
                    if leaf.is_leaf
                }
            )
            > 1
        ):
            return [node, *descendants]
    return [node._replace(feature_index=-1, threshold=0.0, left_no=-1, right_no=-1)]
