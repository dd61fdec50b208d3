"""Convert node tables to standard Spark ML models, which any Spark application can load without this library."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from cardsieve.models.forest import Forest, Node, Tree
from cardsieve.models.training import Classifier, fit_in_parallel
from cardsieve.sources.files import HadoopFileSystem
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.tables import create_small_dataframe

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_FLAT_NODE_SCHEMA = "treeID int, id int, feature int, threshold double, left_id int, right_id int, rows long, share double"
# A tree node in Spark ML's persistence format.
_SAVED_NODE_SQL = """named_struct(
    'id', id, 'prediction', double(share > 0.5), 'impurity', 2 * share * (1 - share),
    'impurityStats', array(1 - share, share), 'rawCount', rows, 'gain', if(left_id < 0, -1D, 0D),
    'leftChild', left_id, 'rightChild', right_id,
    'split', named_struct(
        'featureIndex', feature, 'leftCategoriesOrThreshold', if(left_id < 0, array(), array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""


def export_forests(
    spark: SparkSession, forests: Sequence[Forest], output_dir: str
) -> dict[int, str]:
    """Publish each forest with its feature assembler as a ``PipelineModel``, replacing any previous export.

    Returns the folder for each ``model_id``. Scores match the node tables, but the models have no feature importances.
    """
    with PublishedFolder(spark, output_dir).commit() as path:

        def export_forest(forest: Forest) -> tuple[int, str]:
            model_dir = f"{path}/model-{forest.model_id}"
            as_classifier(spark, forest).as_pipeline().save(model_dir)
            return forest.model_id, model_dir

        return dict(fit_in_parallel(spark, export_forest, forests))


def as_classifier(spark: SparkSession, forest: Forest) -> Classifier:
    """Convert a forest to a ``Classifier`` via temporary files, as Spark ML can only load existing nodes from disk."""

    def build_metadata(class_name: str, **extra_params: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        dimensions = {
            "numFeatures": len(forest.features),
            "numClasses": 2,
            **extra_params,
        }
        params = {
            "paramMap": {"impurity": "gini", "maxDepth": forest.depth, **extra_params},
            "defaultParamMap": {},
        }
        return json.dumps({**header, "timestamp": 0, **params, **dimensions})

    node_rows = []
    for tree_id, tree in enumerate(forest.trees):
        preorder_nodes = _preorder(tree, tree[0])
        node_ids = {
            -1: -1,
            **{node.node_no: index for index, node in enumerate(preorder_nodes)},
        }
        for node in preorder_nodes:
            split = (
                node.feature_index,
                node.threshold,
                node_ids[node.left_no],
                node_ids[node.right_no],
            )
            node_rows.append(
                (
                    tree_id,
                    node_ids[node.node_no],
                    *split,
                    node.train_rows,
                    node.fraud_share,
                )
            )
    tree_rows = [
        (tree_id, build_metadata("DecisionTreeClassificationModel"), 1.0)
        for tree_id in range(len(forest.trees))
    ]

    with create_scratch_folder(spark, "forest") as folder:
        forest_metadata = build_metadata(
            "RandomForestClassificationModel", numTrees=len(tree_rows)
        )
        HadoopFileSystem(spark, folder).create(
            f"{folder}/metadata/part-00000", forest_metadata
        )
        create_small_dataframe(spark, tree_rows, _TREE_SCHEMA).write.parquet(
            f"{folder}/treesMetadata"
        )
        create_small_dataframe(spark, node_rows, _FLAT_NODE_SCHEMA).selectExpr(
            "treeID", _SAVED_NODE_SQL
        ).write.parquet(f"{folder}/data")
        return Classifier.of(
            RandomForestClassificationModel.load(folder), forest.features
        )


def _preorder(tree: Tree, node: Node) -> list[Node]:
    descendants = (
        []
        if node.is_leaf
        else [
            *_preorder(tree, tree[node.left_no]),
            *_preorder(tree, tree[node.right_no]),
        ]
    )
    return [node, *descendants]
