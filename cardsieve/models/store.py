"""Save and load models.

A model folder is a ``PublishedFolder``, so saving replaces the previous model only once the new one is complete.
Each version contains a standard ``PipelineModel`` in ``spark_ml``, ``model.json`` with its feature list and metrics,
and, for a forest, the node table that the scoring jobs read.
"""

import json
from collections.abc import Collection

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.forest import Forest, collect_forests, get_latest_forest
from cardsieve.models.training import Classifier
from cardsieve.operators.scoring import Model, score
from cardsieve.schema import FEATURES, NODE_SCHEMA, column_name
from cardsieve.sources.files import HadoopFileSystem
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import create_scratch_folder

_MODEL_CLASSES = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}
_SCORE_TOLERANCE = 1e-12


def save_classifier(
    spark: SparkSession,
    classifier: Classifier,
    folder: str,
    model_id: int = 1,
    check_on: DataFrame | None = None,
    **measurements: float | None,
) -> None:
    """Save a model. If ``check_on`` is given, publish only if the reloaded model reproduces its scores on those rows."""
    kind = next(
        kind
        for kind, model_class in _MODEL_CLASSES.items()
        if isinstance(classifier.model, model_class)
    )
    with PublishedFolder(spark, folder).commit() as path:
        classifier.as_pipeline().save(f"{path}/spark_ml")
        _write_metadata(
            spark,
            path,
            kind=kind,
            features=classifier.features,
            measurements=measurements,
        )
        if kind == "forest":
            _read_spark_ml_nodes(
                spark, _find_last_stage_path(spark, f"{path}/spark_ml"), model_id
            ).write.parquet(f"{path}/nodes")
        if check_on is not None:
            _check_saved_scores(classifier, path, check_on)


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    return _read_classifier(spark, PublishedFolder(spark, folder).latest().path)


def save_nodes(
    nodes: DataFrame, folder: str, features: Collection[str] = FEATURES
) -> None:
    """Save a forest that exists only as a node table."""
    with PublishedFolder(nodes.sparkSession, folder).commit() as path:
        nodes.write.parquet(f"{path}/nodes")
        _write_metadata(
            nodes.sparkSession,
            path,
            kind="nodes",
            features=list(features),
            measurements={},
        )


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load the forest from a model folder or a saved ``PipelineModel``, or the latest one from a plain node table."""
    folder = PublishedFolder(spark, path)
    if folder.exists():
        return _read_forest(spark, folder.latest().path)
    if HadoopFileSystem(spark, path).exists(f"{path}/stages"):
        return _import_spark_ml_forest(spark, path)
    return get_latest_forest(spark.read.schema(NODE_SCHEMA).parquet(path))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model of any kind for scoring. Forests are loaded as nodes, which are faster to score with."""
    is_boosted = (
        PublishedFolder(spark, path).exists()
        and describe_model(spark, path)["kind"] == "boosted"
    )
    return load_classifier(spark, path) if is_boosted else load_forest(spark, path)


def describe_model(spark: SparkSession, folder: str) -> dict:
    """Return the saved model's metadata: ``kind``, ``features`` and ``measurements``."""
    return _read_metadata(spark, PublishedFolder(spark, folder).latest().path)


def as_forest(spark: SparkSession, classifier: Classifier, model_id: int = 1) -> Forest:
    """Convert a fitted random forest to nodes. Spark ML exposes their class proportions only in the saved model."""
    with create_scratch_folder(spark, "forest") as folder:
        classifier.model.save(f"{folder}/spark_ml")
        return collect_forests(
            _read_spark_ml_nodes(spark, f"{folder}/spark_ml", model_id),
            classifier.features,
        )[0]


def _read_spark_ml_nodes(spark: SparkSession, path: str, model_id: int) -> DataFrame:
    """Read the node table of a two-class forest that Spark ML saved at ``path``, standalone or as a pipeline stage."""
    node_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    return node_data.selectExpr(
        f"{int(model_id)}L AS model_id",
        "bigint(treeID) AS tree_no",
        "bigint(id) AS node_no",
        "split.featureIndex AS feature_index",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "bigint(leftChild) AS left_no",
        "bigint(rightChild) AS right_no",
        "rawCount AS train_rows",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D) AS fraud_share",
    )


def _write_metadata(spark: SparkSession, path: str, **metadata) -> None:
    HadoopFileSystem(spark, path).create(
        f"{path}/model.json", json.dumps(metadata, indent=2)
    )


def _read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(HadoopFileSystem(spark, path).read_text(f"{path}/model.json"))


def _read_classifier(spark: SparkSession, path: str) -> Classifier:
    metadata = _read_metadata(spark, path)
    if metadata["kind"] not in _MODEL_CLASSES:
        raise ValueError(f"The model in {path} is a node table only; use load_forest")
    model = _MODEL_CLASSES[metadata["kind"]].load(
        _find_last_stage_path(spark, f"{path}/spark_ml")
    )
    return Classifier.of(model, metadata["features"])


def _read_forest(spark: SparkSession, path: str) -> Forest:
    metadata = _read_metadata(spark, path)
    if metadata["kind"] == "boosted":
        raise ValueError(f"The model in {path} is not a forest; use load_classifier")
    return collect_forests(
        spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes"), metadata["features"]
    )[-1]


def _find_last_stage_path(spark: SparkSession, path: str) -> str:
    """Return the path of a saved model's last stage (the ensemble), or ``path`` itself if it has no stages."""
    stages = HadoopFileSystem(spark, path).names(f"{path}/stages")
    return f"{path}/stages/{stages[-1]}" if stages else path


def _import_spark_ml_forest(spark: SparkSession, path: str) -> Forest:
    """Import a model trained with plain Spark ML, using either the CSV or the table column names."""
    match PipelineModel.load(path).stages:
        case [
            VectorAssembler() as assembler,
            RandomForestClassificationModel(numClasses=2),
        ]:
            features = [column_name(name) for name in assembler.getInputCols()]
            return collect_forests(
                _read_spark_ml_nodes(spark, _find_last_stage_path(spark, path), 1),
                features,
            )[0]
    raise ValueError(
        f"The model in {path} is not a VectorAssembler followed by a two-class random forest"
    )


def _check_saved_scores(fitted: Classifier, path: str, txns: DataFrame) -> None:
    spark = txns.sparkSession
    scores = _read_classifier(spark, path).score(
        fitted.score(txns.select(*fitted.features), "fitted"), "reloaded"
    )
    difference = F.abs(F.col("fitted") - F.col("reloaded"))
    if isinstance(fitted.model, RandomForestClassificationModel):
        scores = score(scores, _read_forest(spark, path))
        difference = F.greatest(
            difference, F.abs(F.col("fitted") - F.col("fraud_probability"))
        )
    if mismatch_count := scores.agg(F.count_if(difference > _SCORE_TOLERANCE)).first()[
        0
    ]:
        raise RuntimeError(
            f"The saved model scores {mismatch_count} rows differently from the fitted one"
        )
