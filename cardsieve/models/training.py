"""Train tree ensembles with Spark ML."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import class_probability, count_labels, is_fraud
from cardsieve.operators.features import (
    SEED,
    feature_vector,
    is_scorable,
    filter_trainable_rows,
)
from cardsieve.schema import FEATURES, field_name
from cardsieve.sources.scratch import cached

# Hyperparameters of the fraud random forest.
TREE_COUNT = 20
MAX_DEPTH = 5
BIN_COUNT = 32

# Spark ML rejects infinite values. Trees only compare against thresholds, so a huge finite value takes the same branches.
_INFINITY_REPLACEMENT = 1e300

# With n tasks, each task processes n times this many rows, capped at the maximum.
_ROWS_PER_TASK_STEP = 2_000
_MAX_ROWS_PER_TASK = 1_000_000

# A fit above this size saturates all cores. Large fits run one at a time to avoid evicting each other's cached data.
LARGE_FIT_ROWS_PER_CORE = 500_000
_large_fit_lock = Lock()

Ensemble = RandomForestClassificationModel | GBTClassificationModel


class OneClassError(ValueError):
    """Raised when the training data does not contain both fraudulent and legitimate transactions."""

    def __init__(self, frauds: int, honest: int):
        super().__init__(
            f"Training needs both classes, but the rows hold {frauds} frauds and {honest} honest ones"
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted ensemble and its ordered feature columns."""

    model: Ensemble
    features: list[str]

    @classmethod
    def of(cls, model: Ensemble, features: Sequence[str]) -> "Classifier":
        # Copying drops the training summary, which references the session and can't always be serialized to executors.
        model_copy = (
            model.copy().setFeaturesCol("_vector").setProbabilityCol("_probability")
        )
        return cls(
            model_copy.setRawPredictionCol("").setPredictionCol(""), list(features)
        )

    def as_pipeline(self) -> PipelineModel:
        """Return a standard Spark ML pipeline that uses the CSV column names and skips rows with a null or NaN feature."""
        input_cols = [field_name(name) for name in self.features]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="skip"
        )
        model = (
            self.model.copy()
            .setFeaturesCol("features")
            .setProbabilityCol("probability")
        )
        return PipelineModel(
            [
                assembler,
                model.setRawPredictionCol("rawPrediction").setPredictionCol(
                    "prediction"
                ),
            ]
        )

    def score(
        self, txns: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Return the scorable rows with their fraud probability."""
        return self._with_probability(
            txns.where(is_scorable(self.features)),
            feature_vector(self.features),
            output_col,
        )

    def score_or_null(
        self, txns: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Like ``score``, but keep unscorable rows with a null probability."""
        scorable = is_scorable(self.features)
        placeholder = array_to_vector(F.array_repeat(F.lit(0.0), len(self.features)))
        vector = F.when(scorable, feature_vector(self.features)).otherwise(placeholder)
        return self._with_probability(txns, vector, output_col).withColumn(
            output_col, F.when(scorable, F.col(output_col))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of the impurity reduction during training."""
        return dict(
            zip(self.features, self.model.featureImportances.toArray().tolist())
        )

    def _with_probability(
        self, txns: DataFrame, vector: Column, output_col: str
    ) -> DataFrame:
        scored = self.model.transform(txns.withColumn("_vector", vector))
        return scored.select(
            *txns.columns, class_probability("_probability").alias(output_col)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors of both classes, reusable across fits."""

    examples: DataFrame
    features: list[str]
    frauds: int
    honest: int

    @classmethod
    def of(
        cls,
        txns: DataFrame,
        features: Sequence[str] = FEATURES,
        counts: Sequence[int] = (),
    ) -> "TrainingSet":
        """Build a training set from all labelled, scorable rows. Raises ``OneClassError`` if a class is missing.

        Spark ML samples by partition and row position. Both are derived from a hash of the row here, so the model is
        reproducible across file layouts and clusters. Passing known (fraud, legitimate) ``counts`` saves a scan.
        """
        train_df = filter_trainable_rows(txns, features)
        fraud_count, legit_count = counts or train_df.agg(*count_labels()).first()
        if not fraud_count or not legit_count:
            raise OneClassError(fraud_count, legit_count)
        # Declare the number of classes in the metadata so Spark ML does not scan the data to infer it.
        label = F.col("clazz").alias(
            "clazz", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        values = F.array(*(F.expr(f"double(`{name}`)") for name in features))
        labelled = train_df.select(values.alias("values"), label).withColumn(
            "values", _clip_to_finite(F.col("values"))
        )
        hashed = labelled.withColumn("hash", F.xxhash64("*"))
        partitioned = hashed.repartition(
            choose_task_count(fraud_count + legit_count), "hash"
        ).sortWithinPartitions("hash")
        return cls(
            partitioned.select(array_to_vector("values").alias("_vector"), "clazz"),
            list(features),
            fraud_count,
            legit_count,
        )

    def balanced_weight(self) -> Column:
        """Return sample weights that give both classes equal total weight and sum to the row count."""
        row_count = self.frauds + self.honest
        return F.when(is_fraud(), row_count / (2 * self.frauds)).otherwise(
            row_count / (2 * self.honest)
        )

    def fit_forest(
        self, max_depth: int = MAX_DEPTH, seed: int = SEED, balanced: bool = False
    ) -> Classifier:
        forest = RandomForestClassifier(
            numTrees=TREE_COUNT,
            maxDepth=max_depth,
            maxBins=BIN_COUNT,
            impurity="gini",
            seed=seed,
        )
        if balanced:
            return self._fit(
                forest.setWeightCol("weight"),
                self.examples.withColumn("weight", self.balanced_weight()),
            )
        return self._fit(forest, self.examples)

    def fit_boosted(self, max_depth: int = MAX_DEPTH, seed: int = SEED) -> Classifier:
        """Fit gradient-boosted trees. Fraud is rare, so subsample rows and features and enforce a minimum leaf size."""
        gbt = GBTClassifier(
            maxIter=TREE_COUNT, maxDepth=max_depth, maxBins=BIN_COUNT, seed=seed
        )
        gbt.setParams(
            subsamplingRate=0.8, featureSubsetStrategy="onethird", minInstancesPerNode=5
        )
        return self._fit(gbt, self.examples)

    def _fit(
        self, estimator: RandomForestClassifier | GBTClassifier, examples: DataFrame
    ) -> Classifier:
        """Fit the estimator on persisted input, so that Spark ML's multiple passes don't repeat the scan and shuffle.

        Persisting to disk only leaves memory free for the binned copy that is read at every tree level.
        """
        num_cores = examples.sparkSession.sparkContext.defaultParallelism
        is_large = self.frauds + self.honest > LARGE_FIT_ROWS_PER_CORE * num_cores
        with _large_fit_lock if is_large else nullcontext(), cached(
            examples, StorageLevel.DISK_ONLY
        ):
            model = (
                estimator.setFeaturesCol("_vector").setLabelCol("clazz").fit(examples)
            )
        return Classifier.of(model, self.features)


def choose_task_count(row_count: int) -> int:
    """Derive the task count from the row count alone. It grows quickly at first so small tables use several cores."""
    return math.ceil(
        max(math.sqrt(row_count / _ROWS_PER_TASK_STEP), row_count / _MAX_ROWS_PER_TASK)
    )


def fit_in_parallel(
    spark: SparkSession, fit_fn: Callable, inputs: Iterable, max_workers: int = 4
) -> list:
    """Run independent fits concurrently. Each is a chain of short stages that would leave most of the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in inputs
        ]
        return [future.result() for future in futures]


def _clip_to_finite(values: Column) -> Column:
    """Clip an array's values to a finite range. Only the rare arrays with out-of-range values are rebuilt."""
    low = F.lit(-_INFINITY_REPLACEMENT)
    high = F.lit(_INFINITY_REPLACEMENT)
    clipped = F.transform(values, lambda value: F.greatest(F.least(value, high), low))
    return F.when(
        (F.array_min(values) >= low) & (F.array_max(values) <= high), values
    ).otherwise(clipped)
