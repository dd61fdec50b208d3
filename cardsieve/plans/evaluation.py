"""Queries that score historical transactions with the saved forests, and evaluate and explain those models."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite, period_no
from cardsieve.functions.verdicts import class_probability, has_alert_key, is_labelled
from cardsieve.jobs.history import score_table
from cardsieve.models import explain
from cardsieve.models.gaps import (
    MISSING_VALUE_SCORE_COLUMNS,
    score_with_missing_features,
)
from cardsieve.models.portable import export_forests
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.store import save_nodes
from cardsieve.operators import ranking_quality, verdict_quality
from cardsieve.operators.scoring import score_with_models
from cardsieve.plans import inputs
from cardsieve.schema import ALERT_KEY, DAY, MESSAGE_POSITION, WIRE_FIELDS
from cardsieve.sources.scratch import checkpoint_rows, result_folder
from cardsieve.sources.tables import create_small_dataframe


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all scorable historical transactions with the current model and return the published table."""
    txns = inputs.history(spark, data_dir)
    forest = inputs.current_model(spark, data_dir)
    return score_table(txns, forest, result_folder(spark, "scored"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact ROC AUC."""
    return _evaluate_models(spark, data_dir, ranking_quality.ranking_metrics).select(
        "model_id", "frauds", "honest", "auc"
    )


def roc_auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's ROC AUC with a 95% confidence interval, to distinguish improvements from noise."""
    return _evaluate_models(spark, data_dir, ranking_quality.auc_confidence)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's average precision, which is more informative than ROC AUC when fraud is rare."""
    metrics = _evaluate_models(spark, data_dir, ranking_quality.ranking_metrics)
    return metrics.selectExpr(
        "model_id", "frauds + honest AS scored", "frauds", "average_precision"
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the current model's daily ROC AUC in a single inexpensive pass."""
    scored = inputs.score_labelled_history(spark, data_dir, is_finite("txn_time"))
    return ranking_quality.compute_binned_auc(
        scored.withColumn("day_no", period_no(DAY)), "day_no"
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on the current model's ROC and precision-recall curves."""
    return ranking_quality.compute_roc_pr_points(
        inputs.score_labelled_history(spark, data_dir)
    )


def review_budget_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud captured by reviewing only the highest-scoring 0.1% to 10% of transactions."""
    return ranking_quality.compute_budget_capture(
        inputs.score_labelled_history(spark, data_dir)
    )


def confusion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix, precision and recall per day."""
    return verdict_quality.compute_daily_confusion_matrix(
        inputs.score_labelled_history(spark, data_dir, is_finite("txn_time"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and error costs for each alert threshold from 0% to 100%."""
    return verdict_quality.sweep_thresholds(
        inputs.score_labelled_history(spark, data_dir)
    )


def cheapest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold with the highest net saving for each of several manual review costs."""
    return ranking_quality.find_cost_optimal_thresholds(
        inputs.score_labelled_history(spark, data_dir)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's predicted probabilities with observed fraud rates."""
    return verdict_quality.calibration(inputs.score_labelled_history(spark, data_dir))


def fraud_loss_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and missed fraud losses by hour of day and amount band, neither of which is a model feature."""
    return verdict_quality.build_loss_cube(
        inputs.score_labelled_history(spark, data_dir, has_alert_key())
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's predictions with each older model's on the same transactions."""
    return verdict_quality.compare_models(
        inputs.history(spark, data_dir), ModelRegistry(spark, data_dir).forests()
    )


def alert_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increased each flagged transaction's fraud probability."""
    return explain.compute_reason_codes(
        inputs.history(spark, data_dir), inputs.current_model(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the current model's error when each feature is permuted."""
    return explain.compute_permutation_importance(
        inputs.history(spark, data_dir), inputs.current_model(spark, data_dir)
    )


def feature_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the current model's fraud probability on each feature, by value range."""
    return explain.compute_partial_dependence(
        inputs.history(spark, data_dir), inputs.current_model(spark, data_dir)
    )


def score_incomplete_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an expected score and its bounds for messages that the scorer skips because of missing features."""
    scored = score_with_missing_features(
        inputs.read_decoded_messages(spark, data_dir),
        inputs.current_model(spark, data_dir),
    )
    return scored.select(
        *MESSAGE_POSITION,
        *ALERT_KEY,
        "clazz",
        "missing_features",
        *MISSING_VALUE_SCORE_COLUMNS
    )


def forest_portable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved forest as a standard Spark ML model, then reload it and score the transaction history."""
    paths = export_forests(
        spark,
        ModelRegistry(spark, data_dir).forests(),
        result_folder(spark, "portable"),
    )
    txns = inputs.history(spark, data_dir).toDF("txn_id", *WIRE_FIELDS)
    scored = create_small_dataframe(
        spark,
        [],
        "model_id bigint, txn_id bigint, fraud_probability double, prediction double",
    )
    for model_id, path in paths.items():
        predictions = PipelineModel.load(path).transform(txns)
        scored = scored.union(
            predictions.select(
                F.lit(model_id), "txn_id", class_probability(), "prediction"
            )
        )
    return scored


def forest_node_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the current forest's node counts and fraud rates on historical data, and save it as the next model."""
    forest = inputs.current_model(spark, data_dir)
    nodes = checkpoint_rows(
        explain.recount_nodes(inputs.history(spark, data_dir), forest)
    )
    save_nodes(
        explain.refresh_node_table(nodes, forest.model_id + 1),
        result_folder(spark, "model"),
    )
    return nodes.select(
        "tree_no",
        "node_no",
        "txns",
        "frauds",
        F.col("fraud_share").alias("old_share"),
        "new_share",
    )


def _evaluate_models(
    spark: SparkSession,
    data_dir: str,
    measure: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    forests = ModelRegistry(spark, data_dir).forests()
    scored = score_with_models(
        inputs.history(spark, data_dir).where(is_labelled()), forests
    )
    metrics = measure(scored, ["model_id"])
    models = create_small_dataframe(
        spark, [(forest.model_id,) for forest in forests], "model_id bigint"
    )
    return models.join(metrics, "model_id", "left").fillna(0, ["frauds", "honest"])
