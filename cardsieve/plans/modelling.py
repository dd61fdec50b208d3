"""Queries that train models on labelled historical transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.history import retrain_forest
from cardsieve.models import calibration, experiments, novelty
from cardsieve.models.logistic import fit_logistic
from cardsieve.models.patterns import cluster_frauds
from cardsieve.models.rule_tree import grow_tree
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.features import is_held_out
from cardsieve.plans import inputs
from cardsieve.schema import MESSAGE_POSITION
from cardsieve.sources.published import publish_table
from cardsieve.sources.scratch import checkpoint_rows, result_folder

log = logging.getLogger(__name__)


def forest_retrain_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forest on all labelled history, save it under the next model ID and reload its node table."""
    model_id = ModelRegistry(spark, data_dir).next_model_id()
    return retrain_forest(
        inputs.history(spark, data_dir), model_id, result_folder(spark, "model")
    )


def forest_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC for three tree depths; refit and save the best model."""
    return _save_trial(spark, experiments.tune_depth(inputs.history(spark, data_dir)))


def forest_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical transactions with a forest trained with balanced class weights, and save the model."""
    return _save_trial(
        spark, experiments.balance_classes(inputs.history(spark, data_dir))
    )


def boosted_trees_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical transactions with a forest and gradient-boosted trees, and save the better model."""
    return _save_trial(
        spark, experiments.challenge_with_boosting(inputs.history(spark, data_dir))
    )


def forest_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last three of four time blocks, scoring each with a forest trained only on earlier data."""
    scored, auc_by_block = experiments.backtest(inputs.history(spark, data_dir))
    log.info("ROC area by block: %s", auc_by_block)
    return scored


def decision_tree_grow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deterministic decision tree of the forest's depth and return it as human-readable fraud rules."""
    return grow_tree(inputs.history(spark, data_dir))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the current model's scores on labelled history to observed fraud rates, and save the calibration."""
    scored = inputs.score_labelled_history(spark, data_dir).withColumn(
        "held_out", is_held_out(["txn_id"])
    )
    checkpointed = checkpoint_rows(
        scored.select("txn_id", "clazz", "held_out", "fraud_probability")
    )
    output_dir = result_folder(spark, "calibration")
    calibration.save_calibration(
        spark,
        calibration.fit_calibration(checkpointed.where("NOT held_out")),
        output_dir,
    )
    return calibration.calibrate(
        checkpointed, calibration.load_calibration(spark, output_dir)
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, and return its odds ratios."""
    model = publish_table(
        fit_logistic(inputs.history(spark, data_dir)), result_folder(spark, "logistic")
    )
    return model.select("term", "odds_ratio", "txns")


def fraud_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign known frauds to four clusters and save the centroids."""
    clusters = cluster_frauds(inputs.history(spark, data_dir))
    publish_table(clusters.centres, result_folder(spark, "patterns"))
    return clusters.members


def message_novelty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live transactions for novelty against legitimate history, and save the fitted mean and covariance."""
    profile = novelty.honest_profile(inputs.history(spark, data_dir))
    novelty.save_profile(spark, profile, result_folder(spark, "honest-profile"))
    scored = novelty.with_novelty(
        inputs.read_decoded_messages(spark, data_dir), profile
    )
    return scored.select(*MESSAGE_POSITION, "novelty", "clazz")


def _save_trial(spark: SparkSession, trial: experiments.ExperimentResult) -> DataFrame:
    trial.save(result_folder(spark, "model"))
    return trial.rows
