"""Batch scoring and retraining jobs for the typed transaction history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from cardsieve.models.forest import Forest
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.store import load_forest, save_classifier
from cardsieve.models.training import TrainingSet
from cardsieve.operators.features import (
    resolve_feature_columns,
    observe_skipped_rows,
    with_feature_array,
)
from cardsieve.operators.scoring import Model, score
from cardsieve.schema import NODE_SCHEMA, TABLE_FEATURE_PREFIX
from cardsieve.sources.published import PublishedFolder, publish_table

log = logging.getLogger(__name__)


def assemble_features(
    txns_df: DataFrame,
    output: str,
    prefix: str = TABLE_FEATURE_PREFIX,
    col_names: Sequence[str] | None = None,
) -> DataFrame:
    """Assemble the features selected by prefix or name into an array, then publish and return the scorable rows."""
    feature_cols = resolve_feature_columns(txns_df, prefix, col_names)
    observation = Observation()
    assembled_df = publish_table(
        with_feature_array(
            observe_skipped_rows(txns_df, observation, feature_cols), feature_cols
        ).drop(*feature_cols),
        output,
    )
    log.info(
        "Read %(rows)d transactions; %(skipped)d have a null or NaN feature",
        observation.get,
    )
    return assembled_df


def score_table(txns_df: DataFrame, model: Model, output: str) -> DataFrame:
    """Publish the scorable rows with predictions instead of feature columns and return the published table."""
    observation = Observation()
    scored_df = publish_table(
        score(observe_skipped_rows(txns_df, observation, model.features), model).drop(
            *model.features
        ),
        output,
    )
    log.info(
        "Read %(rows)d transactions; %(skipped)d could not be scored", observation.get
    )
    return scored_df


def retrain_forest(txns_df: DataFrame, model_id: int, model_dir: str) -> DataFrame:
    """Fit the forest on all labelled rows, save it if the reloaded model scores alike, and give its node table."""
    spark = txns_df.sparkSession
    training_set = TrainingSet.of(txns_df)
    save_classifier(
        spark,
        training_set.fit_forest(),
        model_dir,
        model_id,
        check_on=txns_df,
        frauds=training_set.frauds,
        honest=training_set.honest,
    )
    return PublishedFolder(spark, model_dir).read("nodes", NODE_SCHEMA)


def release_forest(
    txns_df: DataFrame, registry: ModelRegistry, model_dir: str
) -> Forest:
    """Retrain the forest and register it as the next model version for the scoring jobs to use."""
    retrain_forest(txns_df, registry.next_model_id(), model_dir)
    forest = load_forest(txns_df.sparkSession, model_dir)
    registry.register(forest)
    return forest
