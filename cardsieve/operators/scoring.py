"""Transaction scoring with saved models. All operations are row-wise, so batch and streaming jobs share this code."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import prediction
from cardsieve.models import voting
from cardsieve.models.forest import Forest
from cardsieve.models.training import Classifier
from cardsieve.operators.features import is_scorable
from cardsieve.operators.projection import with_columns_evaluated_once

# A forest represented as nodes, or an ensemble that only Spark ML can evaluate, such as boosted trees.
Model = Forest | Classifier


def score(txns: DataFrame, model: Model) -> DataFrame:
    """Return the scorable rows with ``fraud_probability`` and ``prediction``, plus ``fraud_votes`` for a ``Forest``."""
    if isinstance(model, Classifier):
        return _with_prediction(model.score(txns))
    return _with_votes(
        txns.where(is_scorable(model.features)),
        voting.sum_tree_votes(model),
        len(model.trees),
    )


def score_or_null(txns: DataFrame, model: Model) -> DataFrame:
    """Score transactions like ``score``, but keep unscorable rows with null outputs."""
    if isinstance(model, Classifier):
        return _with_prediction(model.score_or_null(txns))
    return _with_votes(
        txns,
        F.when(is_scorable(model.features), voting.sum_tree_votes(model)),
        len(model.trees),
    )


def with_probabilities(txns: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Return the scorable rows with a ``probabilities`` map from model ID to score, computed in a single pass."""
    entries = (
        (F.lit(model_id), probability)
        for model_id, probability in voting.probabilities(forests).items()
    )
    probability_map = F.create_map(*chain.from_iterable(entries)).cast(
        "map<bigint, double>"
    )
    return with_columns_evaluated_once(
        txns.where(is_scorable()), probabilities=probability_map
    )


def score_with_models(txns: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Return one row per scorable transaction and model, with ``model_id`` and ``fraud_probability``."""
    model_scores = F.explode("probabilities").alias("model_id", "fraud_probability")
    return with_probabilities(txns, forests).select("*", model_scores)


def with_leaves(txns: DataFrame, forest: Forest) -> DataFrame:
    """Add ``leaves`` to scorable rows: the leaf reached in each tree, as an index into ``forest.paths``."""
    return with_columns_evaluated_once(txns, leaves=voting.predict_leaf_indices(forest))


def _with_votes(txns: DataFrame, votes: Column, num_trees: int) -> DataFrame:
    votes_df = with_columns_evaluated_once(txns, fraud_votes=votes)
    return _with_prediction(
        votes_df.withColumn("fraud_probability", F.col("fraud_votes") / num_trees)
    )


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", prediction())
