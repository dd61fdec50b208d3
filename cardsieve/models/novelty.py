"""Novelty detection by Mahalanobis distance from historical legitimate transactions. Needs no fraud examples."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.values import double_literal_sql, is_finite
from cardsieve.functions.verdicts import is_legitimate
from cardsieve.operators.matrices import Moments, compute_moments
from cardsieve.operators.projection import with_columns_evaluated_once
from cardsieve.schema import FEATURES
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.tables import create_small_dataframe

# A correlation matrix with an eigenvalue below this is treated as singular: inverting it amplifies rounding error.
_SINGULARITY_TOLERANCE = 1e-12

_SCHEMA = "feature_index int, txns bigint, mean double, covariance array<double>"


def honest_profile(txns: DataFrame) -> Moments:
    """Compute the mean and covariance of the legitimate transactions whose features are all finite."""
    return compute_moments(txns.where(is_legitimate() & is_finite(*FEATURES)), FEATURES)


def save_profile(spark: SparkSession, profile: Moments, folder: str) -> None:
    rows = [
        (i, profile.count, profile.mean[i], profile.covariance[i].tolist())
        for i in range(len(FEATURES))
    ]
    PublishedFolder(spark, folder).replace(
        profile=create_small_dataframe(spark, rows, _SCHEMA)
    )


def load_profile(spark: SparkSession, folder: str) -> Moments:
    rows = sorted(PublishedFolder(spark, folder).read("profile", _SCHEMA).collect())
    return Moments(
        rows[0].txns,
        np.array([row.mean for row in rows]),
        np.array([row.covariance for row in rows]),
    )


def with_novelty(txns: DataFrame, profile: Moments) -> DataFrame:
    """Keep rows with finite features and add ``novelty``, null if the covariance is singular. Supports streaming."""
    valid_df = txns.where(is_finite(*FEATURES))
    whitening = _compute_whitening_matrix(profile)
    if whitening is None:
        return valid_df.withColumn("novelty", F.lit(None).cast("double"))
    centred = [
        f"({name} - {double_literal_sql(mean)})"
        for name, mean in zip(FEATURES, profile.mean)
    ]
    whitened = (
        " + ".join(
            f"{double_literal_sql(weight)} * {expr}"
            for weight, expr in zip(weights[: i + 1], centred)
        )
        for i, weights in enumerate(whitening)
    )
    return with_columns_evaluated_once(
        valid_df,
        novelty=F.expr(f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened)})"),
    )


def _compute_whitening_matrix(profile: Moments) -> np.ndarray | None:
    """Return the lower-triangular whitening matrix, or None if the covariance is singular or not finite.

    After whitening, the Mahalanobis distance is a Euclidean norm, so it is never negative.
    """
    variances = np.diag(profile.covariance)
    if (
        profile.count <= len(variances)
        or not np.isfinite(profile.covariance).all()
        or variances.min() <= 0
    ):
        return None
    stddevs = np.sqrt(variances)
    correlation = profile.covariance / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs
