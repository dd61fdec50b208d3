"""Ridge (L2-regularised) logistic regression, used as a baseline for the random forest.

Each iteration is a full pass over the data, so the iteration count determines the cost. With only 29 terms the full
Hessian is cheap to aggregate, and Newton's method converges to machine precision in about ten passes, a
fraction of what Spark ML's L-BFGS needs for lower precision.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.functions.verdicts import is_labelled
from cardsieve.models.training import OneClassError
from cardsieve.operators.matrices import Blocks
from cardsieve.schema import FEATURES
from cardsieve.sources.tables import create_small_dataframe

# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12


class NotConvergedError(RuntimeError):
    """Raised when the fit does not converge within the maximum number of passes."""


class _LossDerivatives(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_logistic(
    txns: DataFrame,
    features: Sequence[str] = FEATURES,
    penalty: float = 0.005,
    max_passes: int = 100,
) -> DataFrame:
    """Minimise the mean log loss plus ``penalty`` times the squared coefficients; the intercept is not penalised.

    Trains on labelled rows with finite features, without scaling. Returns (term, coefficient, odds_ratio, txns).
    """
    train_df = txns.where(is_labelled() & is_finite(*features)).withColumn(
        "intercept", F.lit(1.0)
    )
    terms = ["intercept", *features]
    with Blocks.of(train_df, [*terms, "clazz"]).kept() as blocks:
        num_legit, num_fraud = map(
            int, blocks.sum(lambda block: np.bincount(block[:, -1] == 1, minlength=2))
        )
        if not num_fraud or not num_legit:
            raise OneClassError(num_fraud, num_legit)
        ridge = np.array([0.0] + [penalty] * len(features))
        initial_weights = np.array(
            [math.log(num_fraud / num_legit)] + [0.0] * len(features)
        )
        weights = _minimise(
            partial(_compute_loss_derivatives, blocks, num_fraud + num_legit, ridge),
            initial_weights,
            max_passes,
        )
    model = create_small_dataframe(
        txns.sparkSession,
        zip(terms, weights.tolist()),
        "term string, coefficient double",
    )
    return model.withColumns(
        {
            "odds_ratio": F.exp("coefficient"),
            "txns": F.lit(num_fraud + num_legit).cast("bigint"),
        }
    )


def _minimise(
    objective: Callable[[np.ndarray], _LossDerivatives],
    weights: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Minimise the objective with Newton's method, halving any step that does not reduce the loss."""
    step, loss = np.zeros_like(weights), math.inf
    for _ in range(max_passes):
        result = objective(weights + step)
        if not result.loss <= loss + _LOSS_TOLERANCE:
            step = step / 2
            continue
        weights, loss = weights + step, result.loss
        step = -np.linalg.solve(result.hessian, result.gradient)
        # Check the intercept step at the weighted feature mean. At the origin, large features amplify rounding error.
        centred_step = np.append(
            result.hessian[0] @ step / result.hessian[0, 0], step[1:]
        )
        if (
            np.abs(centred_step).max() < _STEP_TOLERANCE
            and abs(step @ result.gradient) < _LOSS_TOLERANCE
        ):
            return weights + step
    raise NotConvergedError(
        f"The logistic regression did not converge in {max_passes} passes"
    )


def _compute_loss_derivatives(
    blocks: Blocks, count: int, ridge: np.ndarray, weights: np.ndarray
) -> _LossDerivatives:
    def aggregate_block(block: np.ndarray) -> np.ndarray:
        design, labels = block[:, :-1], block[:, -1]
        log_odds = design @ weights
        softplus = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - softplus)
        hessian = (design.T * (probs * np.exp(-softplus))) @ design
        return np.concatenate(
            [
                [(softplus - labels * log_odds).sum()],
                (probs - labels) @ design,
                hessian.ravel(),
            ]
        )

    loss, gradient, hessian = np.split(
        blocks.sum(aggregate_block) / count, [1, 1 + len(weights)]
    )
    return _LossDerivatives(
        loss[0] + ridge @ weights**2,
        gradient + 2 * ridge * weights,
        hessian.reshape(len(weights), -1) + np.diag(2 * ridge),
    )
