"""Test logistic regression on packed features against Spark ML on the equivalent dense vectors."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from cardsieve.llm.logistic import BLOCK_SCHEMA, fit_logistic, pack_block


def test_fit_matches_spark_ml(spark):
    rng = np.random.default_rng(1)
    features = np.zeros((120, 900), bool)
    scales = rng.uniform(0.5, 2, 900) * rng.choice([-1, 1], 900)
    features[15:, [0, 1, 2, 257, 513, 514, 899]] = rng.random((105, 7)) < 0.3
    labels = (features[:, [0, 513]].any(axis=1) ^ (rng.random(120) < 0.1)).astype(float)
    blocks = [
        pack_block(labels[start : start + 10], *features[start : start + 10].nonzero())
        for start in range(0, 120, 10)
    ]
    packed_df = spark.createDataFrame(blocks, BLOCK_SCHEMA).repartition(3)
    weights, bias = fit_logistic(
        packed_df, scales, penalty=2.0, first_bias=0.0, max_steps=60
    )

    labeled_vectors = [
        (float(label), Vectors.dense(row * scales))
        for label, row in zip(labels, features)
    ]
    estimator = LogisticRegression(regParam=2.0 / 120, standardization=False, tol=1e-10)
    reference_model = estimator.fit(
        spark.createDataFrame(labeled_vectors, ["label", "features"])
    )
    assert weights == pytest.approx(
        reference_model.coefficients.toArray() * scales, abs=1e-4
    )
    assert bias == pytest.approx(reference_model.intercept, abs=1e-4)
