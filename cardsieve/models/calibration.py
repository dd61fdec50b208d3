"""Monotonic calibration of random forest scores into fraud probabilities.

Averaging over trees pulls scores towards the middle, so a dashboard score of 0.80 does not imply an 80% fraud rate.
Isotonic regression maps each score to its observed fraud rate.
"""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import is_labelled
from cardsieve.sources.published import PublishedFolder


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Learn from labelled rows that the forest was not trained on.

    Rows are added up by their exact score. Spark ML pools ranges of scores in parallel, and then only their pools.
    """
    fraud_rates = (
        scored.where(is_labelled())
        .groupBy(F.col("fraud_probability").alias("score"))
        .agg(F.avg("clazz").alias("rate"), F.count("*").alias("txns"))
    )
    model = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="txns"
    ).fit(fraud_rates)
    if not len(model.boundaries):
        raise ValueError("Calibration needs labelled rows")
    return model.setFeaturesCol("fraud_probability").setPredictionCol(
        "calibrated_probability"
    )


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated_probability`` to a scored batch or streaming DataFrame."""
    return calibration.transform(scored)


def save_calibration(
    spark: SparkSession, calibration: IsotonicRegressionModel, folder: str
) -> None:
    with PublishedFolder(spark, folder).commit() as path:
        calibration.save(f"{path}/spark_ml")


def load_calibration(spark: SparkSession, folder: str) -> IsotonicRegressionModel:
    return IsotonicRegressionModel.load(
        f"{PublishedFolder(spark, folder).latest().path}/spark_ml"
    )
