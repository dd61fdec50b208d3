"""Column expressions for labels, predictions and classification metrics."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.schema import ALERT_KEY, FRAUD_THRESHOLD, HIGH_RISK_THRESHOLD

PROBABILITY_BINS = 10

# The cells of the confusion matrix, as (prediction, clazz).
OUTCOMES = {
    "caught": (1, 1),
    "false_alarms": (1, 0),
    "missed": (0, 1),
    "cleared": (0, 0),
}


def is_fraud() -> Column:
    return F.col("clazz") == 1


def is_legitimate() -> Column:
    return F.col("clazz") == 0


def is_labelled() -> Column:
    return F.col("clazz").isin(0.0, 1.0)


def is_flagged() -> Column:
    return F.col("prediction") == 1


def is_alert() -> Column:
    """Return whether the row is predicted fraud or a false negative. Unscored rows do not match."""
    return is_flagged() | is_outcome("missed")


def has_alert_key() -> Column:
    """Return whether the row has a valid key for the alert table."""
    return is_finite(*ALERT_KEY)


def is_high_risk(threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """Return whether the unrounded probability is strictly above the threshold; false for null and NaN."""
    return is_finite("fraud_probability") & (F.col("fraud_probability") > threshold)


def is_outcome(name: str) -> Column:
    prediction, label = OUTCOMES[name]
    return (F.col("prediction") == prediction) & (F.col("clazz") == label)


def count_outcomes(*names: str) -> list[Column]:
    """Return a count aggregate for each named cell of the confusion matrix."""
    return [F.count_if(is_outcome(name)).alias(name) for name in names]


def count_labels() -> list[Column]:
    """Return count aggregates for fraudulent (``frauds``) and legitimate (``honest``) rows."""
    return [
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(is_legitimate()).alias("honest"),
    ]


def precision_and_recall() -> dict[str, Column]:
    """Compute precision and recall from confusion matrix counts. Each is null when its denominator is 0."""
    return {
        "alert_precision": F.expr("try_divide(caught, caught + false_alarms)"),
        "fraud_recall": F.expr("try_divide(caught, caught + missed)"),
    }


def label_group() -> Column:
    return (
        F.when(is_fraud(), "fraud")
        .when(is_legitimate(), "honest")
        .otherwise("unlabelled")
    )


def prediction() -> Column:
    """Return 1.0 if ``fraud_probability`` exceeds the fraud threshold, 0.0 if not, or null if it is null."""
    return (F.col("fraud_probability") > FRAUD_THRESHOLD).cast("double")


def probability_bin() -> Column:
    """Assign ``fraud_probability`` to one of ten equal-width bins over [0, 1]. The last bin includes 1.0."""
    return F.least(
        F.floor(F.col("fraud_probability") * PROBABILITY_BINS),
        F.lit(PROBABILITY_BINS - 1),
    ).cast("int")


def class_probability(probability_col: str = "probability", label: int = 1) -> Column:
    """Extract one class's probability from a Spark ML vector; null if the model was not trained on that class."""
    return F.get(vector_to_array(F.col(probability_col)), label)
