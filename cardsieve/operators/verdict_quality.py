"""Classification and cost metrics for model predictions. Each report aggregates the scored rows once into a few groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.values import period_no, sum_where
from cardsieve.functions.verdicts import (
    OUTCOMES,
    PROBABILITY_BINS,
    count_labels,
    count_outcomes,
    is_fraud,
    is_legitimate,
    is_outcome,
    label_group,
    precision_and_recall,
    probability_bin,
)
from cardsieve.models.forest import Forest
from cardsieve.operators.scoring import score_with_models
from cardsieve.schema import DAY, FRAUD_THRESHOLD, HOUR


def compute_daily_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per day."""
    daily_counts = scored.groupBy(period_no(DAY).alias("day_no")).agg(
        *count_outcomes(*OUTCOMES)
    )
    f1 = F.expr("try_divide(2 * caught, 2 * caught + false_alarms + missed)")
    return daily_counts.withColumns({**precision_and_recall(), "f1": f1})


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix and error costs of flagging strictly above each whole percentage from 0 to 100.

    Each row is counted once, under the lowest threshold that does not flag it, so the final windows sum only 101 rows.
    """
    probability = F.col("fraud_probability")
    # The floating-point product may round up or down, so compare against the threshold itself to pick the bucket.
    rounded_pct = F.rint(probability * 100)
    threshold_bucket = (
        F.when(probability > rounded_pct / 100, rounded_pct + 1)
        .otherwise(rounded_pct)
        .cast("int")
    )
    bucket_totals = scored.groupBy(threshold_bucket.alias("threshold_pct")).agg(
        *count_labels(),
        sum_where(is_fraud(), "amount").alias("fraud_amount"),
        sum_where(is_legitimate(), "amount").alias("honest_amount"),
    )
    thresholds = scored.sparkSession.range(0, 101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    unflagged_window = Window.orderBy("threshold_pct").rowsBetween(
        Window.unboundedPreceding, 0
    )
    flagged_window = Window.orderBy("threshold_pct").rowsBetween(
        1, Window.unboundedFollowing
    )
    sweep = thresholds.join(bucket_totals, "threshold_pct", "left").select(
        "threshold_pct",
        F.sum("frauds").over(flagged_window).alias("caught"),
        F.sum("honest").over(flagged_window).alias("false_alarms"),
        F.sum("frauds").over(unflagged_window).alias("missed"),
        F.sum("honest").over(unflagged_window).alias("cleared"),
        F.sum("fraud_amount").over(unflagged_window).alias("missed_amount"),
        F.sum("honest_amount").over(flagged_window).alias("false_alarm_amount"),
    )
    return sweep.fillna(0)


def calibration(scored: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with the observed fraud rate in ten equal-width probability bins."""
    error = F.col("fraud_probability") - F.col("clazz")
    bin_metrics = scored.groupBy(probability_bin().alias("bin_no")).agg(
        F.count("*").alias("txns"),
        F.count_if(is_fraud()).alias("frauds"),
        F.avg("fraud_probability").alias("avg_probability"),
        F.avg("clazz").alias("fraud_rate"),
        F.avg(error * error).alias("brier"),
    )
    bins = scored.sparkSession.range(0, PROBABILITY_BINS, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    return bins.join(bin_metrics, "bin_no", "left").fillna(0, ["txns", "frauds"])


def build_loss_cube(scored: DataFrame) -> DataFrame:
    """Aggregate total and missed fraud by hour of day and amount band, with subtotals under hour -1 and band ``all``."""
    amount = F.col("amount")
    band = (
        F.when(amount < 10, "under_10")
        .when(amount < 100, "under_100")
        .when(amount < 1000, "under_1000")
    )
    # The cube expands its input fourfold, so pre-aggregate the rows into at most 96 groups.
    aggregated = scored.groupBy(
        F.pmod(period_no(HOUR), F.lit(24)).cast("int").alias("hour_of_day"),
        band.otherwise("from_1000").alias("amount_band"),
    ).agg(
        F.count("*").alias("txns"),
        F.count_if(is_fraud()).alias("frauds"),
        *count_outcomes("missed"),
        sum_where(is_fraud(), "amount").alias("fraud_amount"),
        sum_where(is_outcome("missed"), "amount").alias("missed_amount"),
    )
    dimensions = aggregated.columns[:2]
    measures = [F.sum(name).alias(name) for name in aggregated.columns[2:]]
    # Spark's cube omits the grand total row for empty input, so add a row of zeros.
    zero_row = scored.sparkSession.range(1, numPartitions=1).select(
        *map(F.lit, [None, None, *[0] * len(measures)])
    )
    cube = (
        aggregated.cube(*dimensions)
        .agg(*measures)
        .union(zero_row)
        .groupBy(*dimensions)
        .agg(*measures)
    )
    return cube.fillna({"hour_of_day": -1, "amount_band": "all"})


def compare_models(txns: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Count the predictions that agree and disagree with the latest model, per older model and label group."""
    current_id = max((forest.model_id for forest in forests), default=0)
    old_probability = F.col("fraud_probability")
    current_probability = F.col("probabilities")[F.lit(current_id).cast("bigint")]
    flagged_by_old = old_probability > FRAUD_THRESHOLD
    flagged_by_current = current_probability > FRAUD_THRESHOLD
    return (
        score_with_models(txns, forests)
        .where(F.col("model_id") != current_id)
        .groupBy(
            F.col("model_id").alias("old_model_id"), label_group().alias("label_group")
        )
        .agg(
            F.count_if(flagged_by_current & flagged_by_old).alias("both_flag"),
            F.count_if(flagged_by_current & ~flagged_by_old).alias("only_current"),
            F.count_if(~flagged_by_current & flagged_by_old).alias("only_old"),
            F.count_if(~flagged_by_current & ~flagged_by_old).alias("neither"),
            F.avg(F.abs(current_probability - old_probability)).alias("avg_abs_change"),
        )
    )
