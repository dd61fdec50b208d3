"""Alert investigation: key collisions, fraud coverage, reconciliation and surrounding traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.functions.verdicts import has_alert_key, is_alert, is_flagged, is_fraud
from cardsieve.operators.features import is_scorable
from cardsieve.operators.keys import get_max_row_per_key, salted_left_join
from cardsieve.operators.ordering import with_running_totals
from cardsieve.schema import (
    ALERT_KEY,
    ALERT_VALUES,
    ARRIVAL_ORDER,
    FEATURES,
    MESSAGE_POSITION,
)


def find_key_collisions(scored: DataFrame) -> DataFrame:
    """Return the keys shared by two or more alerts, with the number of distinct transactions for each."""
    # Identical features get identical scores, so grouping by probability adds no groups.
    distinct_txns_df = (
        scored.where(is_alert() & has_alert_key())
        .groupBy(*ALERT_KEY, *FEATURES, "fraud_probability")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(is_fraud()).alias("frauds"),
            F.count_if(is_flagged()).alias("predicted"),
        )
    )
    key_stats_df = distinct_txns_df.groupBy(*ALERT_KEY).agg(
        *(F.sum(name).alias(name) for name in ("alerts", "frauds", "predicted")),
        F.count("*").alias("distinct_txns"),
        F.min("fraud_probability").alias("min_probability"),
        F.max("fraud_probability").alias("max_probability"),
    )
    return key_stats_df.where(F.col("alerts") >= 2)


def compute_fraud_coverage(txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Report whether each known fraud appears on the dashboard, with the reason if it does not."""
    frauds_df = txns.where(is_fraud()).select(
        "txn_id", *ALERT_KEY, is_scorable().alias("scorable")
    )
    joined_df = salted_left_join(
        frauds_df, alerts.drop("clazz"), ALERT_KEY, identity=["txn_id"]
    )
    status = (
        F.when(~has_alert_key(), "no_key")
        .when(is_flagged(), "reported")
        .when(~is_flagged(), "hidden")
        .when(~F.col("scorable"), "unscorable")
        .otherwise("lost")
    )
    return joined_df.select(
        "txn_id", *ALERT_KEY, status.alias("status"), "fraud_probability"
    )


def reconcile_alerts(scored_messages: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Compare the latest alert-raising message for each key with the stored alert.

    ``status`` is ``missing`` if the key is not stored, ``agrees`` if the prediction and label match, and ``differs``
    otherwise. Probabilities are included but not compared, since they change with every model.
    """
    expected_df = get_max_row_per_key(
        scored_messages.where(is_alert() & has_alert_key()),
        ALERT_KEY,
        [*ARRIVAL_ORDER, *ALERT_VALUES],
    )
    actual_df = stored_alerts.select(
        *ALERT_KEY, F.struct(*ALERT_VALUES).alias("stored")
    )
    is_match = F.expr("stored.prediction = prediction AND stored.clazz <=> clazz")
    return expected_df.join(actual_df, ALERT_KEY, "left").select(
        *ALERT_KEY,
        *MESSAGE_POSITION,
        *ALERT_VALUES,
        F.col("stored.fraud_probability").alias("stored_probability"),
        F.when(F.col("stored").isNull(), "missing")
        .when(is_match, "agrees")
        .otherwise("differs")
        .alias("status"),
    )


def compute_traffic_context(
    feed: DataFrame, txns: DataFrame, radius_seconds: float = 60.0
) -> DataFrame:
    """For each alert, count the transactions that share its key and those within ``radius_seconds`` of it.

    A range join would pair each alert with every nearby transaction, which is quadratic during traffic spikes.
    Instead, each count is the difference between the running totals at the end and start of the alert's window.
    """
    valid_time_df = txns.where(is_finite("txn_time"))
    key_counts_df = valid_time_df.groupBy(*ALERT_KEY).agg(
        F.count("*").alias("same_key_txns")
    )
    nearby_counts_df = _aggregate_nearby_traffic(
        feed.select("txn_time").distinct(), valid_time_df, radius_seconds
    )
    count_cols = ["same_key_txns", "nearby_txns", "nearby_frauds"]
    return (
        salted_left_join(feed, nearby_counts_df, ["txn_time"], identity=["amount"])
        .join(key_counts_df, ALERT_KEY, "left")
        .select(*ALERT_KEY, "fraud_probability", *count_cols)
        .fillna(0, count_cols)
    )


def _aggregate_nearby_traffic(
    alert_times_df: DataFrame, txns: DataFrame, radius_seconds: float
) -> DataFrame:
    """Count the transactions and frauds within ``radius_seconds`` of each alert time.

    Both bounds are inclusive: on equal timestamps, ``side`` sorts the window start before the transactions and the
    window end after them.
    """
    traffic_df = txns.groupBy(
        F.col("txn_time").alias("instant"), F.lit(0).cast("bigint").alias("side")
    ).agg(F.count("*").alias("txns"), F.count_if(is_fraud()).alias("frauds"))
    boundaries_df = alert_times_df.withColumn(
        "side", F.explode(F.lit([-1, 1]))
    ).withColumns(
        {
            "instant": F.col("txn_time") + F.col("side") * radius_seconds,
            "txns": F.lit(0),
            "frauds": F.lit(0),
        }
    )
    running_totals_df = with_running_totals(
        traffic_df.unionByName(boundaries_df, allowMissingColumns=True),
        ["txns", "frauds"],
        order=["instant", "side"],
    )
    return (
        running_totals_df.where(F.col("side") != 0)
        .groupBy("txn_time")
        .agg(
            *(
                F.sum(F.col("side") * F.col(f"{name}_so_far")).alias(f"nearby_{name}")
                for name in ("txns", "frauds")
            )
        )
    )
