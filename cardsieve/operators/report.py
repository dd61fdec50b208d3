"""Dashboard views and summary aggregations over the alert table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.values import round_half_up, period_no, sum_where
from cardsieve.functions.verdicts import (
    count_outcomes,
    is_flagged,
    is_high_risk,
    is_outcome,
    label_group,
    precision_and_recall,
)
from cardsieve.operators.ordering import with_row_number
from cardsieve.schema import ALERT_KEY, DAY, HIGH_RISK_THRESHOLD, HOUR
from cardsieve.sources.scratch import checkpoint_rows

# Decimal places shown on the dashboard for alert probabilities, and for the summary means and maximum.
PROBABILITY_PLACES = 3
STATISTIC_PLACES = 2

HOURS_PER_BLOCK = 2**14


def filter_alert_feed(alerts: DataFrame, by: str = "prediction") -> DataFrame:
    """Return the alerts flagged by the model, or those labelled as fraud if ``by="clazz"``.

    ``alerts`` must already be deduplicated by key: filtering a raw write log would return superseded alerts.
    """
    return alerts.where(F.col(by) == 1)


def sort_oldest_first(feed: DataFrame, row_number_col: str | None = None) -> DataFrame:
    """Sort the feed by time, then amount, adding a 1-based row number if ``row_number_col`` is given."""
    return (
        with_row_number(feed, row_number_col, *ALERT_KEY)
        if row_number_col
        else feed.orderBy(*ALERT_KEY)
    )


def sort_newest_first(feed: DataFrame, row_number_col: str | None = None) -> DataFrame:
    """Sort the feed in the exact reverse order of ``sort_oldest_first``."""
    order = [F.desc(name) for name in ALERT_KEY]
    return (
        with_row_number(feed, row_number_col, *order)
        if row_number_col
        else feed.orderBy(*order)
    )


def build_probability_series(
    feed: DataFrame, row_number_col: str | None = None
) -> DataFrame:
    """Build the chart series with one unrounded (txn_time, fraud_probability) point per alert, oldest first."""
    return sort_oldest_first(
        feed.select(*ALERT_KEY, "fraud_probability"), row_number_col
    ).drop("amount")


def tag_high_risk(feed: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    return feed.withColumn("high_risk", is_high_risk(threshold))


def round_probability(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        "fraud_probability",
        round_half_up(F.col("fraud_probability"), PROBABILITY_PLACES),
    )


def build_risk_table(feed: DataFrame, row_number_col: str | None = None) -> DataFrame:
    """Build the risk table, newest first. High-risk alerts are tagged before probabilities are rounded for display."""
    return round_probability(
        tag_high_risk(
            sort_newest_first(
                feed.select(*ALERT_KEY, "fraud_probability"), row_number_col
            )
        )
    )


def compute_feed_statistics(feed: DataFrame) -> DataFrame:
    """Compute the five summary statistics, unrounded. For an empty feed, the count and maxima are 0 and means null."""
    return (
        feed.agg(*_partial_aggregates())
        .select(*_statistic_columns())
        .drop("high_risk_count")
    )


def round_statistics(stats_df: DataFrame) -> DataFrame:
    cols_to_round = ("avg_probability", "avg_amount", "max_amount")
    return stats_df.withColumns(
        {name: round_half_up(F.col(name), STATISTIC_PLACES) for name in cols_to_round}
    )


def compute_time_rollup(feed: DataFrame) -> DataFrame:
    """Compute hourly, daily and overall statistics in one scan of the feed by rolling up the hourly aggregates."""
    partials_df = checkpoint_rows(
        feed.groupBy(period_no(HOUR).alias("hour"), period_no(DAY).alias("day")).agg(
            *_partial_aggregates()
        )
    )
    rollup_exprs = [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("alerts", "high_risk", "probability", "money")
        ),
        *(F.max(name).alias(name) for name in ("max_amount", "latest_time")),
    ]
    hourly_df, daily_df, overall_df = (
        df.select(
            F.lit(grain).alias("grain"),
            period.cast("bigint").alias("period_no"),
            *_statistic_columns(),
        )
        for grain, period, df in [
            ("hour", F.col("hour"), partials_df),
            ("day", F.col("day"), partials_df.groupBy("day").agg(*rollup_exprs)),
            ("all", F.lit(0), partials_df.agg(*rollup_exprs)),
        ]
    )
    return hourly_df.union(daily_df).union(overall_df)


def compute_daily_outcomes(alerts: DataFrame) -> DataFrame:
    """Count stored alerts by day and outcome, with caught and missed fraud amounts, precision and recall."""
    daily_df = alerts.groupBy(period_no(DAY).alias("day_no")).agg(
        *count_outcomes("caught", "false_alarms"),
        F.count_if(is_flagged() & (label_group() == "unlabelled")).alias("unlabelled"),
        *count_outcomes("missed"),
        sum_where(is_outcome("caught"), "amount").alias("caught_amount"),
        sum_where(is_outcome("missed"), "amount").alias("missed_amount"),
    )
    return daily_df.withColumns(precision_and_recall())


def build_review_queue(feed: DataFrame, daily_limit: int = 20) -> DataFrame:
    """Return each day's top alerts by expected loss. Each task keeps only its local top rows before the shuffle."""
    loss_window = Window.partitionBy("day_no").orderBy(
        F.desc("expected_loss"), *ALERT_KEY
    )
    queue_df = (
        feed.withColumns(
            {
                "day_no": period_no(DAY),
                "expected_loss": F.col("fraud_probability") * F.col("amount"),
            }
        )
        .withColumn("queue_no", F.row_number().over(loss_window))
        .where(F.col("queue_no") <= daily_limit)
    )
    return tag_high_risk(
        queue_df.select(
            "day_no", "queue_no", *ALERT_KEY, "fraud_probability", "expected_loss"
        )
    )


def compute_amount_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentile amounts using mergeable sketches."""
    percentiles = (50, 90, 99)
    daily_df = feed.groupBy(period_no(DAY).alias("day_no")).agg(
        F.count("*").alias("alert_count"),
        F.percentile_approx(
            "amount", [percentile / 100 for percentile in percentiles], 2_000
        ).alias("quantiles"),
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return daily_df.select("day_no", "alert_count", *quantile_cols)


def downsample(feed: DataFrame, num_buckets: int = 500) -> DataFrame:
    """Keep the chart points with the minimum and maximum probability in each equal-width time bucket."""
    min_time, max_time = (
        bound or 0.0 for bound in feed.agg(F.min("txn_time"), F.max("txn_time")).first()
    )
    bucket_no = F.floor(
        num_buckets * (F.col("txn_time") - min_time) / ((max_time - min_time) or 1.0)
    )
    point = F.struct(*ALERT_KEY, "fraud_probability").alias("point")
    probability = F.col("fraud_probability")
    extremes_df = feed.groupBy(
        F.least(bucket_no, F.lit(num_buckets - 1)).cast("int").alias("bucket_no")
    ).agg(
        F.min(F.struct(probability, point)).alias("dip"),
        F.min(F.struct(-probability, point)).alias("peak"),
        F.count("*").alias("bucket_alerts"),
    )
    return extremes_df.select(
        "bucket_no",
        F.inline(F.array_distinct(F.array("dip.point", "peak.point"))),
        "bucket_alerts",
    )


def compute_hourly_trend(feed: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Compare the alert count with the trailing mean for every hour from the first alert to the last.

    A single outlier timestamp can make this range very long, so it is partitioned and aggregated in blocks of hours.
    Each block also includes the last hours of the previous block to fill its lookback window.
    """
    hourly_counts_df = checkpoint_rows(
        feed.groupBy(period_no(HOUR).alias("hour_no")).agg(
            F.count("*").alias("alert_count")
        )
    )
    first_hour, last_hour = hourly_counts_df.agg(
        F.coalesce(F.min("hour_no"), F.lit(0)), F.coalesce(F.max("hour_no"), F.lit(-1))
    ).first()
    block_hours = max(HOURS_PER_BLOCK, lookback_hours)
    primary_block, overlap_block = (
        F.floor((F.col("hour_no") - first_hour + offset) / block_hours)
        for offset in (0, lookback_hours)
    )
    calendar_df = (
        feed.sparkSession.range(first_hour, last_hour + 1)
        .toDF("hour_no")
        .join(hourly_counts_df, "hour_no", "left")
        .fillna(0)
    )

    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        calendar_df.groupBy(primary_block.alias("block"))
        .agg(F.sum("alert_count").alias("alerts"))
        .select(
            "block",
            F.coalesce(F.sum("alerts").over(preceding_window), F.lit(0)).alias(
                "carried"
            ),
        )
    )
    block_window = Window.partitionBy("block").orderBy("hour_no")
    is_primary_block = F.col("block") == primary_block
    return (
        calendar_df.withColumn(
            "block", F.explode(F.sequence(primary_block, overlap_block))
        )
        .join(offsets_df, "block")
        .withColumn(
            "running_count",
            F.col("carried")
            + F.sum(F.when(is_primary_block, F.col("alert_count"))).over(block_window),
        )
        .withColumn(
            "previous_mean",
            F.avg("alert_count").over(block_window.rowsBetween(-lookback_hours, -1)),
        )
        .where(is_primary_block)
        .select("hour_no", "alert_count", "running_count", "previous_mean")
        .withColumn("surge", F.try_divide("alert_count", "previous_mean"))
    )


def _partial_aggregates() -> list[Column]:
    """Return partial aggregates that can be rolled up over longer periods."""
    return [
        F.count("*").alias("alerts"),
        F.count_if(is_high_risk()).alias("high_risk"),
        F.sum("fraud_probability").alias("probability"),
        F.sum("amount").alias("money"),
        F.max("amount").alias("max_amount"),
        F.max("txn_time").alias("latest_time"),
    ]


def _statistic_columns() -> list[Column]:
    return [
        F.col("alerts").alias("alert_count"),
        F.col("high_risk").alias("high_risk_count"),
        F.try_divide("probability", "alerts").alias("avg_probability"),
        F.try_divide("money", "alerts").alias("avg_amount"),
        *(
            F.greatest(name, F.lit(0.0)).alias(name)
            for name in ("max_amount", "latest_time")
        ),
    ]
