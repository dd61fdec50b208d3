"""Reporting queries over the alert table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import is_flagged
from cardsieve.jobs.alert_upkeep import upsert_alerts
from cardsieve.jobs.application import (
    build_dashboard,
    export_alert_table,
    publish_snapshot,
)
from cardsieve.jobs.reports import read_feed, summarise_snapshot
from cardsieve.operators import report
from cardsieve.plans import inputs
from cardsieve.sources.published import resolve_latest_version, publish_table
from cardsieve.sources.scratch import result_folder
from cardsieve.sources.tables import table_path


def alert_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the predicted alerts as sorted JSON Lines and read the records back."""
    output_dir = result_folder(spark, "feed")
    export_alert_table(spark, table_path(data_dir, "stored_alerts"), output_dir)
    return read_feed(spark, output_dir)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's three views and return its five summary statistics."""
    return build_dashboard(
        spark, table_path(data_dir, "stored_alerts"), result_folder(spark, "dashboard")
    ).statistics()


def dashboard_fixed_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots to the same path before and after upserting pending writes, then read and summarise both."""
    publish_dir = result_folder(spark, "editions")
    table = inputs.new_alert_table(spark)
    upsert_alerts(
        inputs.stored_alerts(spark, data_dir),
        inputs.alert_writes(spark, data_dir),
        table,
    )
    snapshots = []
    for alerts_path in (table_path(data_dir, "stored_alerts"), table.folder.root):
        publish_snapshot(spark, alerts_path, publish_dir)
        snapshots.append(resolve_latest_version(spark, publish_dir))
    first, second = (
        summarise_snapshot(spark, path).select(F.lit(version).alias("edition_no"), "*")
        for version, path in snapshots
    )
    return first.union(second)


def probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud probability time series, with one point per predicted alert."""
    return report.build_probability_series(inputs.feed(spark, data_dir), "point_no")


def probability_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the probability series to at most 1,000 original points, keeping each bucket's min and max."""
    return report.downsample(inputs.feed(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predicted alerts, newest first, with a high-risk flag."""
    return report.build_risk_table(inputs.feed(spark, data_dir), "row_no")


def labelled_fraud_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of alerts labelled as fraud, marking false negatives as ``missed``."""
    frauds = report.filter_alert_feed(inputs.stored_alerts(spark, data_dir), by="clazz")
    return report.sort_oldest_first(frauds, "feed_no").withColumn(
        "missed", ~is_flagged()
    )


def alert_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily true positives, false positives and false negatives among the stored alerts."""
    return report.compute_daily_outcomes(inputs.stored_alerts(spark, data_dir))


def alert_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly, daily and overall rollups of the dashboard statistics for BI tools."""
    return publish_table(
        report.compute_time_rollup(inputs.feed(spark, data_dir)),
        result_folder(spark, "rollup"),
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 predicted alerts per day by expected loss."""
    return report.build_review_queue(inputs.feed(spark, data_dir))


def alert_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly alert counts with the preceding 24-hour average to detect fraud spikes and outages."""
    return report.compute_hourly_trend(inputs.feed(spark, data_dir))


def alert_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of alert amounts."""
    return report.compute_amount_quantiles(inputs.feed(spark, data_dir))
