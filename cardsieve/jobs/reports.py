"""Publish the alert table as a JSON feed and as dashboard views."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import report
from cardsieve.schema import ALERT_COLUMNS, ALERT_FIELDS, ALERT_KEY, build_double_schema
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import cached, checkpoint_rows
from cardsieve.sources.text_files import number_lines, read_lines

PAGE_ROWS = 1_000_000
_TABLE_SCHEMA = (
    "txn_time double, amount double, fraud_probability double, high_risk boolean"
)


def export_feed(
    alerts: DataFrame, output_path: str, filter_by: str = "prediction"
) -> str:
    """Publish the feed as JSON Lines and return its directory. Records are oldest first in file name order."""
    with PublishedFolder(alerts.sparkSession, output_path).commit() as path:
        _write_records(
            report.sort_oldest_first(report.filter_alert_feed(alerts, filter_by)),
            f"{path}/feed",
        )
    return f"{path}/feed"


def read_feed(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest feed export, adding each record's position across the files as ``feed_no``."""
    lines_df = read_lines(
        spark, f"{PublishedFolder(spark, output_path).latest().path}/feed"
    )
    record = F.from_json(
        "line_text", build_double_schema(ALERT_FIELDS), {"mode": "FAILFAST"}
    )
    numbered_df = number_lines(
        checkpoint_rows(lines_df.withColumn("record", record).drop("line_text")),
        "feed_no",
        across_files=True,
    )
    return numbered_df.select("feed_no", "record.*").toDF("feed_no", *ALERT_COLUMNS)


class Dashboard:
    """Three Parquet views and an optional JSON feed, published together as one consistent snapshot of the alerts.

    The series, feed and table are globally sorted when their files are read in path order. The table is partitioned by page.
    """

    def __init__(self, spark: SparkSession, path: str, with_feed: bool = False):
        self.folder = PublishedFolder(spark, path)
        self.with_feed = with_feed

    def publish(self, alerts: DataFrame, rounded: bool = True) -> None:
        """Publish the dashboard views. ``alerts`` must be a stable snapshot, as returned by ``read_alerts``.

        The alerts are range-partitioned by time in a single shuffle. The table reuses those partitions in reverse order.
        """
        columns = ALERT_COLUMNS if self.with_feed else [*ALERT_KEY, "fraud_probability"]
        with cached(
            report.filter_alert_feed(alerts).select(*columns)
        ) as feed_df, self.folder.commit() as path:
            stats_df = report.compute_feed_statistics(feed_df)
            (report.round_statistics(stats_df) if rounded else stats_df).write.parquet(
                f"{path}/statistics"
            )
            num_pages = max(math.ceil(feed_df.count() / PAGE_ROWS), 1)
            with cached(
                feed_df.repartitionByRange(num_pages, *ALERT_KEY).sortWithinPartitions(
                    *ALERT_KEY
                )
            ) as sorted_df:
                sorted_df.select("txn_time", "fraud_probability").write.parquet(
                    f"{path}/series"
                )
                if self.with_feed:
                    _write_records(sorted_df, f"{path}/feed")
                page = F.format_string(
                    "%06d", num_pages - F.spark_partition_id()
                ).alias("page")
                paged_df = sorted_df.select(*ALERT_KEY, "fraud_probability", page)
                descending_df = paged_df.sortWithinPartitions(
                    "page", *map(F.desc, ALERT_KEY)
                )
                table_df = report.round_probability(report.tag_high_risk(descending_df))
                table_df.write.parquet(f"{path}/table", partitionBy="page")

    def series(self) -> DataFrame:
        return self.folder.read("series")

    def table(self) -> DataFrame:
        return self.folder.read("table", _TABLE_SCHEMA).drop("page")

    def statistics(self) -> DataFrame:
        return self.folder.read("statistics")


def summarise_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Return one row with the record counts and statistics of a published snapshot, which must include a feed."""
    feed_df = spark.read.text(f"{snapshot_path}/feed")
    series_df = spark.read.parquet(f"{snapshot_path}/series")
    table_df = spark.read.schema(_TABLE_SCHEMA).parquet(f"{snapshot_path}/table")
    views = {
        "feed_rows": feed_df,
        "series_rows": series_df,
        "table_rows": table_df,
        "high_risk_count": table_df.where("high_risk"),
    }
    counts = (df.agg(F.count("*")).scalar().alias(name) for name, df in views.items())
    return spark.read.parquet(f"{snapshot_path}/statistics").select(*counts, "*")


def _write_records(feed_df: DataFrame, path: str) -> None:
    feed_df.select(*ALERT_COLUMNS).toDF(*ALERT_FIELDS).write.json(
        path, ignoreNullFields=False
    )
