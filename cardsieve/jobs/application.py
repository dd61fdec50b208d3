"""Path-based entry points for scoring a topic, building reports and running the end-to-end pipeline."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.exports import train_and_publish
from cardsieve.jobs.reports import Dashboard, export_feed
from cardsieve.models.store import load_model
from cardsieve.operators.report import (
    filter_alert_feed,
    sort_newest_first,
    tag_high_risk,
)
from cardsieve.schema import ALERT_KEY
from cardsieve.sources.alert_store import AlertStore, AlertTable, read_alerts
from cardsieve.sources.files import HadoopFileSystem
from cardsieve.sources.topics import FolderTopic, Topic
from cardsieve.streaming.running import await_completion
from cardsieve.streaming.scorer import start_scorer

log = logging.getLogger(__name__)


def score_topic(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    table: AlertStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> Counter:
    """Load the model, score the topic and upsert its alerts. Returns counts of ``rows`` read and ``skipped``."""
    totals = await_completion(
        start_scorer(
            topic.subscribe(spark),
            load_model(spark, model_path),
            table,
            checkpoint_dir,
            trigger_interval,
        )
    )
    log.info(
        "Read %d messages; %d could not be scored", totals["rows"], totals["skipped"]
    )
    return totals


def export_alert_table(
    spark: SparkSession, alerts_path: str, output: str, by: str = "prediction"
) -> str:
    """Export the alert table as a JSON feed. Raises if the table is unreadable, preserving the previous export."""
    return export_feed(read_alerts(spark, alerts_path), output, by)


def build_dashboard(spark: SparkSession, alerts_path: str, output: str) -> Dashboard:
    """Publish the alert table's dashboard. Raises if the table is unreadable, preserving the previous dashboard."""
    dashboard = Dashboard(spark, output)
    dashboard.publish(read_alerts(spark, alerts_path))
    return dashboard


def publish_snapshot(spark: SparkSession, alerts_path: str, output: str) -> None:
    """Publish the alert feed and dashboard as one snapshot, referenced by ``latest.json`` in ``output``."""
    Dashboard(spark, output, with_feed=True).publish(read_alerts(spark, alerts_path))


def detect_fraud(spark: SparkSession, csv_dir: str, work_dir: str) -> DataFrame:
    """Train on the exports, publish them, score them as a stream and return the flagged transactions, newest first.

    The model, topic, streaming checkpoint and alert table are stored in ``work_dir``. Raises ``FileExistsError`` if
    it already contains published messages, to avoid publishing duplicates.
    """
    model_dir = f"{work_dir}/model"
    topic = FolderTopic(f"{work_dir}/topic")
    table = AlertTable(spark, f"{work_dir}/alerts")
    if (
        HadoopFileSystem(spark, work_dir).exists(topic.path)
        and topic.read(spark).inputFiles()
    ):
        raise FileExistsError(
            f"{work_dir} already holds a published topic; use a new folder, or go on with 'score'"
        )
    train_and_publish(spark, csv_dir, model_dir, topic)
    score_topic(spark, topic, model_dir, table, f"{work_dir}/progress")
    flagged_df = tag_high_risk(
        sort_newest_first(filter_alert_feed(table.read()), "row_no")
    )
    return flagged_df.select(
        "row_no", *ALERT_KEY, "fraud_probability", "high_risk", "clazz"
    )
