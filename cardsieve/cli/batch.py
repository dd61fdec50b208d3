"""CLI commands for batch jobs."""

import json

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import alert_upkeep, application, exports, history
from cardsieve.jobs.quarantine import audit_messages
from cardsieve.models.experiments import (
    balance_classes,
    challenge_with_boosting,
    tune_depth,
)
from cardsieve.models.portable import export_forests
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.store import load_model
from cardsieve.plans.catalog import all_queries
from cardsieve.sources.alert_store import AlertTable, read_alerts
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.topics import FolderTopic, open_topic
from cardsieve.streaming.replay import replay_history

EXPERIMENTS = {
    "depth": tune_depth,
    "weights": balance_classes,
    "boosting": challenge_with_boosting,
}


def detect(spark: SparkSession, csv: str, work: str, save: str | None = None) -> None:
    """Run the end-to-end pipeline, from CSV exports to flagged transactions."""
    _show_or_save(application.detect_fraud(spark, csv, work), save)


def train(spark: SparkSession, csv: str, model: str) -> None:
    """Train a random forest on CSV exports, save it and report its held-out AUC."""
    with create_scratch_folder(spark, "exports") as scratch_dir:
        report = exports.train_from_parsed_exports(
            exports.parse_exports(spark, csv, scratch_dir), model
        )
    print(
        f"held-out AUC: {report.auc}; bad lines: {report.bad_lines}; skipped rows: {report.skipped_rows}"
    )


def publish(spark: SparkSession, csv: str, topic: str) -> None:
    """Publish each transaction in the CSV exports as a JSON message."""
    report = exports.publish_exports(spark, csv, open_topic(topic))
    print(f"messages: {report.messages}; bad lines: {report.bad_lines}")


def export_feed(
    spark: SparkSession, alerts: str, output: str, by: str = "prediction"
) -> None:
    """Export the predicted alerts as JSON Lines, oldest first, and print the output path."""
    print(application.export_alert_table(spark, alerts, output, by))


def dashboard(spark: SparkSession, alerts: str, output: str) -> None:
    """Publish the dashboard's series, table and statistics."""
    application.build_dashboard(spark, alerts, output).statistics().show()


def edition(spark: SparkSession, alerts: str, output: str) -> None:
    """Publish the feed and dashboard as one snapshot; latest.json in the output folder always points to the latest."""
    application.publish_snapshot(spark, alerts, output)


def ingest(spark: SparkSession, csv: str, output: str) -> None:
    """Load CSV exports into a typed table and quarantine malformed lines."""
    exports.ingest_exports(spark, csv, output).groupBy("status").count().show()


def score_table(spark: SparkSession, txns: str, model: str, output: str) -> None:
    """Score stored transactions and publish the predictions."""
    scored_df = history.score_table(
        spark.read.parquet(txns), load_model(spark, model), output
    )
    print(f"scored: {scored_df.count()}")


def backfill(spark: SparkSession, txns: str, model: str, alert_folder: str) -> None:
    """Score historical transactions and upsert their alerts in one batch run."""
    table = AlertTable(spark, alert_folder)
    alerts_df = alert_upkeep.backfill_alerts(
        spark.read.parquet(txns), load_model(spark, model), table
    )
    print(f"stored alerts: {alerts_df.count()}")


def upsert(spark: SparkSession, alerts: str, writes: str, output: str) -> None:
    """Merge pending write batches with the existing alerts and publish the resulting table."""
    existing_df = read_alerts(spark, alerts)
    table = AlertTable(spark, output)
    alert_upkeep.upsert_alerts(existing_df, spark.read.parquet(writes), table).groupBy(
        "merge_result"
    ).count().show()


def rescore(
    spark: SparkSession, alerts: str, txns: str, model: str, output: str
) -> None:
    """Rescore stored transactions with a new model and publish the updated alert table."""
    existing_df = read_alerts(spark, alerts)
    table = AlertTable(spark, output)
    merged_df = alert_upkeep.rescore_alerts(
        existing_df, spark.read.parquet(txns), load_model(spark, model), table
    )
    merged_df.groupBy("merge_result").count().show()


def compact_log(spark: SparkSession, writes: str, output: str) -> None:
    """Compact the alert write log to the latest write per key."""
    print(
        f"keys: {alert_upkeep.AlertWriteLog(spark, writes, output).compact().count()}"
    )


def audit(
    spark: SparkSession, topic_folder: str, output: str, save: str | None = None
) -> None:
    """Quarantine messages that the scorer cannot process and count them by shard and reason."""
    _show_or_save(audit_messages(FolderTopic(topic_folder).read(spark), output), save)


def replay(spark: SparkSession, txns: str, topic_folder: str, batch_size: int) -> None:
    """Replay stored transactions in order and print the topic address for consuming them in bounded batches."""
    topic = FolderTopic.with_batch_size(spark, topic_folder, batch_size)
    replay_history(spark.read.parquet(txns), topic)
    print(topic.address)


def retrain(spark: SparkSession, txns: str, registry: str, model: str) -> None:
    """Retrain the random forest on all labelled transactions, save it and register it as the current model."""
    forest = history.release_forest(
        spark.read.parquet(txns), ModelRegistry(spark, registry), model
    )
    print(f"current model: {forest.model_id}")


def trial(spark: SparkSession, vary: str, txns: str, model: str) -> None:
    """Run a tree depth, class weight or boosting experiment on stored transactions and save the resulting model."""
    result = EXPERIMENTS[vary](spark.read.parquet(txns))
    result.save(model)
    print(json.dumps(result.measurements))


def export_models(spark: SparkSession, registry: str, output: str) -> None:
    """Export every registered forest as a standard Spark ML PipelineModel and print the output paths."""
    print(
        json.dumps(
            export_forests(spark, ModelRegistry(spark, registry).forests(), output)
        )
    )


def locate(spark: SparkSession, output: str) -> None:
    """Print the path of the latest published version in an output folder."""
    print(PublishedFolder(spark, output).latest().path)


def query(
    spark: SparkSession, query_name: str, data: str, save: str | None = None
) -> None:
    """Run a predefined query on a data folder."""
    _show_or_save(all_queries()[query_name](spark, data), save)


def _show_or_save(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)
