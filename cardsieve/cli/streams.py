"""CLI commands for long-running jobs. Streaming queries resume from the checkpoint in ``progress``."""

from contextlib import suppress
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.application import score_topic
from cardsieve.jobs.reports import Dashboard
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.store import load_model
from cardsieve.operators import scoring
from cardsieve.schema import ALERT_WRITE_SCHEMA
from cardsieve.sources.alert_store import AlertStore, AlertTable, open_alert_store
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.tables import stream_table
from cardsieve.sources.topics import FolderTopic, open_topic
from cardsieve.streaming import bursts, lag, monitors, records, rollover, scorer
from cardsieve.streaming.dashboard import (
    REFRESH_INTERVAL,
    REFRESH_SECONDS,
    poll_alert_table,
    start_live_dashboard,
)
from cardsieve.streaming.retraining import PromotionRules, Trainer
from cardsieve.streaming.running import await_completion

# Alerts need low latency. Outputs that are read infrequently are cheaper to compute in larger micro-batches.
DEFAULT_TRIGGER_INTERVAL = "0 seconds"
MINUTE_TRIGGER_INTERVAL = "1 minute"


def score(
    spark: SparkSession,
    topic: str,
    model: str,
    alerts: str,
    progress: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Score the topic's messages and upsert their alerts."""
    totals = score_topic(
        spark,
        open_topic(topic),
        model,
        _open_alert_store(spark, alerts, progress),
        progress,
        every,
    )
    print(f"messages: {totals['rows']}; skipped: {totals['skipped']}")


def score_latest(
    spark: SparkSession,
    topic: str,
    registry: str,
    alerts: str,
    progress: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Score messages and upsert alerts, switching to each newly registered model without a restart."""
    messages_df = open_topic(topic).subscribe(spark)
    table = _open_alert_store(spark, alerts, progress)
    await_completion(
        scorer.start_registry_scorer(
            messages_df, ModelRegistry(spark, registry), table, progress, every
        )
    )


def score_as_sent(
    spark: SparkSession,
    topic: str,
    registry: str,
    output: str,
    progress: str,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Score each message with the model that was active when it was sent, and store the results."""
    messages_df = open_topic(topic).subscribe(spark)
    await_completion(
        rollover.start_rollover(
            messages_df, ModelRegistry(spark, registry), output, progress, every
        )
    )


def learn(
    spark: SparkSession,
    topic: str,
    txns: str,
    registry: str,
    output: str,
    progress: str,
    new_frauds: int = PromotionRules.new_frauds,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Retrain as labelled messages arrive and register each forest that outperforms the current model."""
    state_folder = PublishedFolder(spark, output)
    rules = PromotionRules(new_frauds)
    trainer = Trainer(
        spark.read.parquet(txns), ModelRegistry(spark, registry), state_folder, rules
    )
    await_completion(trainer.start(open_topic(topic).subscribe(spark), progress, every))


def follow(
    spark: SparkSession, alerts: str, output: str, seconds: float = REFRESH_SECONDS
) -> None:
    """Poll the alert table for scorer updates and refresh the feed and dashboard. Runs until interrupted."""
    with suppress(KeyboardInterrupt):
        poll_alert_table(
            alerts, Dashboard(spark, output, with_feed=True), Event(), seconds
        )


def live_dashboard(
    spark: SparkSession,
    writes: str,
    alert_folder: str,
    output: str,
    progress: str,
    every: str | None = REFRESH_INTERVAL,
) -> None:
    """Upsert incoming alert batches and refresh the dashboard."""
    table = AlertTable(spark, alert_folder)
    dashboard = Dashboard(spark, output)
    await_completion(
        start_live_dashboard(
            stream_table(spark, writes, ALERT_WRITE_SCHEMA),
            table,
            dashboard,
            progress,
            every,
        )
    )


def archive(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    progress: str,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Archive message scores by date and quarantine messages that cannot be scored."""
    messages_df = open_topic(topic).subscribe(spark)
    await_completion(
        records.start_archive(
            messages_df, load_model(spark, model), output, progress, every
        )
    )


def notify(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    progress: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Append one notification per transaction that triggers an alert, deduplicating repeated messages."""
    await_completion(
        records.start_notifications(
            _read_scored_stream(spark, topic, model), output, progress, every
        )
    )


def incidents(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    progress: str,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Group bursts of flagged transactions with the same amount into incidents."""
    await_completion(
        bursts.start_burst_detection(
            _read_scored_stream(spark, topic, model), output, progress, every
        )
    )


def watch_quality(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    progress: str,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Maintain a table of hourly transaction volume and classification metrics."""
    _run_monitor(
        monitors.compute_hourly_metrics(_read_scored_stream(spark, topic, model)),
        output,
        progress,
        every,
    )


def watch_rate(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    progress: str,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Maintain a table of the alert rate and amount at risk over a one-hour sliding window."""
    _run_monitor(
        monitors.compute_sliding_alert_rate(_read_scored_stream(spark, topic, model)),
        output,
        progress,
        every,
    )


def watch_drift(
    spark: SparkSession,
    topic: str,
    model: str,
    txns: str,
    output: str,
    progress: str,
    every: str | None = MINUTE_TRIGGER_INTERVAL,
) -> None:
    """Maintain a table of daily score drift, using the stored transactions as the baseline."""
    loaded_model = load_model(spark, model)
    baseline = monitors.compute_score_distribution(
        scoring.score(spark.read.parquet(txns), loaded_model)
    )
    scored_df = scorer.score_messages(open_topic(topic).subscribe(spark), loaded_model)
    _run_monitor(
        monitors.compute_score_drift(scored_df, baseline), output, progress, every
    )


def watch_lag(
    spark: SparkSession,
    topic_folder: str,
    model: str,
    alerts: str,
    output: str,
    progress: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Score messages and upsert alerts, recording throughput, backlog and alert latency per batch and shard."""
    topic = FolderTopic.at(topic_folder)
    loaded_model = load_model(spark, model)
    table = _open_alert_store(spark, alerts, progress)
    await_completion(
        lag.start_monitored_scorer(
            spark, topic, loaded_model, table, output, progress, every
        )
    )


def _open_alert_store(spark: SparkSession, alerts: str, progress: str) -> AlertStore:
    return open_alert_store(spark, alerts, keyless_path=f"{progress}/set_aside")


def _read_scored_stream(spark: SparkSession, topic: str, model: str) -> DataFrame:
    return scorer.score_messages(
        open_topic(topic).subscribe(spark), load_model(spark, model)
    )


def _run_monitor(
    summary_df: DataFrame, output: str, progress: str, every: str | None
) -> None:
    await_completion(monitors.start_summary_stream(summary_df, output, progress, every))
