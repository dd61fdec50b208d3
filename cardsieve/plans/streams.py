"""Queries that run a stream over all available input and return the contents of its sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.application import score_topic
from cardsieve.jobs.reports import Dashboard
from cardsieve.models.registry import ModelRegistry
from cardsieve.plans import inputs
from cardsieve.schema import ALERT_COLUMNS, ALERT_WRITE_SCHEMA, MESSAGE_POSITION
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import result_folder, create_scratch_folder
from cardsieve.sources.tables import stream_table, table_path
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming import bursts, lag, monitors, records, replay, rollover
from cardsieve.streaming.dashboard import start_live_dashboard
from cardsieve.streaming.recovery import restart_drill
from cardsieve.streaming.retraining import PromotionRules, Trainer, rehearse_learning
from cardsieve.streaming.running import run_once
from cardsieve.streaming.scorer import read_alert_history, start_scorer


def score_stream_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full message stream, upsert its alerts into a copy of the alert table and return the result."""
    table = inputs.copy_alert_table(spark, data_dir)
    with create_scratch_folder(spark, "progress") as checkpoint:
        score_topic(
            spark,
            inputs.topic(data_dir),
            table_path(data_dir, "forest_nodes"),
            table,
            checkpoint,
        )
    return table.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer against an empty alert table, as on a cold start, and return the result."""
    messages = inputs.read_message_stream(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    table = inputs.new_alert_table(spark)
    run_once(spark, lambda checkpoint: start_scorer(messages, model, table, checkpoint))
    return table.read()


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history after a scorer crash and restart, with each alert written exactly once."""
    table = inputs.new_alert_table(spark)
    restart_drill(
        inputs.messages(spark, data_dir), inputs.current_model(spark, data_dir), table
    )
    return read_alert_history(table)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest dashboard statistics after streaming the pending writes into the alert table."""
    return _run_dashboard(spark, data_dir).statistics()


def live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk-tagged table published by the live dashboard."""
    return _run_dashboard(spark, data_dir).table()


def stream_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction history in order, at most a quarter per batch, and return the consumed records."""
    return _record_replay(inputs.history(spark, data_dir), replay.replay_history)


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages in send order, at most a quarter per batch, and return the consumed records."""
    return _record_replay(inputs.messages(spark, data_dir), replay.replay_messages)


def stream_score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive scores by date and return every streamed message, including quarantined ones."""
    messages = inputs.read_message_stream(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    output = result_folder(spark, "archive")
    run_once(
        spark,
        lambda checkpoint: records.start_archive(messages, model, output, checkpoint),
    )
    return records.read_archive(spark, output).select(
        *MESSAGE_POSITION, "sent_date", *ALERT_COLUMNS, "quarantined"
    )


def stream_resend_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages and return one notification per alerting transaction."""
    scored_df = inputs.score_message_stream(spark, data_dir)
    output = result_folder(spark, "notifications")
    run_once(
        spark,
        lambda checkpoint: records.start_notifications(scored_df, output, checkpoint),
    )
    return records.read_notifications(spark, output)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume and classification metrics per hour of event time."""
    return _run_summary_stream(
        spark,
        monitors.compute_hourly_metrics(inputs.score_message_stream(spark, data_dir)),
    )


def stream_sliding_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged rate and flagged amount over a one-hour sliding window."""
    return _run_summary_stream(
        spark,
        monitors.compute_sliding_alert_rate(
            inputs.score_message_stream(spark, data_dir)
        ),
    )


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily drift of live scores from the historical distribution. No labels are required."""
    baseline = monitors.compute_score_distribution(
        inputs.score_history(spark, data_dir)
    )
    return _run_summary_stream(
        spark,
        monitors.compute_score_drift(
            inputs.score_message_stream(spark, data_dir), baseline
        ),
    )


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flagged transactions with the same amount into incidents."""
    output = result_folder(spark, "incidents")
    run_once(
        spark,
        lambda checkpoint: bursts.start_burst_detection(
            inputs.score_message_stream(spark, data_dir), output, checkpoint
        ),
    )
    return bursts.read_bursts(spark, output)


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scorable message with the model that was active at its send time."""
    messages = inputs.read_message_stream(spark, data_dir)
    registry = ModelRegistry(spark, data_dir)
    output = result_folder(spark, "scores")
    run_once(
        spark,
        lambda checkpoint: rollover.start_rollover(
            messages, registry, output, checkpoint
        ),
    )
    return rollover.read_scores(spark, output)


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput, backlog and alert latency per batch and shard as the scorer consumes a topic replay."""
    messages = inputs.messages(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    table = inputs.new_alert_table(spark)
    output = result_folder(spark, "lag")
    with create_scratch_folder(spark, "topic") as topic_dir:
        topic = FolderTopic.for_replay(messages, topic_dir, batches=3)
        replay.replay_messages(messages, topic)
        run_once(
            spark,
            lambda checkpoint: lag.start_monitored_scorer(
                spark, topic, model, table, output, checkpoint
            ),
        )
    return lag.read_lag_metrics(spark, output)


def stream_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each half of the topic, return the model that scored it and whether a retrained model was promoted."""
    trainer = Trainer(
        inputs.history(spark, data_dir),
        ModelRegistry(spark, data_dir).copy_to(result_folder(spark, "registry")),
        PublishedFolder(spark, result_folder(spark, "learning")),
        PromotionRules(new_frauds=1),
    )
    return rehearse_learning(
        inputs.messages(spark, data_dir), trainer, inputs.new_alert_table(spark)
    )


def _run_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    table = inputs.copy_alert_table(spark, data_dir)
    dashboard = Dashboard(spark, result_folder(spark, "dashboard"))
    writes_df = stream_table(
        spark, table_path(data_dir, "alert_writes"), ALERT_WRITE_SCHEMA
    )
    run_once(
        spark,
        lambda checkpoint: start_live_dashboard(
            writes_df, table, dashboard, checkpoint, every=None
        ),
    )
    if not dashboard.folder.exists():
        dashboard.publish(table.read(), rounded=False)
    return dashboard


def _record_replay(
    rows: DataFrame, replay_fn: Callable[[DataFrame, FolderTopic], None]
) -> DataFrame:
    spark = rows.sparkSession
    output = result_folder(spark, "recorded")
    with create_scratch_folder(spark, "topic") as topic_dir:
        topic = FolderTopic.for_replay(rows, topic_dir, batches=4)
        replay_fn(rows, topic)
        run_once(
            spark,
            lambda checkpoint: replay.start_recorder(
                topic.subscribe(spark), output, checkpoint
            ),
        )
    return replay.read_recorded(spark, output)


def _run_summary_stream(spark: SparkSession, summary: DataFrame) -> DataFrame:
    output = result_folder(spark, "summary")
    run_once(
        spark,
        lambda checkpoint: monitors.start_summary_stream(summary, output, checkpoint),
    )
    return monitors.read_summary(spark, output)
