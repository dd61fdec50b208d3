"""Queries that populate, maintain and audit the alert table."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.verdicts import is_flagged
from cardsieve.jobs.alert_upkeep import (
    AlertWriteLog,
    backfill_alerts,
    rescore_alerts,
    upsert_alerts,
)
from cardsieve.operators.alerts import (
    build_alert_history,
    estimate_key_growth,
    compute_feed_changes,
    preview_batches,
)
from cardsieve.operators.investigation import (
    compute_fraud_coverage,
    find_key_collisions,
    reconcile_alerts,
    compute_traffic_context,
)
from cardsieve.operators.scoring import score
from cardsieve.operators.similar_cases import find_similar_cases
from cardsieve.plans import inputs
from cardsieve.sources.published import publish_table
from cardsieve.sources.scratch import result_folder
from cardsieve.sources.tables import table_path


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new alert table from the full transaction history."""
    txns = inputs.history(spark, data_dir)
    forest = inputs.current_model(spark, data_dir)
    return backfill_alerts(txns, forest, inputs.new_alert_table(spark))


def alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending writes and return the alert table with the merge result for each key."""
    stored = inputs.stored_alerts(spark, data_dir)
    writes = inputs.alert_writes(spark, data_dir)
    return upsert_alerts(stored, writes, inputs.new_alert_table(spark))


def alert_rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with the current model and return the alert table with the merge result for each key."""
    txns = inputs.history(spark, data_dir)
    forest = inputs.current_model(spark, data_dir)
    return rescore_alerts(
        inputs.stored_alerts(spark, data_dir),
        txns,
        forest,
        inputs.new_alert_table(spark),
    )


def alert_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the alert write log to the latest write for each key."""
    return AlertWriteLog(
        spark,
        table_path(data_dir, "alert_writes"),
        result_folder(spark, "compacted-log"),
    ).compact()


def alert_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each alert's version history, with the batch range in which each version was valid."""
    return publish_table(
        build_alert_history(inputs.alert_writes(spark, data_dir)),
        result_folder(spark, "alert-history"),
    )


def feed_changes_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that each batch of writes made to the dashboard feed."""
    return compute_feed_changes(
        inputs.stored_alerts(spark, data_dir), inputs.alert_writes(spark, data_dir)
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 alerts per batch for manual inspection."""
    return preview_batches(inputs.alert_writes(spark, data_dir))


def distinct_alert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth in distinct alert keys per batch."""
    return estimate_key_growth(inputs.alert_writes(spark, data_dir))


def alert_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by multiple alerts, which would overwrite each other."""
    return find_key_collisions(inputs.score_history(spark, data_dir))


def fraud_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known fraud with its alert status, such as ``reported``, ``hidden`` or ``lost``."""
    return compute_fraud_coverage(
        inputs.history(spark, data_dir), inputs.stored_alerts(spark, data_dir)
    )


def topic_alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alerts expected from the topic's messages against the alert table."""
    scored = score(
        inputs.read_decoded_messages(spark, data_dir),
        inputs.current_model(spark, data_dir),
    )
    return reconcile_alerts(scored, inputs.stored_alerts(spark, data_dir))


def alert_similar_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar labelled historical transactions for each flagged message."""
    messages = inputs.read_decoded_messages(spark, data_dir)
    flagged = score(messages, inputs.current_model(spark, data_dir)).where(is_flagged())
    return find_similar_cases(flagged, inputs.history(spark, data_dir))


def alert_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each predicted alert, count the transactions that share its key and those within one minute of it."""
    return compute_traffic_context(
        inputs.feed(spark, data_dir), inputs.history(spark, data_dir)
    )
