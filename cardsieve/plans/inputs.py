"""Shared input loaders for the built-in queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from cardsieve.functions.verdicts import is_labelled
from cardsieve.models.forest import Forest
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.messages import decode_messages
from cardsieve.operators.report import filter_alert_feed
from cardsieve.operators.scoring import score
from cardsieve.sources.alert_store import AlertTable
from cardsieve.sources.csv_exports import restore_exports
from cardsieve.sources.scratch import result_folder, create_scratch_folder
from cardsieve.sources.tables import load_table, table_path
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.scorer import score_messages


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "card_txns")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "csv_lines")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "txn_messages")


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stored_alerts")


def alert_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "alert_writes")


def current_model(spark: SparkSession, data_dir: str) -> Forest:
    return ModelRegistry(spark, data_dir).current()


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(history(spark, data_dir), current_model(spark, data_dir))


def score_labelled_history(
    spark: SparkSession, data_dir: str, condition: Column | bool = True
) -> DataFrame:
    return score(
        history(spark, data_dir).where(is_labelled() & condition),
        current_model(spark, data_dir),
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_alert_feed(stored_alerts(spark, data_dir))


def new_alert_table(spark: SparkSession) -> AlertTable:
    """Return a handle to a new alert table in shared storage without creating the table."""
    return AlertTable(spark, f"{result_folder(spark, 'alerts')}/table")


def copy_alert_table(spark: SparkSession, data_dir: str) -> AlertTable:
    """Create a new alert table seeded with the stored alerts."""
    table = new_alert_table(spark)
    table.replace(stored_alerts(spark, data_dir))
    return table


def read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(messages(spark, data_dir))


def topic(data_dir: str) -> FolderTopic:
    """Expose the message table as a topic without copying it."""
    return FolderTopic(table_path(data_dir, "txn_messages"))


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic(data_dir).subscribe(spark)


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_messages(
        read_message_stream(spark, data_dir), current_model(spark, data_dir)
    )


@contextmanager
def csv_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the archived exports as temporary CSV files and yield their directory."""
    with create_scratch_folder(spark, "exports") as scratch_dir:
        restore_exports(csv_lines(spark, data_dir), f"{scratch_dir}/csv")
        yield f"{scratch_dir}/csv"
