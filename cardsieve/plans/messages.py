"""Queries over the stored messages of the transaction topic."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.quarantine import audit_messages
from cardsieve.operators.features import is_scorable
from cardsieve.operators.topic_audit import compute_lateness, find_offset_gaps
from cardsieve.plans import inputs
from cardsieve.schema import MESSAGE_POSITION, TXN_COLUMNS
from cardsieve.sources.scratch import result_folder


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a flat, typed transaction with a ``scorable`` flag."""
    decoded = inputs.read_decoded_messages(spark, data_dir)
    return decoded.select(
        *MESSAGE_POSITION, *TXN_COLUMNS, is_scorable().alias("scorable")
    )


def message_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by shard and validation outcome, and quarantine the rejected ones."""
    return audit_messages(
        inputs.messages(spark, data_dir), result_folder(spark, "quarantine")
    )


def topic_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each shard."""
    return find_offset_gaps(inputs.messages(spark, data_dir))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time lateness statistics per shard."""
    return compute_lateness(inputs.read_decoded_messages(spark, data_dir))
