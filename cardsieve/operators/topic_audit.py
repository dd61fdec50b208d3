"""Audit a topic for invalid messages, offset gaps and late arrivals.

Shards are skewed (one may hold a third of all messages), so nothing here sorts a whole shard. Offsets are bucketed into
blocks, which stay small because offsets are unique, and shard-wide windows sort only one summary row per block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.functions.verdicts import is_fraud
from cardsieve.schema import HOUR, MESSAGE_POSITION, MINUTE
from cardsieve.sources.scratch import checkpoint_rows

BLOCK_BITS = 14


def count_outcomes(classified_messages: DataFrame) -> DataFrame:
    """Return the message count, fraud count and first offset per shard and ``outcome``."""
    return classified_messages.groupBy("shard_id", "outcome").agg(
        F.count("*").alias("messages"),
        F.count_if(is_fraud()).alias("frauds"),
        F.min("msg_offset").alias("first_offset"),
    )


def find_offset_gaps(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return each range of missing offsets within a shard, with the send times of the messages before and after it."""
    message = F.struct("msg_offset", "sent_at")
    block_window = Window.partitionBy("shard_id", "block").orderBy("msg_offset")
    bucketed = _with_block(messages, block_bits)
    within_block_pairs = bucketed.select(
        "shard_id",
        F.lag(message).over(block_window).alias("lower"),
        message.alias("upper"),
    )
    first_message = F.struct(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("sent_at", "msg_offset").alias("sent_at"),
    )
    last_message = F.struct(
        F.max("msg_offset").alias("msg_offset"),
        F.max_by("sent_at", "msg_offset").alias("sent_at"),
    )
    cross_block_pairs = (
        bucketed.groupBy("shard_id", "block")
        .agg(first_message.alias("first"), last_message.alias("last"))
        .select(
            "shard_id",
            F.lag("last").over(Window.partitionBy("shard_id").orderBy("block")),
            "first",
        )
    )
    return (
        within_block_pairs.union(cross_block_pairs)
        .where("upper.msg_offset - lower.msg_offset > 1")
        .selectExpr(
            "shard_id",
            "lower.msg_offset + 1 AS first_missing",
            "upper.msg_offset - 1 AS last_missing",
            "upper.msg_offset - lower.msg_offset - 1 AS missing_count",
            "lower.sent_at AS sent_before",
            "upper.sent_at AS sent_after",
        )
    )


def compute_lateness(decoded: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Compute per-shard lateness statistics, relative to the running maximum transaction time in offset order."""
    event_times = _with_block(
        checkpoint_rows(
            decoded.where(is_finite("txn_time")).select(*MESSAGE_POSITION, "txn_time")
        ),
        block_bits,
    )
    preceding_blocks_window = (
        Window.partitionBy("shard_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_times = (
        event_times.groupBy("shard_id", "block")
        .agg(F.max("txn_time").alias("newest"))
        .select(
            "shard_id",
            "block",
            F.max("newest").over(preceding_blocks_window).alias("carried"),
        )
    )
    block_window = (
        Window.partitionBy("shard_id", "block")
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max_time = F.greatest("carried", F.max("txn_time").over(block_window))
    delay = F.col("delay")
    return (
        event_times.join(preceding_max_times, ["shard_id", "block"])
        .withColumn("delay", running_max_time - F.col("txn_time"))
        .groupBy("shard_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay > 0).alias("late"),
            F.count_if(delay > MINUTE).alias("late_over_minute"),
            F.count_if(delay > HOUR).alias("late_over_hour"),
            F.max(delay).alias("max_delay"),
            F.avg(delay).alias("avg_delay"),
        )
    )


def _with_block(messages: DataFrame, block_bits: int) -> DataFrame:
    return messages.withColumn("block", F.shiftright("msg_offset", block_bits))
