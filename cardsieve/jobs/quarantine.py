"""Audit and quarantine the messages that the scorer would drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.messages import decode_messages, message_outcome
from cardsieve.operators.topic_audit import count_outcomes
from cardsieve.schema import MESSAGE_POSITION
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import checkpoint_rows


def audit_messages(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine every non-``ok`` message with its payload and outcome, and return the counts of all outcomes.

    Messages are decoded once and checkpointed. Only rejected messages retain their payload.
    """
    is_rejected = F.col("outcome") != "ok"
    outcomes_df = checkpoint_rows(
        decode_messages(messages)
        .withColumn("outcome", message_outcome())
        .select(
            *MESSAGE_POSITION,
            "sent_at",
            F.when(is_rejected, F.col("payload")).alias("payload"),
            "outcome",
            "clazz"
        )
    )
    PublishedFolder(messages.sparkSession, quarantine_path).replace(
        rows=outcomes_df.where(is_rejected)
    )
    return count_outcomes(outcomes_df)
