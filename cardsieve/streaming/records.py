"""Append-only sinks for the message stream. Spark's file sink guarantees exactly-once writes, even across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.values import utc_date
from cardsieve.operators.alerts import select_alerts
from cardsieve.operators.keys import salt
from cardsieve.operators.messages import decode_messages
from cardsieve.operators.scoring import Model, score_or_null
from cardsieve.schema import (
    ALERT_SCHEMA,
    MESSAGE_POSITION,
    MESSAGE_SCHEMA,
    TXN_COLUMNS,
    TXN_SCHEMA,
)
from cardsieve.sources.published import PublishedFolder
from cardsieve.streaming.running import start


def start_parquet_sink(
    df: DataFrame,
    output: str,
    progress: str,
    every: str | None = None,
    folders: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table, partitioned by the ``folders`` columns.

    ``progress`` is the checkpoint directory and ``every`` is the trigger interval. The sink skips batch IDs it has
    already committed, so writing to the same table from a different checkpoint is rejected.
    """
    PublishedFolder(df.sparkSession, output).claim(progress)
    writer = df.writeStream.format("parquet").option("path", output)
    return start(writer.partitionBy(*folders) if folders else writer, progress, every)


def start_archive(
    messages: DataFrame,
    model: Model,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write scored messages to ``area=archive`` and the rest, with their raw payloads, to ``area=quarantine``.

    Both areas are partitioned by ``sent_date``. They share a sink, so they are written in one pass and one commit.
    """
    is_unscored = F.col("fraud_probability").isNull()
    records = score_or_null(decode_messages(messages), model).select(
        *MESSAGE_POSITION,
        "sent_at",
        F.when(is_unscored, F.col("payload")).alias("payload"),
        *TXN_COLUMNS,
        "fraud_probability",
        "prediction",
        F.when(is_unscored, "quarantine").otherwise("archive").alias("area"),
        utc_date("sent_at").alias("sent_date"),
    )
    return start_parquet_sink(
        records, output, progress, every, folders=["area", "sent_date"]
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read both archived and quarantined messages, distinguished by the ``quarantined`` flag."""
    schema = f"{MESSAGE_SCHEMA}, {TXN_SCHEMA}, fraud_probability double, prediction double, area string, sent_date date"
    records = spark.read.schema(schema).parquet(output)
    return records.withColumn("quarantined", F.col("area") == "quarantine").drop("area")


def start_notifications(
    scored: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append one notification per distinct alert payload, in the batch where it first appears.

    State retains a SHA-256 digest per notification indefinitely, since duplicates can arrive at any time. Streaming
    deduplication has no map-side combine, so a salted first stage reduces skew from frequently repeated payloads.
    """
    alerts = select_alerts(scored, *MESSAGE_POSITION, "payload")
    notifications = (
        alerts.withColumns(
            {
                "digest": F.unhex(F.sha2("payload", 256)),
                "salt": salt(alerts, *MESSAGE_POSITION),
            }
        )
        .drop("payload")
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .drop("digest", "salt")
    )
    return start_parquet_sink(notifications, output, progress, every)


def read_notifications(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        f"shard_id bigint, msg_offset bigint, {ALERT_SCHEMA}"
    ).parquet(output)
