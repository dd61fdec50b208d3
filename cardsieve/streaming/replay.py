"""Replay historical data into a stream in ordered, bounded batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.messages import decode_messages, encode_messages
from cardsieve.schema import ARRIVAL_ORDER, TXN_COLUMNS, TXN_SCHEMA
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.running import start


def replay_history(txns: DataFrame, topic: FolderTopic) -> None:
    """Publish transactions in ``txn_id`` order, one parallel write per batch. Subscribers receive the same batches."""
    with topic.batches(txns.select("txn_id", *TXN_COLUMNS), "txn_id") as batch_readers:
        for read_batch in batch_readers:
            topic.publish(encode_messages(read_batch()))


def replay_messages(messages: DataFrame, topic: FolderTopic) -> None:
    """Replay stored topic records unchanged and in send order, batched as in ``replay_history``."""
    with topic.batches(messages, *ARRIVAL_ORDER) as batch_readers:
        for read_batch in batch_readers:
            topic.append(read_batch())


def start_recorder(
    messages: DataFrame,
    output: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each message's decoded transaction with the ``batch_no`` of its micro-batch."""
    folder = PublishedFolder(messages.sparkSession, output)
    folder.claim(checkpoint_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder.add_batch(
            batch_id,
            txns=batch.select(F.lit(batch_id).cast("bigint").alias("batch_no"), "*"),
        )

    return start(
        decode_messages(messages)
        .select(*TXN_COLUMNS)
        .writeStream.foreachBatch(write_batch),
        checkpoint_dir,
        trigger_interval,
    )


def read_recorded(spark: SparkSession, output: str) -> DataFrame:
    return PublishedFolder(spark, output).read_batches(
        "txns", f"batch_no bigint, {TXN_SCHEMA}"
    )
