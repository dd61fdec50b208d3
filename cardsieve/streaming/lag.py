"""Instrumented scorer that records throughput, consumer lag and alert latency.

Supports folder topics only. For Kafka, Spark's own progress reports already include the offset lag.
"""

import time
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.verdicts import has_alert_key, is_alert
from cardsieve.operators.alerts import select_alerts
from cardsieve.operators.messages import decode_messages
from cardsieve.operators.scoring import Model, score_or_null
from cardsieve.schema import ALERT_COLUMNS, ARRIVAL_ORDER
from cardsieve.sources.alert_store import AlertStore
from cardsieve.sources.published import PublishedFolder
from cardsieve.sources.scratch import checkpoint_rows
from cardsieve.sources.tables import create_small_dataframe
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.running import start_foreach_batch
from cardsieve.streaming.scorer import store_alerts

_SCHEMA = (
    "batch_no bigint, shard_id bigint, messages bigint, skipped bigint, stored_alerts bigint, consumed bigint, "
    "backlog bigint, batch_seconds double, messages_per_second double, avg_alert_delay double, "
    "max_alert_delay double"
)


def start_monitored_scorer(
    spark: SparkSession,
    topic: FolderTopic,
    model: Model,
    table: AlertStore,
    output: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    recount_seconds: float = 30,
) -> StreamingQuery:
    """Score the topic into ``table`` and append per-shard metrics to ``output`` after each micro-batch.

    ``consumed`` and ``backlog`` count the shard's read and unread messages. The topic is scanned for new files at
    most every ``recount_seconds``; between scans the backlog only decreases. Alert delay is measured in seconds from
    when the message's file was written to the topic until the alert is stored, regardless of ``sent_at``.
    """
    metrics_folder = PublishedFolder(spark, output)
    metrics_folder.claim(checkpoint_dir)
    table.claim(checkpoint_dir)
    backlog = _Backlog(spark, topic, recount_seconds)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        started_at = time.time()
        store_alerts(select_alerts(batch, *ARRIVAL_ORDER), batch_id, table)
        stored_at = time.time()

        is_stored = is_alert() & has_alert_key()
        delay = F.when(is_stored, stored_at - F.col("arrived_ms") / 1000)
        shard_metrics = batch.groupBy("shard_id").agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("prediction").isNull()).alias("skipped"),
            F.count_if(is_stored).alias("stored_alerts"),
            F.avg(delay).alias("avg_alert_delay"),
            F.max(delay).alias("max_alert_delay"),
        )
        previous_metrics = metrics_folder.read(
            "readings", _SCHEMA, islice(metrics_folder.commits(), 1)
        )
        metrics = (
            backlog.after(batch)
            .join(previous_metrics.select("shard_id", "consumed"), "shard_id", "full")
            .join(shard_metrics, "shard_id", "full")
            .fillna(0, ["backlog", "consumed", "messages", "skipped", "stored_alerts"])
            .withColumns(
                {
                    "batch_no": F.lit(batch_id).cast("bigint"),
                    "consumed": F.col("consumed") + F.col("messages"),
                    "batch_seconds": F.lit(stored_at - started_at),
                    "messages_per_second": F.col("messages") / (stored_at - started_at),
                }
            )
        )
        metrics_folder.add_batch(batch_id, readings=metrics)

    scored = score_or_null(
        decode_messages(_with_arrival_time(topic.subscribe(spark))), model
    )
    return start_foreach_batch(
        scored.select(*ARRIVAL_ORDER, *ALERT_COLUMNS, "file", "arrived_ms"),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def read_lag_metrics(spark: SparkSession, output: str) -> DataFrame:
    return PublishedFolder(spark, output).read_batches("readings", _SCHEMA)


def _with_arrival_time(messages: DataFrame) -> DataFrame:
    arrival_ms = F.unix_millis("_metadata.file_modification_time")
    return messages.select(
        "*",
        F.xxhash64("_metadata.file_path").alias("file"),
        arrival_ms.alias("arrived_ms"),
    )


class _Backlog:
    """Tracks pending message counts per file, retaining only unread files."""

    def __init__(self, spark: SparkSession, topic: FolderTopic, recount_seconds: float):
        self._spark = spark
        self._topic = topic
        self._recount_seconds = recount_seconds
        self._due = time.monotonic()
        self._waiting = create_small_dataframe(
            spark, [], "shard_id bigint, count bigint"
        )

    def after(self, batch: DataFrame) -> DataFrame:
        """Return the per-shard backlog after ``batch``.

        Files are read oldest first, so any file older than the batch's newest has already been consumed.
        """
        latest_arrival_ms = batch.agg(F.max("arrived_ms")).first()[0]
        if latest_arrival_ms is not None:
            if time.monotonic() >= self._due:
                messages = _with_arrival_time(self._topic.read(self._spark))
                self._waiting = messages.groupBy(
                    "file", "arrived_ms", "shard_id"
                ).count()
                self._due = time.monotonic() + self._recount_seconds
            candidate_files = self._waiting.where(
                F.col("arrived_ms") >= latest_arrival_ms
            )
            self._waiting = checkpoint_rows(
                candidate_files.join(
                    batch.select("file").distinct(), "file", "left_anti"
                )
            )
        return self._waiting.groupBy("shard_id").agg(F.sum("count").alias("backlog"))
