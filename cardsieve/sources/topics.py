"""The transaction topic, backed by Kafka or by a directory of Parquet files with the same records.

Both are read as (shard_id, msg_offset, sent_at, payload), and both publish the ``payload`` column without a key.
"""

import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.ordering import with_row_number
from cardsieve.schema import MESSAGE_SCHEMA
from cardsieve.sources.files import HadoopFileSystem
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.tables import stream_table

BATCH_MESSAGES_PER_CORE = 1_000_000
MIN_FILE_MESSAGES = 2_000
MAX_FILE_MESSAGES = 1_000_000
_TASK_BITS = 21


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` override the defaults set here."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Publish from all executors and block until the brokers have acknowledged every message."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
            **self.options,
        }
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return self.as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read_options(self, cores: int) -> dict[str, str]:
        """Return options to read from the earliest offsets in bounded batches, splitting hot shards across cores."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * cores),
            "minPartitions": str(cores),
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "bigint(`partition`) AS shard_id",
            "`offset` AS msg_offset",
            "`timestamp` AS sent_at",
            "value AS payload",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with at most ``files_per_batch`` files per batch and ``file_messages`` rows per file."""

    path: str
    files_per_batch: int | None = None
    file_messages: int = MAX_FILE_MESSAGES

    @classmethod
    def at(cls, address: str) -> "FolderTopic":
        """Create a topic from a directory path. A suffix such as ``?files_per_batch=8`` limits the micro-batch size."""
        path, _, files_per_batch = address.partition("?files_per_batch=")
        return cls(path, int(files_per_batch) if files_per_batch else None)

    @property
    def address(self) -> str:
        return (
            f"{self.path}?files_per_batch={self.files_per_batch}"
            if self.files_per_batch
            else self.path
        )

    @classmethod
    def with_batch_size(
        cls, spark: SparkSession, path: str, batch_size: int
    ) -> "FolderTopic":
        """Create a topic whose micro-batches contain at most ``batch_size`` of the messages published through it."""
        if batch_size < 1:
            raise ValueError("The batch size must be at least 1")
        parallelism = min(
            spark.sparkContext.defaultParallelism, batch_size // MIN_FILE_MESSAGES
        )
        files_per_batch = max(parallelism, math.ceil(batch_size / MAX_FILE_MESSAGES))
        return cls(path, files_per_batch, batch_size // files_per_batch)

    @classmethod
    def for_replay(cls, df: DataFrame, path: str, batches: int) -> "FolderTopic":
        """Create a topic sized to replay ``df`` in about ``batches`` micro-batches, or more if they are too large."""
        spark = df.sparkSession
        max_batch_size = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return cls.with_batch_size(
            spark, path, min(math.ceil(df.count() / batches) or 1, max_batch_size)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the payloads. Each task writes its own shard, identified by the current time and partition ID."""
        base_shard_id = time.time_ns() // 1_000_000 << _TASK_BITS
        records = messages.select(
            (F.spark_partition_id().cast("bigint") + base_shard_id).alias("shard_id"),
            F.monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            "payload",
        )
        self.append(records)

    def append(self, records: DataFrame) -> None:
        """Append complete topic records by writing to a hidden staging directory and committing with one rename."""
        fs = HadoopFileSystem(records.sparkSession, self.path)
        with fs.new_folder(self.path, "_staged") as staging_dir:
            records.write.option("maxRecordsPerFile", self.file_messages).parquet(
                f"{staging_dir}/files"
            )
            fs.move(
                f"{staging_dir}/files",
                f"{self.path}/{time.time_ns()}-{uuid.uuid4().hex}",
            )

    @contextmanager
    def batches(
        self, df: DataFrame, *order_by: str
    ) -> Iterator[list[Callable[[], DataFrame]]]:
        """Split ``df``, sorted by ``order_by``, into this topic's micro-batches and yield a list of batch readers.

        Subscribers read the oldest files first, but files from the same write are unordered. Each batch therefore has
        one partition per micro-batch file, so appending the batches sequentially preserves their order and boundaries.
        """
        if not self.files_per_batch:
            raise ValueError("Only a topic with a batch size can keep an order")
        spark = df.sparkSession
        batch_size = self.files_per_batch * self.file_messages
        numbered = with_row_number(df, "_no", *order_by)

        def read_batch(path: str) -> DataFrame:
            file_no = F.expr(f"int((_no - 1) % {batch_size} div {self.file_messages})")
            batch = (
                spark.read.schema(numbered.schema)
                .parquet(path)
                .repartitionById(self.files_per_batch, file_no)
            )
            return batch.sortWithinPartitions("_no").drop("_no")

        with create_scratch_folder(spark, "batches") as scratch_dir:
            batched = numbered.withColumn(
                "batch", F.expr(f"(_no - 1) div {batch_size}")
            )
            batched.write.parquet(f"{scratch_dir}/cut", partitionBy="batch")
            num_batches = sum(
                name.startswith("batch=")
                for name in HadoopFileSystem(spark, scratch_dir).names(
                    f"{scratch_dir}/cut"
                )
            )
            yield [
                partial(read_batch, f"{scratch_dir}/cut/batch={batch_no}")
                for batch_no in range(num_batches)
            ] or [lambda: df]

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_table(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch, nested=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name?option=value``, otherwise a ``FolderTopic``."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic.at(address)
