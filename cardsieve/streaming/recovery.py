"""Fault-injection test, run on real cluster storage, of scorer recovery from a crash between write and commit."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.scoring import Model
from cardsieve.schema import MESSAGE_POSITION
from cardsieve.sources.alert_store import AlertTable
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.running import await_completion
from cardsieve.streaming.scorer import start_scorer

_RECOVERY_TEST_BATCHES = 4


class CrashingAlertTable(AlertTable):
    """An alert table that fails the query after writing ``last_batch``, before Spark can commit that batch."""

    def __init__(self, spark: SparkSession, path: str, last_batch: int):
        super().__init__(spark, path)
        self.last_batch = last_batch
        self.crashed = False

    def write_batch(self, alerts: DataFrame, batch_id: int, precedence: Column) -> None:
        super().write_batch(alerts, batch_id, precedence)
        if batch_id == self.last_batch:
            self.crashed = True
            raise InterruptedError(f"Planned stop after writing batch {batch_id}")


def restart_drill(messages: DataFrame, model: Model, table: AlertTable) -> None:
    """Score stored messages into ``table`` in about four batches, with an injected crash and a restart.

    The scorer fails when its second batch is written but uncommitted and the third is still unread. The remaining
    messages arrive while it is down. The final table must match that of an uninterrupted run.
    """
    spark = messages.sparkSession
    with create_scratch_folder(spark, "restart-drill") as scratch_dir:
        topic = FolderTopic.for_replay(
            messages, f"{scratch_dir}/topic", _RECOVERY_TEST_BATCHES
        )
        checkpoint_dir = f"{scratch_dir}/progress"
        is_late = (
            F.pmod(F.xxhash64(*MESSAGE_POSITION), F.lit(_RECOVERY_TEST_BATCHES)) == 0
        )
        topic.append(messages.where(~is_late))
        initial_file_count = len(topic.read(spark).inputFiles())
        crashing_table = CrashingAlertTable(
            spark,
            table.folder.root,
            int(initial_file_count > 2 * topic.files_per_batch),
        )
        try:
            await_completion(
                start_scorer(
                    topic.subscribe(spark), model, crashing_table, checkpoint_dir
                )
            )
        except StreamingQueryException:
            if not crashing_table.crashed:
                raise
        topic.append(messages.where(is_late))
        await_completion(
            start_scorer(topic.subscribe(spark), model, table, checkpoint_dir)
        )
