"""Helpers for starting streaming queries and awaiting their termination.

Every query takes a checkpoint directory, so a restart resumes where the previous run stopped, and a trigger
interval. With an interval such as "3 seconds" the query runs until stopped. With None it processes all available
data in bounded micro-batches and then terminates.
"""

import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsieve.sources.scratch import cached, create_scratch_folder

log = logging.getLogger(__name__)

_POLL_SECONDS = 5


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, caching each micro-batch so ``process_batch`` can reuse it without recomputing."""

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(batch, batch_id)

    return start(
        df.writeStream.foreachBatch(process_cached_batch),
        checkpoint_dir,
        trigger_interval,
    )


def await_completion(query: StreamingQuery) -> Counter:
    """Await termination, log each micro-batch's observed metrics and return their totals. Query errors propagate."""
    totals: Counter = Counter()
    last_batch_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and progress.observedMetrics:
                    last_batch_id = progress.batchId
                    for metrics in progress.observedMetrics.values():
                        log.info("Batch %d: %s", last_batch_id, metrics.asDict())
                        totals.update(metrics.asDict())
    finally:
        query.stop()
    return totals


def run_once(
    spark: SparkSession, start_query: Callable[[str], StreamingQuery]
) -> Counter:
    """Run a finite, non-resumable query with a temporary checkpoint in shared scratch storage."""
    with create_scratch_folder(spark, "progress") as checkpoint_dir:
        return await_completion(start_query(checkpoint_dir))
