"""Running summaries of the scored stream, each stored in a keyed table.

These are streaming aggregations in update mode: tasks pre-aggregate, and each micro-batch upserts only the periods
it changed. No watermark is set, so late messages are always counted. State holds one row per period, so it grows
with the time range covered rather than with message volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.values import is_finite, period_no, sum_where, utc_date
from cardsieve.functions.verdicts import (
    PROBABILITY_BINS,
    count_outcomes,
    is_flagged,
    is_high_risk,
    probability_bin,
)
from cardsieve.schema import HOUR, MINUTE
from cardsieve.session import changed_setting
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.sources.published import PublishedFolder
from cardsieve.streaming.running import start

# Every state partition writes files in every micro-batch, and a few partitions suffice for a few thousand periods.
STATE_PARTITIONS_SETTING = "spark.cardsieve.summaryStatePartitions"
STATE_PARTITIONS = 4

# Sentinel keys for times whose window start would overflow a 64-bit integer.
TOO_EARLY, TOO_LATE = -(2**63), 2**63 - 1


def compute_hourly_metrics(scored: DataFrame) -> DataFrame:
    """Aggregate volume, classification outcomes and mean fraud probability per hour of transaction time."""
    return (
        scored.where(is_finite("txn_time"))
        .groupBy(period_no(HOUR).alias("hour_no"))
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_flagged()).alias("flagged"),
            *count_outcomes("caught", "false_alarms", "missed"),
            F.avg("fraud_probability").alias("avg_probability"),
        )
    )


def compute_sliding_alert_rate(
    scored: DataFrame, slide_seconds: int = 10 * MINUTE, slides_per_window: int = 6
) -> DataFrame:
    """Compute the flagged rate and amount over transaction-time windows that start every ``slide_seconds``.

    A finite time that would overflow a 64-bit window start is counted once, under ``TOO_EARLY`` or ``TOO_LATE``.
    """
    window_starts = F.array(
        *(
            (period_no(slide_seconds) - offset) * slide_seconds
            for offset in range(slides_per_window)
        )
    )
    in_range = F.abs("txn_time") < 2.0**63 - 2 * slide_seconds * slides_per_window
    overflow_window = F.array(
        F.when(F.col("txn_time") < 0, TOO_EARLY).otherwise(TOO_LATE)
    )
    return (
        scored.where(is_finite("txn_time"))
        .withColumn(
            "window_start",
            F.explode(F.when(in_range, window_starts).otherwise(overflow_window)),
        )
        .groupBy("window_start")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_flagged()).alias("flagged"),
            F.count_if(is_high_risk()).alias("high_risk_count"),
            F.avg("prediction").alias("flagged_rate"),
            sum_where(is_flagged(), "amount").alias("flagged_amount"),
        )
    )


def compute_score_distribution(scored: DataFrame) -> list[float] | None:
    """Return the fraction of rows in each probability bin, or None if the input is empty."""
    counts = dict(scored.groupBy(probability_bin()).count().collect())
    return (
        [
            counts.get(bin_no, 0) / sum(counts.values())
            for bin_no in range(PROBABILITY_BINS)
        ]
        if counts
        else None
    )


def compute_score_drift(
    scored: DataFrame, baseline: Sequence[float] | None
) -> DataFrame:
    """Compute the total variation distance between each UTC send date's score distribution and ``baseline``.

    ``baseline`` is the output of ``compute_score_distribution``.
    """
    distance = F.lit(None).cast("double")
    if baseline:
        distribution = [
            F.count_if(probability_bin() == bin_no) / F.count("*")
            for bin_no in range(PROBABILITY_BINS)
        ]
        distance = (
            sum(
                F.abs(observed - expected)
                for observed, expected in zip(distribution, baseline)
            )
            / 2
        )
    by_date = scored.groupBy(utc_date("sent_at").alias("sent_date"))
    return by_date.agg(F.count("*").alias("scored"), distance.alias("distance"))


def start_summary_stream(
    summary: DataFrame,
    output: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts one of this module's streaming aggregations into ``output``."""
    table = _summary_table(summary, output)
    table.claim(checkpoint_dir)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.folder.has_batch(batch_id):
            # The batch was written just before a crash. It must still be evaluated for Spark to commit its state.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, batch_id)

    num_partitions = summary.sparkSession.conf.get(
        STATE_PARTITIONS_SETTING, str(STATE_PARTITIONS)
    )
    with changed_setting(
        summary.sparkSession, "spark.sql.shuffle.partitions", num_partitions
    ):
        return start(
            summary.writeStream.outputMode("update").foreachBatch(upsert_batch),
            checkpoint_dir,
            trigger_interval,
        )


def read_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the current snapshot of a summary. Raises if no micro-batch has been written yet."""
    return _summary_table(
        PublishedFolder(spark, output).read("rows").drop("precedence"), output
    ).read()


def _summary_table(summary: DataFrame, path: str) -> KeyedTable:
    """Return a table with the schema of ``summary``, keyed by its first column."""
    return KeyedTable(
        summary.sparkSession,
        path,
        summary.schema.toNullable().toDDL(),
        summary.columns[:1],
    )
