"""Detect bursts: flagged transactions with the same amount in quick succession, typical of card testing.

Spark's session windows would either need a watermark, which drops late messages, or rewrite every session in every
batch. Instead, the output table holds the state, and each micro-batch upserts only new, extended or merged bursts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.verdicts import has_alert_key, is_flagged
from cardsieve.schema import MINUTE
from cardsieve.sources.keyed_table import KeyedTable
from cardsieve.streaming.running import start_foreach_batch

MAX_GAP_SECONDS = 10 * MINUTE

_SCHEMA = "amount double, first_time double, last_time double, alerts bigint, max_probability double"


def start_burst_detection(
    scored: DataFrame,
    output: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    max_gap: float = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts bursts into ``output``. A gap of more than ``max_gap`` seconds ends a burst."""
    table = _incident_table(scored.sparkSession, output)
    table.claim(checkpoint_dir)

    def upsert_batch(flagged: DataFrame, batch_id: int) -> None:
        existing_bursts = table.read(
            lambda versions: filter_affected_bursts(versions, flagged, max_gap)
        ).where(F.col("alerts").isNotNull())
        table.upsert(compute_burst_updates(existing_bursts, flagged, max_gap), batch_id)

    flagged = scored.where(is_flagged() & has_alert_key()).select(
        "amount", "txn_time", "fraud_probability"
    )
    return start_foreach_batch(flagged, upsert_batch, checkpoint_dir, trigger_interval)


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    return _incident_table(spark, output).read().where(F.col("alerts").isNotNull())


def filter_affected_bursts(
    versions: DataFrame, flagged: DataFrame, max_gap: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the stored burst versions that match a flagged amount and lie within ``max_gap`` of its time range.

    A burst only grows until a tombstone (null values) marks it as merged. Tombstones are retained so that merged
    bursts do not reappear.
    """
    time_ranges = flagged.groupBy(F.col("amount").alias("flagged_amount")).agg(
        F.min("txn_time").alias("earliest"), F.max("txn_time").alias("latest")
    )
    gap = F.greatest(
        F.col("first_time") - F.col("latest"), F.col("earliest") - F.col("last_time")
    )
    return versions.join(
        time_ranges,
        (F.col("amount") == F.col("flagged_amount")) & (gap <= max_gap),
        "left_semi",
    )


def compute_burst_updates(
    existing_bursts: DataFrame, flagged: DataFrame, max_gap: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the bursts changed by new flagged rows, with tombstones (null values) for those merged into another.

    Rows are pre-aggregated into time buckets of ``max_gap`` seconds, within which they always belong to one burst.
    Even for a hot amount, the window then processes at most one new and one existing row per bucket.
    """
    bucket_start = F.col("txn_time") - F.pmod("txn_time", F.lit(float(max_gap)))
    new_bursts = flagged.groupBy(
        "amount", F.rint(bucket_start / max_gap).alias("slot")
    ).agg(
        F.min("txn_time").alias("first_time"),
        F.max("txn_time").alias("last_time"),
        F.count("*").alias("alerts"),
        F.max("fraud_probability").alias("max_probability"),
    )
    intervals = existing_bursts.unionByName(new_bursts, allowMissingColumns=True)

    amount_window = Window.partitionBy("amount").orderBy("first_time", "slot")
    gap = F.col("first_time") - F.max("last_time").over(
        amount_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy("amount", "burst_no")
    aggregations = {"last_time": F.max, "alerts": F.sum, "max_probability": F.max}
    return (
        intervals.withColumn("opens", F.coalesce(gap > max_gap, F.lit(True)))
        .withColumn("burst_no", F.count_if("opens").over(amount_window))
        .withColumn("changed", F.count("slot").over(burst_window) > 0)
        .withColumns(
            {
                name: F.when(F.col("opens"), agg_fn(name).over(burst_window))
                for name, agg_fn in aggregations.items()
            }
        )
        .where("changed AND (opens OR slot IS NULL)")
        .select("amount", "first_time", *aggregations)
    )


def _incident_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _SCHEMA, ["amount", "first_time"])
