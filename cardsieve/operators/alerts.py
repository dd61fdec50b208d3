"""Generate alerts, then deduplicate and merge them by key (txn_time, amount).

Each merge is one union and one aggregation. This needs a single shuffle, and partial aggregation means each task
emits a hot key only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import has_alert_key, is_alert, is_flagged
from cardsieve.operators.keys import get_max_row_per_key
from cardsieve.schema import ALERT_COLUMNS, ALERT_KEY, ALERT_VALUES

PREVIEW_ROWS = 20


def select_alerts(scored: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the scored rows predicted or labelled as fraud, with only ``extra_cols`` and the five alert columns."""
    return scored.where(is_alert()).select(*extra_cols, *ALERT_COLUMNS)


def get_latest_alerts(alerts: DataFrame, *order_cols: str) -> DataFrame:
    """Return the latest alert per key by ``order_cols``, breaking ties by highest values. Drop alerts without a key."""
    return get_max_row_per_key(
        alerts.where(has_alert_key()), ALERT_KEY, [*order_cols, *ALERT_VALUES]
    ).select(*ALERT_COLUMNS)


def compact_writes(writes: DataFrame) -> DataFrame:
    """Return each key's latest write and its ``write_count``. The result can be compacted again with further writes."""
    weight = (
        F.coalesce("write_count", F.lit(1))
        if "write_count" in writes.columns
        else F.lit(1)
    )
    latest_writes = get_max_row_per_key(
        writes.where(has_alert_key()),
        ALERT_KEY,
        ["batch_id", *ALERT_VALUES],
        F.sum(weight).alias("write_count"),
    )
    return latest_writes.select(*ALERT_COLUMNS, "batch_id", "write_count")


def merge_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert the writes into the stored alerts, adding each key's ``merge_result``: inserted, updated or kept."""
    combined = writes.where(has_alert_key()).unionByName(
        stored, allowMissingColumns=True
    )
    is_stored_row = F.col("batch_id").isNull()
    was_stored = F.bool_or(is_stored_row).alias("was_stored")
    merged = get_max_row_per_key(
        combined, ALERT_KEY, ["batch_id", *ALERT_VALUES], was_stored
    )
    result = (
        F.when(is_stored_row, "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*ALERT_COLUMNS, result.alias("merge_result"))


def merge_rescored(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Merge rescored history into the stored alerts, with ``merge_result`` inserted, updated, deleted or kept.

    For each key, the alert with the highest ``txn_id`` is used. A stored key is marked deleted if it has scored rows
    and none is an alert, or kept if it has no scored rows. Both cases return the stored values.
    """
    incoming = scored.where(has_alert_key()).select(
        *ALERT_KEY,
        F.when(is_alert(), F.struct("txn_id", *ALERT_VALUES)).alias("new"),
        F.lit(True).alias("scored"),
    )
    existing = stored.select(*ALERT_KEY, F.struct(*ALERT_VALUES).alias("old"))
    merged = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*ALERT_KEY)
        .agg(*(F.max(name).alias(name) for name in ("new", "old", "scored")))
    )
    has_new = F.col("new").isNotNull()
    has_old = F.col("old").isNotNull()
    values = (
        F.when(has_new, F.col("new")[name]).otherwise(F.col("old")[name]).alias(name)
        for name in ALERT_VALUES
    )
    result = (
        F.when(has_new & has_old, "updated")
        .when(has_new, "inserted")
        .when(F.col("scored"), "deleted")
    )
    return merged.where(has_new | has_old).select(
        *ALERT_KEY, *values, result.otherwise("kept").alias("merge_result")
    )


def build_alert_history(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each key's values; ``to_batch`` is exclusive."""
    key_window = Window.partitionBy(*ALERT_KEY).orderBy("batch_id")
    values = F.struct(*ALERT_VALUES)
    changes = (
        _deduplicate_batch_writes(writes.where(has_alert_key()))
        .withColumn("changed", ~values.eqNullSafe(F.lag(values).over(key_window)))
        .where("changed")
    )
    return changes.select(
        *ALERT_KEY,
        F.row_number().over(key_window).alias("version_no"),
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(key_window).alias("to_batch"),
        *ALERT_VALUES,
    )


def compute_feed_changes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Count the keys added to, removed from and updated in the feed per batch, along with the resulting feed size.

    Each write is compared with the previous write for its key, so no table snapshots are rebuilt. The stored rows
    act as a batch with a null id, which sorts first.
    """
    key_window = Window.partitionBy(*ALERT_KEY).orderBy("batch_id")
    feed_entry = F.when(
        has_alert_key() & is_flagged(), F.struct("fraud_probability", "clazz")
    )
    transitions = _deduplicate_batch_writes(
        writes.unionByName(stored.where(is_flagged()), allowMissingColumns=True)
    ).select(
        "batch_id",
        feed_entry.alias("after"),
        F.lag(feed_entry).over(key_window).alias("before"),
    )
    before, after = F.col("before"), F.col("after")
    batches = transitions.groupBy("batch_id").agg(
        F.count_if(before.isNull() & after.isNotNull()).alias("entered"),
        F.count_if(before.isNotNull() & after.isNull()).alias("withdrawn"),
        F.count_if(before != after).alias("revised"),
    )
    # The unpartitioned window is safe because there is only one row per batch.
    feed_size = F.sum(F.col("entered") - F.col("withdrawn")).over(
        Window.orderBy("batch_id")
    )
    return batches.withColumn("feed_size", feed_size).where(
        F.col("batch_id").isNotNull()
    )


def preview_batches(writes: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top ``limit`` alerts of each batch by fraud probability, with the batch's row count.

    Spark also applies the rank limit before the shuffle, so even a huge batch shuffles only ``limit`` rows per task.
    """
    risk_window = Window.partitionBy("batch_id").orderBy(
        F.desc("fraud_probability"), *ALERT_KEY, "prediction", "clazz"
    )
    top_alerts = writes.withColumn("row_no", F.row_number().over(risk_window)).where(
        F.col("row_no") <= limit
    )
    batch_sizes = writes.groupBy("batch_id").agg(F.count("*").alias("batch_rows"))
    return top_alerts.join(batch_sizes, "batch_id").select(
        "batch_id", "row_no", "batch_rows", *ALERT_COLUMNS
    )


def estimate_key_growth(writes: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count writes per batch and estimate per-batch and cumulative distinct keys, with about 1% error by default.

    Only HyperLogLog sketches are shuffled, and the final window processes one sketch per batch.
    """
    key_hash = F.xxhash64(*(F.col(name) + 0.0 for name in ALERT_KEY))
    batches = (
        writes.where(has_alert_key())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("writes"),
            F.hll_sketch_agg(key_hash, precision_bits).alias("batch_keys"),
        )
        .withColumn(
            "keys_so_far",
            F.hll_union_agg("batch_keys").over(Window.orderBy("batch_id")),
        )
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on input order, while a merged one's does not.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name))
        for name in ("batch_keys", "keys_so_far")
    }
    return batches.withColumns(estimates)


def _deduplicate_batch_writes(writes: DataFrame) -> DataFrame:
    """Keep one write per key and batch, so a window partitioned by key never has more rows than there are batches."""
    return get_max_row_per_key(writes, [*ALERT_KEY, "batch_id"], ALERT_VALUES)
