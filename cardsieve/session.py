"""Recommended Spark settings for these jobs. None affects results, so the library works in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced DataFrame checkpoints so that long-running streams do not fill shared storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keep streaming state in RocksDB instead of on the heap, and checkpoint only the changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

TUNING_SETTINGS = {
    # Whole-stage codegen over a transaction's 30 columns emits a method so large that JIT warm-up takes seconds.
    # Unfused operators reach the same speed much sooner. Narrower operators, such as aggregations, stay fused.
    "spark.sql.codegen.maxFields": "24",
    # Parsing 1 MB of compressed messages takes far longer than opening a file, so it justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    name: str = "cardsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` normally come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    return apply_default_settings(spark, {**STATE_STORE_SETTINGS, **TUNING_SETTINGS})


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply defaults without overriding settings already configured on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a setting within a ``with`` block. Streams started in the block retain the override."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
