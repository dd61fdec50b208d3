"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources.files import HadoopFileSystem, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. If none is configured, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="cardsieve-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a folder in shared storage. When used as a context manager, it is deleted on exit."""
    root = get_shared_root(spark)
    return HadoopFileSystem(spark, root).new_folder(root, prefix)


def result_folder(spark: SparkSession, prefix: str) -> str:
    """Create a persistent folder in shared storage for output that backs a returned DataFrame."""
    return create_scratch_folder(spark, prefix).path


def create_session_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder for intermediate tables backing a returned DataFrame. It is deleted when Spark exits."""
    folder = create_scratch_folder(spark, prefix)
    folder.remove_at_exit()
    return folder.path


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to shared storage, preserving their partitioning and order."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str) -> DataFrame:
    """Materialize the rows as a new Parquet table and read it back. Faster than ``checkpoint_rows`` for wide rows."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
