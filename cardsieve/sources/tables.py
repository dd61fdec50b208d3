"""Batch and streaming readers for the Parquet tables in a data directory."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.schema import TABLE_SCHEMAS
from cardsieve.sources.files import HadoopFileSystem

BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream a Parquet table's existing and new files, oldest first. ``nested`` enables recursive file lookup.

    Micro-batches are limited to ``files_per_batch`` files if set, otherwise to ``BATCH_BYTES_PER_CORE`` per core.
    """
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=nested
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return reader.parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fixed-size data such as model parameters, coalesced so it is written as one file."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*records)) or [()] * len(struct)
    table = pa.table([pa.array(values) for values in columns], names=struct.names)
    return spark.createDataFrame(table, struct).coalesce(1)
