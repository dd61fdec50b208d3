"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cardsieve.sources.scratch import (
    create_scratch_folder,
    create_session_folder,
    written,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The tables are deleted on exit.

    A materialized table truncates the lineage, survives executor loss, and gives Spark size statistics for join planning.
    """
    table_ids = itertools.count()
    with create_scratch_folder(spark, purpose) as scratch_path:
        yield lambda rows: written(rows, f"{scratch_path}/{next(table_ids)}")


def materialize_for_session(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in shared storage until Spark stops, so that a lazily evaluated result can still read them."""
    return written(rows, f"{create_session_folder(rows.sparkSession, purpose)}/rows")


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a fixed-size DataFrame that is embedded in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, record)) for record in records]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def text_or_empty(column_name: str) -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns, regardless of type, to distinguish rows that share an id."""
    values = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in rows.columns
    ]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def unwrap_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing any field of the same name.

    Operators nest the caller's columns in that struct to avoid name collisions with intermediate columns.
    """
    columns_by_name = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns_by_name.update(
        {name.lower(): column.alias(name) for name, column in result_columns.items()}
    )
    return rows.select(*columns_by_name.values())


def with_group_aggregates(
    rows: DataFrame, group_key: str, *aggregates: Column
) -> DataFrame:
    """Join per-group aggregates onto each row. Unlike a window, this doesn't force a large group into a single task."""
    # AQE splits a skewed join only if both sides come directly from a shuffle. The redundant
    # grouping column prevents the join from reusing the aggregate's partitioning.
    agg_df = (
        rows.groupBy(group_key, F.xxhash64(group_key).alias("_detached"))
        .agg(*aggregates)
        .drop("_detached")
    )
    return rows.join(agg_df, group_key)


def sqrt_row_count_bits(rows: DataFrame) -> int:
    """Return roughly log2(sqrt(row count)), at least 1. As ``lane_bits``, it balances bucket count and bucket size."""
    return rows.count().bit_length() // 2 or 1


def with_prefix_sum(
    rows: DataFrame,
    value_column: str,
    group_key: str,
    order_column: str,
    lane_bits: int,
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``value_column`` within each group, ordered by ``order_column``.

    ``order_column`` must hold integers that are unique within a group. Groups are split into range buckets (lanes) of at
    most ``2 ** lane_bits`` rows, which are summed independently. The group-level window sees only one subtotal per bucket.
    """
    bucketed_df = rows.withColumn("_lane", F.shiftright(order_column, lane_bits))
    subtotals_df = bucketed_df.groupBy(group_key, "_lane").agg(
        F.sum(value_column).alias(value_column)
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_column)

    offsets_df = subtotals_df.select(
        group_key,
        "_lane",
        sum_preceding(Window.partitionBy(group_key).orderBy("_lane")).alias("before"),
    )
    prefix_sum = F.col("before") + sum_preceding(
        Window.partitionBy(group_key, "_lane").orderBy(order_column)
    )
    return (
        bucketed_df.join(offsets_df, [group_key, "_lane"])
        .withColumn("before", prefix_sum)
        .drop("_lane")
    )
