"""Deduplication and joins that tolerate key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_cols`` of the maximum row per key, comparing lexicographically with nulls lowest.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    max_rows_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols)).alias("_best"), *aggregates
    )
    return max_rows_df.select(
        *key_cols, "_best.*", *max_rows_df.columns[len(key_cols) + 1 :]
    )


def salt(df: DataFrame, *identity: str) -> Column:
    """Return a salt that spreads a key's rows across all shuffle partitions and is deterministic across retries."""
    return F.pmod(
        F.xxhash64(*identity),
        F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4),
    )


def salted_left_join(
    df: DataFrame, table: DataFrame, join_keys: list[str], identity: list[str]
) -> DataFrame:
    """Left join ``df`` to a ``table`` that is unique on ``join_keys``, without assuming either side is small.

    Left rows are salted with a hash of their ``identity`` columns. Each ``table`` row is replicated only for the
    salts that occur with its key, so rare keys need one copy and only hot keys need many.
    """
    salted_df = df.withColumn("_salt", salt(df, *identity))
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(table, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")
