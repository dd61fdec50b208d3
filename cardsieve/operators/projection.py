"""Projection helpers for large or expensive expressions, such as message parsing and forest scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once per row as JIT-compiled code.

    The values pass through a one-element generator, so predicate pushdown cannot duplicate the expression in a
    downstream filter. The lambda excludes this projection from whole-stage code generation, which would put a
    forest into a single method too large for the JVM to compile. Outside it, Spark splits the expression into short
    methods, and scoring runs about four times as fast.
    """
    fields = [expression.alias(name) for name, expression in expressions.items()]
    struct_array = F.array(
        F.struct(*fields, F.expr("exists(array(0), x -> true)").alias("_unfused"))
    )
    expanded_df = (
        df.withColumn("_packed", struct_array)
        .drop(*expressions)
        .select("*", F.inline_outer("_packed"))
    )
    return expanded_df.drop("_packed", "_unfused")


def unpivot_values(df: DataFrame, value_cols: list[str], *id_cols: str) -> DataFrame:
    """Unpivot ``value_cols`` into (column_no, value) rows. Column indices are cheaper grouping keys than names."""
    array_df = df.select(*id_cols, F.array(*value_cols).alias("_values"))
    return array_df.select(
        *id_cols, F.posexplode("_values").alias("column_no", "value")
    )
